"""Gradient and hessian histograms of the log loss for one boosting round.

Each task accumulates its blocks into a dense integer array, and Spark sums those exactly.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD

from formcast.functions.hashes import INITIAL_HASH, extend_hash
from formcast.learning.blocks import Block, descend, group_by_row_count, pick
from formcast.learning.histograms import Level
from formcast.session import as_short_task

# Above this many cells across all tasks, executors pre-aggregate before the driver fetches them.
_MAX_FETCHED_CELLS = 1 << 20
# Two features are aggregated in one pass as long as their joint histogram fits in the CPU cache.
_MAX_JOINT_CELLS = 1 << 13
_HISTOGRAM_CHUNK_ROWS = 1 << 17

Tree = Sequence[Level]


@dataclass(frozen=True)
class ScoredBlock:
    """A block's labels and bins, with the log odds from the trees applied so far as ``margins``.

    ``draws`` holds a bitmap of the sampled rows for each subsequent round.
    """

    winners: np.ndarray
    bins: np.ndarray
    margins: np.ndarray
    draws: np.ndarray


@dataclass(frozen=True)
class _SampledRows:
    """The rows aggregated for a level; ``places`` indexes their nodes among the requested nodes."""

    winners: np.ndarray
    bins: np.ndarray
    margins: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)


def at_base_score(
    base_score: float, row_share: float, round_names: Sequence[str], block: Block
) -> ScoredBlock:
    """Initialize margins and sample ``row_share`` of the rows per round, seeded by its name."""
    hashes = extend_hash(INITIAL_HASH, block.lots)
    threshold = int(row_share * 2**53)
    masks = np.stack(
        [
            np.packbits(extend_hash(hashes, name) >> 11 < threshold)
            for name in round_names
        ]
    )
    return ScoredBlock(
        block.winners, block.bins, np.full(len(block), base_score), masks
    )


def after_trees(
    trees: Sequence[Tree], used_draws: int, scored: ScoredBlock
) -> ScoredBlock:
    """Add the leaf values of ``trees`` to the margins and drop the used sample masks."""
    margins = _update_margins(scored.margins, scored.bins, trees)
    return replace(scored, margins=margins, draws=scored.draws[used_draws:])


@dataclass(frozen=True)
class BoostingRound:
    """The boosting round after the ``pending`` trees, which are not yet applied to the margins."""

    pending: Sequence[Tree]
    bins: int
    winner_weight: int
    loser_weight: int

    def count(
        self, scored: RDD, levels: Tree, features: np.ndarray, node_mask: np.ndarray
    ) -> np.ndarray:
        """Implement ``histograms.HistogramFn`` over all features for an RDD of ``ScoredBlock``."""
        histograms = np.zeros((*features.shape, self.bins, 3), np.int64)
        num_cells = scored.getNumPartitions() * features[node_mask].size * self.bins
        count_partition = partial(self._tally, levels, node_mask, features.shape[1])
        partial_hists = scored.mapPartitions(partial(as_short_task, count_partition))
        depth = 1 if num_cells <= _MAX_FETCHED_CELLS else 2
        histograms[node_mask] = partial_hists.treeAggregate(
            0, operator.add, operator.add, depth
        )
        return histograms

    def _tally(
        self,
        levels: Tree,
        node_mask: np.ndarray,
        num_features: int,
        scored: Iterable[ScoredBlock],
    ) -> Iterator[np.ndarray]:
        """Sum a task's sampled residuals, hessians and rows by requested node, feature and bin."""
        num_nodes = int(node_mask.sum())
        group_size = 2 if num_nodes * self.bins**2 <= _MAX_JOINT_CELLS else 1
        groups = [
            range(num_features)[i : i + group_size]
            for i in range(0, num_features, group_size)
        ]
        joint_hists = [
            np.zeros((3, num_nodes * self.bins ** len(group)), np.int64)
            for group in groups
        ]
        samples = map(partial(self._drawn, levels, node_mask), scored)
        for node_indices, bins, *derivatives in self._derivatives(samples):
            node_indices = node_indices.astype(
                np.min_scalar_type(num_nodes * self.bins**group_size)
            )
            for group, joint_hist in zip(groups, joint_hists):
                cells = node_indices
                for feature in group:
                    cells = cells * self.bins + bins[feature]
                cells = cells.astype(np.intp)
                for totals, values in zip(joint_hist, (*derivatives, None)):
                    totals += np.bincount(cells, values, len(totals)).astype(
                        np.int64, copy=False
                    )
        histograms = [
            joint_hist.reshape(3, num_nodes, self.bins, -1).sum(axis)
            for group, joint_hist in zip(groups, joint_hists)
            for axis in (3, 2)[: len(group)]
        ]
        yield np.stack(histograms).transpose(2, 0, 3, 1)

    def _drawn(
        self, levels: Tree, node_mask: np.ndarray, scored: ScoredBlock
    ) -> _SampledRows:
        node_ids = descend(scored.bins, levels)
        is_sampled = np.unpackbits(
            scored.draws[len(self.pending)], count=len(node_ids)
        ).view(bool)
        row_indices = np.flatnonzero(
            is_sampled & pick(node_mask, node_ids) if levels else is_sampled
        )
        node_indices = pick(
            (node_mask.cumsum() - 1).astype(np.uint16), pick(node_ids, row_indices)
        )
        fields = scored.winners, scored.bins, scored.margins
        return _SampledRows(
            *(pick(field, row_indices) for field in fields), node_indices
        )

    def _derivatives(
        self, samples: Iterable[_SampledRows]
    ) -> Iterator[list[np.ndarray]]:
        """Yield node indices, bins, residuals and hessians in chunks that doubles sum exactly."""
        class_weights = np.array([self.loser_weight, self.winner_weight], float)
        max_rows = max(1, 2**53 // max(self.loser_weight, self.winner_weight, 1))
        for parts in group_by_row_count(samples, _HISTOGRAM_CHUNK_ROWS):
            fields = zip(
                *(
                    (part.winners, part.bins, part.margins, part.places)
                    for part in parts
                )
            )
            label, bins, margins, node_indices = (
                np.concatenate(field, axis=-1) for field in fields
            )
            with np.errstate(over="ignore"):
                prob = 1 / (1 + np.exp(-_update_margins(margins, bins, self.pending)))
            weight = pick(class_weights, label)
            # Round hessians down so that a child's totals never overstate its true hessian.
            derivatives = np.trunc(weight * (label - prob)), np.trunc(
                weight * prob * (1 - prob)
            )
            for start in range(0, len(node_indices), max_rows):
                yield [
                    field[..., start : start + max_rows]
                    for field in (node_indices, bins, *derivatives)
                ]


def _update_margins(
    margins: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    split_cache = {}
    for *levels, leaves in trees:
        margins = margins + pick(leaves.value, descend(bins, levels, split_cache))
    return margins
