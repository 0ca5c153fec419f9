"""Histogram aggregation over the bootstrap samples of many trees at once.

Each row updates hundreds of cells per level, out of up to a million. That is too many for a hash
aggregation, so each task accumulates into dense arrays, and Spark sums those by tree.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from formcast.learning.blocks import Block, descend, pick, runs
from formcast.learning.histograms import Level

# Poisson(1) lookup table: a row's bootstrap sample count for each of 1024 equally likely draws.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]),
    (np.arange(1024) + 0.5) / 1024,
).astype(np.uint8)
MAX_SAMPLE_COUNT = int(_POISSON_TABLE.max())
_FIRST_NONZERO_INDEX = int(np.searchsorted(_POISSON_TABLE, 1))
# Sampled winner, loser and row counts are packed into one int64, so one addition updates all three.
_FIELD_BITS = 21
_FIELD_SHIFTS = _FIELD_BITS * np.arange(3)
_MAX_ROWS = (2**_FIELD_BITS - 1) // MAX_SAMPLE_COUNT
# The packed counts that a row contributes, indexed by label and Poisson table index.
_PACKED_COUNTS = np.array(
    [
        (label * n, (1 - label) * n, n > 0)
        for label in (0, 1)
        for n in _POISSON_TABLE.tolist()
    ]
) @ (1 << _FIELD_SHIFTS)
# Up to this many nodes, masking whole feature columns is faster than a per-row lookup.
_MAX_MASKS = 8
# Two features are aggregated in one pass as long as their joint histogram fits in the CPU cache.
_MAX_JOINT_CELLS = 1 << 15

# For a chunk of rows: indices into ``_PACKED_COUNTS``, and cell indices for each joint histogram.
_HistogramUpdates = tuple[np.ndarray, list[np.ndarray]]


@dataclass(frozen=True)
class Bootstrap:
    """Bootstrap samples for a range of ``trees``, over features with at most ``bins`` bins.

    ``weights`` holds the winner and loser class weights, quantized to integers.
    """

    trees: range
    seed: int
    bins: int
    weights: tuple[int, int]

    def count(
        self,
        blocks: RDD,
        levels: Sequence[Level],
        features: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Compute one level's histograms from row blocks; implements ``histograms.HistogramFn``."""

        def count_partition(
            partition: Iterator[Block],
        ) -> Iterator[tuple[int, np.ndarray]]:
            candidates, open_nodes = (
                np.split(arr, len(self.trees)) for arr in (features, is_open)
            )
            tree_levels = [
                _slice_tree_levels(levels, i) for i in range(len(self.trees))
            ]
            counts = np.zeros(
                (len(self.trees), *candidates[0].shape, self.bins, 3), np.int64
            )
            for block in (
                part for full_block in partition for part in full_block.parts(_MAX_ROWS)
            ):
                split_cache = {}
                for acc, *tree_args in zip(
                    counts, self.trees, tree_levels, candidates, open_nodes
                ):
                    acc += self._tally(block, split_cache, *tree_args)
            return enumerate(counts)

        by_tree = blocks.mapPartitions(count_partition)
        if (num_tasks := blocks.getNumPartitions()) > 1:
            by_tree = by_tree.reduceByKey(
                operator.add, min(math.isqrt(num_tasks), len(self.trees))
            )
        summed = np.stack([counts for _, counts in sorted(by_tree.collect())])
        counts = summed.reshape(*features.shape, -1, 3)
        winners, losers = (
            counts[..., i] * weight for i, weight in enumerate(self.weights)
        )
        return np.stack([winners, winners + losers, counts[..., 2]], axis=-1)

    def _tally(
        self,
        block: Block,
        split_cache: dict,
        tree_id: int,
        levels: Sequence[Level],
        candidates: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Count a tree's sampled winners, losers and rows by open node, candidate feature, bin."""
        multiplier = (
            np.random.SeedSequence([self.seed, tree_id]).generate_state(1, np.uint64)
            | 1
        )
        node_ids = descend(block.bins, levels, split_cache)
        num_nodes = len(candidates)
        groups = self._grouped(candidates[0], num_nodes)
        joint_hists = [
            np.zeros(num_nodes * self.bins ** len(group), np.int64) for group in groups
        ]
        iter_updates = (
            self._of_all_rows if num_nodes <= _MAX_MASKS else self._of_drawn_rows
        )
        for count_indices, cells in iter_updates(
            block, multiplier, node_ids, candidates
        ):
            increments = pick(_PACKED_COUNTS, count_indices)
            for joint_hist, group_cells in zip(joint_hists, cells):
                np.add.at(joint_hist, group_cells.astype(np.intp), increments)
        histograms = [
            np.einsum(subscripts, joint_hist.reshape(num_nodes, self.bins, -1))
            for joint_hist, group in zip(joint_hists, groups)
            for subscripts in ("nab->na", "nab->nb")[: len(group)]
        ]
        packed = np.stack(histograms, axis=1) * is_open[:, None, None]
        return packed[..., None] >> _FIELD_SHIFTS & 2**_FIELD_BITS - 1

    def _of_all_rows(
        self,
        block: Block,
        multiplier: np.ndarray,
        node_ids: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[_HistogramUpdates]:
        """Yield updates per chunk. Unsampled rows add zero, which is cheaper than filtering."""
        cells = self._cells(
            node_ids,
            len(candidates),
            _select_bins_by_mask(block.bins, node_ids, candidates),
        )
        label_offsets = block.winners * np.uint16(len(_POISSON_TABLE))
        for chunk in runs(len(block)):
            yield _draw_poisson_indices(block.lots[chunk], multiplier) + label_offsets[
                chunk
            ], [c[chunk] for c in cells]

    def _of_drawn_rows(
        self,
        block: Block,
        multiplier: np.ndarray,
        node_ids: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[_HistogramUpdates]:
        """Like ``_of_all_rows`` for sampled rows only, at a cost independent of the node count."""
        label_offsets = block.winners * np.uint16(len(_POISSON_TABLE))
        flat_bins = block.bins.ravel()
        offsets = np.ascontiguousarray(candidates.T) * len(block)
        for chunk in runs(len(block)):
            draws = _draw_poisson_indices(block.lots[chunk], multiplier)
            (row_indices,) = (draws >= _FIRST_NONZERO_INDEX).nonzero()
            sampled_nodes = pick(node_ids[chunk], row_indices)
            bins = _gather_bins(
                flat_bins[chunk.start :], row_indices, sampled_nodes, offsets
            )
            yield pick(draws + label_offsets[chunk], row_indices), self._cells(
                sampled_nodes, len(candidates), bins
            )

    def _cells(
        self, node_ids: np.ndarray, num_nodes: int, bins: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each row's flat index into the joint histogram of each group of ``bins``."""
        groups = self._grouped(bins, num_nodes)
        offsets = (
            node_ids.astype(np.min_scalar_type(num_nodes * self.bins ** len(groups[0])))
            * self.bins
        )
        cells_by_group = [offsets + group[0] for group in groups]
        for cells, group in zip(cells_by_group, groups):
            for feature_bins in group[1:]:
                cells *= self.bins
                cells += feature_bins
        return cells_by_group

    def _grouped(self, features: Sequence, num_nodes: int) -> list[Sequence]:
        """Group the features that are aggregated in one pass, given the level's node count."""
        group_size = 2 if num_nodes * self.bins**2 <= _MAX_JOINT_CELLS else 1
        return [
            features[i : i + group_size] for i in range(0, len(features), group_size)
        ]


def _draw_poisson_indices(row_hashes: np.ndarray, multiplier: np.ndarray) -> np.ndarray:
    """Return each row's index into ``_POISSON_TABLE``, given a tree's hash ``multiplier``."""
    draws = row_hashes * multiplier
    draws >>= 54
    return draws.astype(np.uint16)


def _select_bins_by_mask(
    bins: np.ndarray, node_ids: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """For each candidate position, return every row's bin in the feature its node has there."""
    if len(candidates) == 1:
        return [bins[feature] for feature in candidates[0]]
    selected = np.zeros((candidates.shape[1], len(node_ids)), bins.dtype)
    for node_id, features in enumerate(candidates.tolist()):
        mask = -(node_ids == node_id).astype(bins.dtype)
        for candidate_bins, feature in zip(selected, features):
            candidate_bins |= bins[feature] & mask
    return list(selected)


def _gather_bins(
    flat_bins: np.ndarray,
    row_indices: np.ndarray,
    node_ids: np.ndarray,
    offsets: np.ndarray,
) -> list[np.ndarray]:
    """Like ``_select_bins_by_mask`` for some rows, using feature ``offsets`` into ``flat_bins``."""
    node_ids, selected = node_ids.astype(np.intp), []
    for candidate_offsets in offsets:
        indices = pick(candidate_offsets, node_ids)
        indices += row_indices
        selected.append(pick(flat_bins, indices))
    return selected


def _slice_tree_levels(levels: Sequence[Level], tree_index: int) -> list[Level]:
    return [
        Level(
            *(field[tree_index << depth : tree_index + 1 << depth] for field in level)
        )
        for depth, level in enumerate(levels)
    ]
