"""Convert n-gram counts to probabilities with interpolated absolute discounting (Ney et al., 1994).

    P(word | context) = discounted(context, word) + backoff(context) * P(word | shorter context)

The discounted probability is ``(count - discount) / total``, and the backoff weight is the
probability mass removed by discounting. Each order has the discount ``n1 / (n1 + 2 * n2)``, where
``n1`` and ``n2`` count the n-grams that occur once and twice. Each shard has complete totals for
its own contexts; totals for hot contexts are first aggregated across shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from formcast.llm.batches import as_single_list, offsets_to_segment_ids, run_offsets
from formcast.llm.ngram_routing import ShardRouter
from formcast.llm.ngram_trie import TrieLevel, quantise
from formcast.llm.word_ids import BOUNDARY

SHARD_STATS_SCHEMA = (
    "once array<long>, twice array<long>, "
    "crowded array<struct<length: long, place: long, total: long, successors: long>>"
)
_EMPTY_CODES = np.zeros(0, np.uint8)


class _LevelNodes(NamedTuple):
    """A shard's n-grams of one order. ``places`` holds each one's hot context index, or -1."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def compute_shard_stats(
    windows: np.ndarray, counts: np.ndarray, router: ShardRouter
) -> dict[str, pa.Array]:
    """Summarize a shard's sorted windows as one ``SHARD_STATS_SCHEMA`` row for global aggregation."""
    n1, n2, hot_stats = [], [], []
    for length, (contexts, ngrams) in enumerate(
        pairwise(_iter_level_nodes(windows, counts, router)), 1
    ):
        is_shard_local = ngrams.places < 0
        n1.append(np.count_nonzero(ngrams.counts[is_shard_local] == 1))
        n2.append(np.count_nonzero(ngrams.counts[is_shard_local] == 2))
        successors = np.bincount(
            ngrams.parents[is_shard_local], minlength=len(contexts.words)
        )
        context_stats = [
            np.full_like(successors, length),
            contexts.places,
            contexts.counts,
            successors,
        ]
        hot_stats.append(np.stack(context_stats)[:, contexts.places >= 0])
    field_names = ["length", "place", "total", "successors"]
    hot_structs = pa.StructArray.from_arrays(list(np.hstack(hot_stats)), field_names)
    return {
        "once": pa.array([n1]),
        "twice": pa.array([n2]),
        "crowded": as_single_list(hot_structs),
    }


@dataclass(frozen=True)
class SmoothingParams:
    """Discounts, and the hot contexts' total and distinct successor counts, by context length."""

    discounts: Sequence[float]
    totals: Sequence[Sequence[int]]
    successors: Sequence[Sequence[int]]

    @classmethod
    def of(cls, shard_stats: DataFrame, router: ShardRouter) -> SmoothingParams:
        """Aggregate the ``compute_shard_stats`` output of all shards."""
        discounts = []
        for level in range(len(router.crowded)):
            n1, n2 = (
                coalesce(F.sum(col(name)[level]), lit(0)) for name in ("once", "twice")
            )
            discounts.append((n1 + 1) / (n1 + 2 * n2 + 2))
        totals, successors = (
            [[0] * len(keys) for keys in router.crowded] for _ in range(2)
        )
        by_context = shard_stats.select(inline("crowded")).groupBy("length", "place")
        for length, hot_index, total, num_successors in by_context.sum(
            "total", "successors"
        ).collect():
            totals[length - 1][hot_index], successors[length - 1][hot_index] = (
                total,
                num_successors,
            )
        # A successor that is itself hot spans multiple shards, so the per-shard counts exclude it.
        for length in range(2, len(router.crowded) + 1):
            for parent in router.parents(length):
                successors[length - 2][parent] += 1
        return cls(list(shard_stats.agg(*discounts).first()), totals, successors)

    def levels(
        self, windows: np.ndarray, counts: np.ndarray, router: ShardRouter
    ) -> Iterator[TrieLevel]:
        """Yield trie levels for a shard's sorted windows. ``overrule`` supplies hot context codes."""
        prob_codes = _EMPTY_CODES
        for level, (contexts, ngrams) in enumerate(
            pairwise(_iter_level_nodes(windows, counts, router))
        ):
            totals = contexts.counts.copy()
            is_hot = contexts.places >= 0
            totals[is_hot] = np.take(self.totals[level], contexts.places[is_hot])
            successors = np.bincount(ngrams.parents, minlength=len(totals))
            backoff_codes = self._weights(level, successors, totals)
            yield TrieLevel(contexts.parents, contexts.words, prob_codes, backoff_codes)
            prob_codes = self._shares(level, ngrams.counts, totals[ngrams.parents])
        yield TrieLevel(ngrams.parents, ngrams.words, prob_codes, _EMPTY_CODES)

    def overrule(
        self, codes: np.ndarray, ngrams: np.ndarray, router: ShardRouter
    ) -> None:
        """Overwrite the codes of hot contexts in place, since a shard has only partial counts."""
        prob_codes, backoff_codes = codes
        totals = [np.array(level_totals, np.int64) for level_totals in self.totals]
        for level, hot_indices in enumerate(router.places(ngrams)):
            hot_rows = np.flatnonzero(hot_indices >= 0)
            successors = np.array(self.successors[level], np.int64)
            backoff_codes[level, hot_rows] = self._weights(
                level, successors, totals[level]
            )[hot_indices[hot_rows]]
            if level > 0:
                parent_totals = totals[level - 1][router.parents(level + 1)]
                hot_prob_codes = self._shares(level - 1, totals[level], parent_totals)
                prob_codes[level - 1, hot_rows] = hot_prob_codes[hot_indices[hot_rows]]

    def _shares(self, level: int, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return quantise((counts - self.discounts[level]) / totals)

    def _weights(
        self, level: int, successors: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return quantise(
            np.where(successors > 0, self.discounts[level] * successors / totals, 1)
        )


def _iter_level_nodes(
    windows: np.ndarray, counts: np.ndarray, router: ShardRouter
) -> Iterator[_LevelNodes]:
    """Yield the distinct prefixes of sorted windows by length, stopping at document boundaries."""
    hot_indices_by_depth = [*router.places(windows), np.full(len(counts), -1)]
    rows = np.arange(len(counts))
    nodes = np.zeros(len(counts), np.int64)
    for depth, (word_ids, hot_indices) in enumerate(zip(windows, hot_indices_by_depth)):
        offsets = run_offsets(nodes, word_ids[rows])
        starts = offsets[:-1]
        totals = np.add.reduceat(counts[rows], starts)
        yield _LevelNodes(
            nodes[starts], word_ids[rows[starts]], totals, hot_indices[rows[starts]]
        )
        can_extend = (word_ids[rows] != BOUNDARY) | (depth == 0)
        rows = rows[can_extend]
        nodes = offsets_to_segment_ids(offsets)[can_extend]
