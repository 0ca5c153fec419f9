"""Skew-aware hash partitioning of n-grams into shards.

N-grams are partitioned by their first word, so a shard holds whole subtrees and one trie traversal
finds every prefix of an n-gram. After a *hot* context the next word is hashed in as well, which
spreads contexts such as "the" or "of the" across all shards. Hot contexts are detected from a
sample. They only affect partitioning and never change a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode

from formcast.llm.batches import Batches, as_lists, map_batches
from formcast.llm.word_ids import DocumentBlock
from formcast.sources.scratch import materialize

# Caps the number of hot contexts per length, and of hot shards, since both are sent to every task.
MAX_HOT_CONTEXTS = 1 << 20

_ID_BITS = 42
_SAMPLES_PER_HOT_CONTEXT = 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShardRouter:
    """Maps n-grams to ``shards`` shards. ``crowded`` lists the hot context keys for each length.

    A key packs a context's last word id with the index of its parent context in the previous list.
    """

    shards: int
    crowded: Sequence[Sequence[int]]

    def parents(self, length: int) -> np.ndarray:
        """Return the parent context's index for each hot context of the given length."""
        return np.array(self.crowded[length - 1], np.int64) >> _ID_BITS

    def places(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each prefix length, yield the prefixes' indices among the hot contexts, or -1."""
        hot_indices = 0
        for key_index, word_ids in zip(self._indexes, ngrams):
            hot_indices = key_index.get_indexer(hot_indices << _ID_BITS | word_ids)
            yield hot_indices

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram in a table of word ids."""
        hashes = _fibonacci_hash(ngrams[0])
        for hot_indices, word_ids in zip(self.places(ngrams), ngrams[1:]):
            hot_rows = np.flatnonzero(hot_indices >= 0)
            hashes[hot_rows] = _fibonacci_hash(
                hashes[hot_rows] << 20 ^ word_ids[hot_rows]
            )
        return hashes % self.shards

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(keys, np.int64) for keys in self.crowded]


@dataclass(frozen=True)
class WindowSample:
    """A materialized sample of the blocks' n-grams, drawn at a rate of 1 in ``stride``."""

    rows: DataFrame
    order: int
    stride: int

    @classmethod
    def draw(cls, blocks: DataFrame, order: int, shard_tokens: int) -> WindowSample:
        """Sample at a rate that flags a context as hot once it fills about a quarter of a shard."""
        num_tokens = (
            blocks.select(explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
            or 0
        )
        stride = math.ceil(
            max(shard_tokens / 4, num_tokens / MAX_HOT_CONTEXTS)
            / _SAMPLES_PER_HOT_CONTEXT
        )

        def sample_windows(batches: Batches) -> Batches:
            for block in (
                DocumentBlock.of(row)
                for batch in batches
                for row in batch.to_struct_array()
            ):
                rng = np.random.default_rng(block.number)
                size = len(block.tokens)
                positions = rng.choice(
                    size, rng.binomial(size, 1 / stride), replace=False
                )
                ids = block.ids[block.windows(order)[:, positions]].T.ravel()
                ngrams = as_lists(ids, order * np.arange(len(positions) + 1))
                yield pa.record_batch(
                    {"ngram": ngrams, "learned": block.is_learned()[positions]}
                )

        sample_df = map_batches(
            blocks, sample_windows, "ngram array<long>, learned boolean"
        )
        return cls(materialize(sample_df), order, stride)

    def routing(self, shards: int) -> ShardRouter:
        """Build a router that spreads the training data's hot contexts across shards."""
        prefixes = (F.slice("ngram", 1, length) for length in range(1, self.order))
        hot_contexts = (
            self.rows.filter("learned")
            .select(explode(array(*prefixes)).alias("context"))
            .groupBy("context")
            .count()
            .filter(col("count") >= _SAMPLES_PER_HOT_CONTEXT)
        )
        hot_keys = [[] for _ in range(1, self.order)]
        index_by_context = {(): 0}
        for context in sorted(tuple(row.context) for row in hot_contexts.collect()):
            keys = hot_keys[len(context) - 1]
            index_by_context[context] = len(keys)
            keys.append(index_by_context[context[:-1]] << _ID_BITS | context[-1])
        return ShardRouter(shards, hot_keys)

    def lanes(self, router: ShardRouter, lookups_per_task: int) -> dict[int, int]:
        """Return the number of salt buckets for each shard with too many lookups for one task."""
        order = self.order

        def assign_shards(batches: Batches) -> Batches:
            for batch in batches:
                ngrams = batch["ngram"].flatten().to_numpy().reshape(-1, order).T
                yield pa.record_batch({"shard": router.shard_of(ngrams)})

        samples_per_task = max(lookups_per_task / self.stride, _SAMPLES_PER_HOT_CONTEXT)
        num_salts = ceil(count("*") / samples_per_task).alias("lanes")
        salt_counts = (
            map_batches(self.rows, assign_shards, "shard long")
            .groupBy("shard")
            .agg(num_salts)
        )
        return dict(salt_counts.filter(col("lanes") > 1).collect())


def _fibonacci_hash(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.uint64) * _GOLDEN_RATIO >> np.uint64(24)).view(np.int64)
