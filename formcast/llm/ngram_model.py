"""Train an n-gram language model of any size, stored as sharded Elias-Fano tries.

Every n-gram in the training data is counted, with no pruning. Document blocks send their distinct
n-grams to the shards in a single shuffle of packed rows, and each shard becomes a trie covering
about ``shard_tokens`` tokens. More data increases the number of shards, not their size. A model is
stored as a numbered version directory containing:

``vocabulary``
    Every ``word`` with its ``id`` and ``count``.
``tries``
    One uncompressed Parquet file per shard, so that Spark can write it to any file system and a
    task can memory-map the trie in place.
``settings.json``
    Sizes, discounts and the hot contexts.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from formcast.llm import ngram_trie
from formcast.llm.batches import Batches, map_batches, map_groups, run_offsets
from formcast.llm.ngram_routing import ShardRouter, WindowSample
from formcast.llm.ngram_smoothing import (
    SHARD_STATS_SCHEMA,
    SmoothingParams,
    compute_shard_stats,
)
from formcast.llm.packing import factorize_entries, pack, pack_runs, unpack, unpack_runs
from formcast.llm.word_ids import (
    BLOCK_BYTES,
    DocumentBlock,
    build_vocabulary,
    tokenize_into_blocks,
    map_words_to_ids,
)
from formcast.sources import folders
from formcast.sources.scratch import (
    materialize_large_rows,
    release,
    short_lived_shuffles,
)

MESSAGE_SCHEMA = "shard long, size long, packed binary"

_TRIE_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "none",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class NgramSettings:
    """N-gram order and shard and block sizes. The sizes affect partitioning only, not scores."""

    order: int = 3
    shard_tokens: int = 1 << 20
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.order < 2 or min(self.shard_tokens, self.block_bytes) < 1:
            raise ValueError(
                "N-grams need two or more words, and shards and blocks some room."
            )


@dataclass(frozen=True)
class NgramModel:
    """A saved model, with its training token count (``tokens``) and vocabulary size (``words``)."""

    path: str
    settings: NgramSettings
    tokens: int
    words: int
    routing: ShardRouter
    smoothing: SmoothingParams

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NgramModel:
        """Load the latest complete model version from ``model_dir``."""
        version = folders.latest_version(spark, model_dir)
        if version is None:
            raise FileNotFoundError(
                f"There is no finished n-gram model in {model_dir}."
            )
        metadata = json.loads(folders.read_text(spark, f"{version.path}/settings.json"))
        field_types = {
            "settings": NgramSettings,
            "routing": ShardRouter,
            "smoothing": SmoothingParams,
        }
        nested_fields = {
            name: field_type(**metadata[name])
            for name, field_type in field_types.items()
        }
        return cls(**metadata | nested_fields | {"path": version.path})

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read each ``word`` (as bytes) with its ``count`` and ``id``. End-of-text is the empty word."""
        return _read_vocabulary(spark, self.path)

    def tries(self, spark: SparkSession) -> DataFrame:
        """Read each ``shard`` with its serialized ``trie``."""
        return spark.read.schema("shard long, trie binary").parquet(
            f"{self.path}/tries"
        )


@dataclass(frozen=True)
class RoutedWindows:
    """A block's distinct ``ngrams`` grouped by shard, and each window's index into them."""

    ngrams: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(
        cls, block: DocumentBlock, windows: np.ndarray, router: ShardRouter
    ) -> RoutedWindows:
        """Deduplicate some or all of a block's windows and sort them by shard."""
        shard_ids = router.shard_of(block.ids[windows])
        unique_indices, ranks = factorize_entries([shard_ids, *windows])
        offsets = run_offsets(shard_ids[unique_indices])
        ngrams = block.ids[windows.take(unique_indices, axis=1)]
        return cls(ngrams, shard_ids[unique_indices[offsets[:-1]]], offsets, ranks)


def train_ngram_model(
    docs: DataFrame, model_dir: str, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train on the ``text`` column and publish the model as the latest version in ``model_dir``.

    Null text is treated as empty, duplicate rows are each counted, and an empty DataFrame produces
    an empty model.
    """
    model, blocks = train_on_subset(docs, lit(True), model_dir, settings)
    release(blocks)
    return model


def train_on_subset(
    docs: DataFrame, train_filter: Column, model_dir: str, settings: NgramSettings
) -> tuple[NgramModel, DataFrame]:
    """Train on rows matching ``train_filter``. Return the model and all rows as word id blocks."""
    spark = docs.sparkSession
    with short_lived_shuffles(spark), folders.new_version(
        spark, model_dir, "ngrams"
    ) as path:
        tokenized = tokenize_into_blocks(docs, train_filter, settings.block_bytes)
        build_vocabulary(tokenized).write.parquet(
            f"{path}/vocabulary", compression="zstd"
        )
        vocabulary = _read_vocabulary(spark, path)
        num_tokens, vocab_size = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        blocks = map_words_to_ids(tokenized, vocabulary)
        release(tokenized)

        sample = WindowSample.draw(blocks, settings.order, settings.shard_tokens)
        router = sample.routing(
            shards=max(1, math.ceil(num_tokens / settings.shard_tokens))
        )
        shard_counts = materialize_large_rows(
            _count_ngrams(blocks, settings.order, router)
        )
        smoothing = SmoothingParams.of(shard_counts, router)
        tries = _build_tries(shard_counts, router, smoothing)
        tries.write.options(**_TRIE_WRITE_OPTIONS).parquet(f"{path}/tries")
        release(sample.rows, shard_counts)

        model = NgramModel(path, settings, num_tokens, vocab_size, router, smoothing)
        folders.write_text(spark, f"{path}/settings.json", json.dumps(asdict(model)))
    return model, blocks


def _read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word binary, count long, id long").parquet(
        f"{path}/vocabulary"
    )


def _count_ngrams(blocks: DataFrame, order: int, router: ShardRouter) -> DataFrame:
    """Return one row per shard with its sorted windows, their counts and the shard statistics."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for block in (
            DocumentBlock.of(row)
            for batch in batches
            for row in batch.to_struct_array()
        ):
            windows = block.windows(order).compress(block.is_learned(), axis=1)
            routed = RoutedWindows.of(block, windows, router)
            table = np.vstack([routed.ngrams, np.bincount(routed.ranks)])
            yield pa.record_batch(
                {"shard": routed.shards, **pack_runs(table, routed.offsets)}
            )

    def merge_counts(messages: pa.Table) -> pa.Table:
        partial_counts = unpack_runs(messages, order + 1)
        unique_indices, ranks = factorize_entries(partial_counts[:-1])
        windows = partial_counts[:-1].take(unique_indices, axis=1)
        counts = np.bincount(ranks, partial_counts[-1]).astype(np.int64)
        del partial_counts, unique_indices, ranks
        shard_columns = {
            "shard": messages["shard"][:1],
            "counted": [pack([*windows, counts])],
        }
        return pa.table(shard_columns | compute_shard_stats(windows, counts, router))

    messages = map_batches(blocks, emit_partial_counts, MESSAGE_SCHEMA)
    return map_groups(
        messages,
        "shard",
        merge_counts,
        f"shard long, counted binary, {SHARD_STATS_SCHEMA}",
    )


def _build_tries(
    shard_counts: DataFrame, router: ShardRouter, smoothing: SmoothingParams
) -> DataFrame:
    def serialize_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            table = unpack(shard["counted"].as_py())
            trie = ngram_trie.serialize(smoothing.levels(table[:-1], table[-1], router))
            yield pa.record_batch({"shard": [shard["shard"].as_py()], "trie": [trie]})

    return map_batches(
        shard_counts.select("shard", "counted"),
        serialize_shards,
        "shard long, trie binary",
    )
