"""Encode a corpus as blocks of word ids, for a vocabulary of any size.

A text's tokens are its words, with ASCII letters lowercased, followed by one end-of-text token.
Each block holds a few megabytes of whole texts, dictionary-encoded against its own distinct words.
Only these per-block dictionaries are joined with the vocabulary, so even the most frequent word
contributes just one row per block and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)

from formcast.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    map_groups,
    sizes_to_offsets,
    as_single_list,
)
from formcast.llm.byte_runs import tokenize_lowercase
from formcast.llm.corpus import text_or_empty
from formcast.llm.packing import pack, unpack
from formcast.operators.ordered import slice_rows
from formcast.sources.scratch import materialize_large_rows, release

BLOCK_BYTES = 8 << 20
# Reserved ids: the end-of-text token (also used as start-of-text) and out-of-vocabulary words.
BOUNDARY, UNKNOWN = 0, 1

# Words are never empty, so the empty string is a safe sentinel for the boundary token.
_BOUNDARY_WORD = b""
_DOCUMENT_SCHEMA = "doc_ids array<long>, learned array<boolean>, sizes array<long>"


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents whose ``tokens`` index into the block's ``ids`` and ``counts``."""

    number: int
    doc_ids: pa.Array
    learned: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, pa.Scalar]) -> DocumentBlock:
        """Deserialize a row returned by ``map_words_to_ids``."""
        is_training, sizes = (
            row[name].values.to_numpy(False) for name in ("learned", "sizes")
        )
        (tokens,), (ids, counts) = unpack(row["tokens"].as_py()), unpack(
            row["entries"].as_py()
        )
        return cls(
            row["block"].as_py(),
            row["doc_ids"].values,
            is_training,
            sizes,
            tokens,
            ids,
            counts,
        )

    def is_learned(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training documents."""
        return np.repeat(self.learned, self.sizes)

    def windows(self, order: int) -> np.ndarray:
        """Return the n-gram starting just before each token, right-padded with ``BOUNDARY``."""
        padded = np.pad(self.tokens, (1, order - 2), constant_values=BOUNDARY)
        ngrams = np.stack(
            [padded[pos : pos + len(self.tokens)] for pos in range(order)]
        )
        for pos in range(2, order):
            ngrams[pos, ngrams[pos - 1] == BOUNDARY] = BOUNDARY
        return ngrams

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(token_values, sizes_to_offsets(self.sizes)[:-1])


def tokenize_into_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return materialized blocks with their distinct ``words`` and training-set ``counts``."""

    def tokenize_partition(batches: Batches) -> Batches:
        return map(_split_block, split_batches(batches, "text", block_bytes))

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(is_training, lit(False)).alias("learned"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = (
        f"{_DOCUMENT_SCHEMA}, tokens binary, words array<binary>, counts array<long>"
    )
    blocks = map_batches(texts, tokenize_partition, schema)
    metadata_columns = {
        "block": monotonically_increasing_id(),
        "distinct_words": size("words"),
    }
    return materialize_large_rows(blocks.withColumns(metadata_columns))


def build_vocabulary(word_blocks: DataFrame) -> DataFrame:
    """Return each ``word`` in the training documents with its ``count`` and a unique ``id``.

    Words are hashed into buckets and ranked by descending count, and ids are interleaved across
    buckets. Frequent words thus get small ids, which compress well, without a global sort.
    """
    num_entries = word_blocks.agg(F.sum("distinct_words")).first()[0] or 1
    num_buckets = math.ceil(num_entries / slice_rows(word_blocks.sparkSession))
    bucket = pmod(xxhash64("word"), lit(num_buckets))
    rank = (
        row_number().over(Window.partitionBy(bucket).orderBy(desc("count"), "word")) - 1
    )
    word_id = UNKNOWN + 1 + rank.cast("long") * num_buckets + bucket
    return (
        word_blocks.select(inline(arrays_zip("words", "counts")).alias("word", "count"))
        .filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "id", when(col("word") == _BOUNDARY_WORD, BOUNDARY).otherwise(word_id)
        )
    )


def map_words_to_ids(word_blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's words with their vocabulary ids and counts, and materialize the result."""
    joined_words = (
        word_blocks.select("block", posexplode("words").alias("place", "word"))
        .join(vocabulary, "word", "left")
        .select("block", "place", "id", "count")
    )
    entries = materialize_large_rows(
        map_groups(joined_words, "block", _pack_entries, "block long, entries binary")
    )
    blocks_without_words = word_blocks.drop("words", "counts", "distinct_words")
    blocks = materialize_large_rows(blocks_without_words.join(entries, "block"))
    release(entries)
    return blocks


def _split_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = tokenize_lowercase(batch["text"], whitespace.encode())
    sizes = np.diff(offsets) + 1
    frequency_order = np.argsort(-np.bincount(words.indices), kind="stable")
    local_ids = np.argsort(frequency_order)[words.indices.to_numpy()] + 1
    tokens = np.insert(local_ids, offsets[1:], BOUNDARY)
    local_vocab = pa.concat_arrays(
        [pa.array([_BOUNDARY_WORD]), words.dictionary.take(frequency_order)]
    )
    training_tokens = tokens[np.repeat(batch["learned"].to_numpy(False), sizes)]
    return pa.record_batch(
        {
            "doc_ids": as_single_list(batch["doc_id"]),
            "learned": as_single_list(batch["learned"]),
            "sizes": as_single_list(sizes),
            "tokens": [pack([tokens])],
            "words": as_single_list(local_vocab),
            "counts": as_single_list(
                np.bincount(training_tokens, minlength=len(local_vocab))
            ),
        }
    )


def _pack_entries(found: pa.Table) -> pa.Table:
    ids, counts = entries = np.empty((2, len(found)), np.int64)
    local_ids = found["place"].to_numpy()
    ids[local_ids], counts[local_ids] = found["id"].fill_null(UNKNOWN), found[
        "count"
    ].fill_null(0)
    return pa.table({"block": found["block"][:1], "entries": [pack(entries)]})
