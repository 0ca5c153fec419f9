"""Score documents with a sharded n-gram model that does not need to fit on one machine.

Each document block sends its distinct n-grams to their shards. A task serves one shard's lookups
from its memory-mapped trie and returns a few bytes per n-gram. Hot shards, such as one holding a
word that is frequent only in the scored documents, are salted across several tasks.

The output has one row per input row:

``n_tokens``, ``n_known``
    The token count (words plus one end-of-text token), and how many are in the vocabulary.
``base_score``
    The unigram log10 probability, using ``(count + 1) / (tokens + words + 1)`` for each token.
``score``
    The log10 probability under the n-gram model, which backs off to the unigram model.

Null or empty text consists of just the end-of-text token. Null ids, duplicate ids and duplicate
rows each produce an output row, other columns are ignored, and empty input gives empty output. An
empty model scores 0. Text is compared byte for byte. A document larger than the block size gets
its own block, and worker memory grows in proportion to its length.
"""

from __future__ import annotations

import mmap
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from formcast.llm.batches import Batches, map_batches, map_cogroups, sizes_to_offsets
from formcast.llm.ngram_model import (
    MESSAGE_SCHEMA,
    NgramModel,
    NgramSettings,
    RoutedWindows,
    train_on_subset,
)
from formcast.llm.ngram_routing import WindowSample
from formcast.llm.ngram_trie import PROBABILITIES, NgramTrie, make_unseen_result
from formcast.llm.packing import pack_runs, unpack_runs
from formcast.llm.word_ids import DocumentBlock, tokenize_into_blocks, map_words_to_ids
from formcast.sources.folders import resolve_hadoop_path
from formcast.sources.scratch import (
    materialize_large_rows,
    release,
    short_lived_shuffles,
)
from formcast.sources.tables import create_local_table

_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score the ``text`` column with a saved model."""
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        tokenized = tokenize_into_blocks(docs, lit(False), model.settings.block_bytes)
        blocks = map_words_to_ids(tokenized, model.vocabulary(spark))
    release(tokenized)
    return _score_blocks(blocks, model)


def train_and_score(
    docs: DataFrame,
    learned: Column,
    model_dir: str,
    settings: NgramSettings = NgramSettings(),
) -> tuple[NgramModel, DataFrame]:
    """Train and save a model on the rows where ``learned`` is true, then score all rows with it.

    The documents are read and tokenized only once for both steps.
    """
    model, blocks = train_on_subset(docs, learned, model_dir, settings)
    return model, _score_blocks(blocks, model)


def _score_blocks(blocks: DataFrame, model: NgramModel) -> DataFrame:
    order = model.settings.order

    def score_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = DocumentBlock.of(block_rows.to_struct_array()[0])
        ranks = RoutedWindows.of(block, block.windows(order), model.routing).ranks
        codes = unpack_runs(responses.sort_by("shard"), 2 * (order - 1)).astype(
            np.uint8
        )
        counts = block.counts[block.tokens]
        probs = (counts + 1) / (model.tokens + model.words + 1)
        base_score = block.totals(np.log10(probs))
        # A token's one-word context starts its own window, its two-word context the previous one, etc.
        for lag, (prob_codes, backoff_codes) in enumerate(zip(*np.split(codes, 2))):
            indices = ranks[: len(probs[lag:])]
            probs[lag:] = (
                PROBABILITIES[prob_codes[indices]]
                + PROBABILITIES[backoff_codes[indices]] * probs[lag:]
            )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.sizes,
                "n_known": block.totals(np.sign(counts)),
                "base_score": base_score,
                "score": block.totals(np.log10(probs)),
            }
        )

    with short_lived_shuffles(blocks.sparkSession):
        responses = materialize_large_rows(_query_shards(blocks, model))
    return map_cogroups(blocks, responses, ["block"], score_block, _SCORE_COLUMNS)


def _query_shards(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Look up each block's n-grams and return their quantized codes, one row per block and shard."""
    spark = blocks.sparkSession
    order = model.settings.order
    router = model.routing
    sample = WindowSample.draw(blocks, order, model.settings.shard_tokens)
    salt_counts = sample.lanes(
        router, lookups_per_task=3 * model.settings.shard_tokens // 2
    )
    release(sample.rows)

    def emit_requests(batches: Batches) -> Batches:
        salts_by_shard = pd.Series(salt_counts, dtype=np.int64)
        for block in (
            DocumentBlock.of(row)
            for batch in batches
            for row in batch.to_struct_array()
        ):
            routed = RoutedWindows.of(block, block.windows(order), router)
            num_salts = salts_by_shard.reindex(routed.shards, fill_value=1).to_numpy()
            key_columns = {
                "block": np.full(len(num_salts), block.number),
                "lane": np.random.default_rng(block.number).integers(num_salts),
                "shard": routed.shards,
            }
            yield pa.record_batch(
                key_columns | pack_runs(routed.ngrams, routed.offsets)
            )

    def serve_requests(requests: pa.Table, stored: pa.Table) -> pa.Table:
        ngrams = unpack_runs(requests, order)
        codes = (
            _open_trie(stored).look_up(ngrams)
            if len(stored)
            else make_unseen_result(ngrams)
        )
        model.smoothing.overrule(codes, ngrams, router)
        responses = pack_runs(
            np.vstack(codes), sizes_to_offsets(requests["size"].to_numpy())
        )
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **responses}
        )

    trie_column = "_metadata.file_path" if _is_mounted(spark, model.path) else "trie"
    max_salt = coalesce(col("lanes") - 1, lit(0))
    tries = (
        model.tries(spark)
        .select("shard", trie_column)
        .join(
            create_local_table(
                spark, "shard long, lanes long", list(salt_counts.items())
            ),
            "shard",
            "left",
        )
        .withColumn("lane", explode(sequence(lit(0), max_salt)))
    )
    requests = map_batches(
        blocks, emit_requests, f"block long, lane long, {MESSAGE_SCHEMA}"
    )
    return map_cogroups(
        requests,
        tries,
        ["shard", "lane"],
        serve_requests,
        f"block long, {MESSAGE_SCHEMA}",
    )


def _is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can memory-map files at ``path``. If not, Spark shuffles the tries."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def _open_trie(stored: pa.Table) -> NgramTrie:
    if "trie" in stored.column_names:
        return NgramTrie(stored["trie"][0].as_buffer())
    with open(
        url2pathname(urlparse(stored["file_path"][0].as_py()).path), "rb"
    ) as file:
        # The trie is the only value in the file's last column, so it ends where the column chunk ends.
        column_chunk = pq.read_metadata(file).row_group(0).column(1)
        end_offset = column_chunk.data_page_offset + column_chunk.total_compressed_size
        return NgramTrie(mmap.mmap(file.fileno(), end_offset, access=mmap.ACCESS_READ))
