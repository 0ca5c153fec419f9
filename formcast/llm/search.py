"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so building the index shuffles no text, and frequent
terms or large duplicate groups are distributed the same way as the documents. Shards store only
counts. Scores use corpus-wide statistics, so they are comparable across shards: merging the
per-shard top k gives exactly the global top k.

Queries are stored in blocks. A task reads one file split of shards and one of blocks, so task size
is independent of corpus size and query count, and the index is not shuffled. A first pass over a
sample of shards gives each query a score threshold (``floor``), its k-th best score in the sample,
which is used to prune the search of the remaining shards.

A term is a lowercased run of letters, marks and digits. Each occurrence in a query adds
``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``, where ``idf`` is
``ln(1 + (documents - df + 0.5) / (df + 0.5))``. A hit must share at least one term with the query.

A null text has no terms but counts as a document. Duplicate documents are separate hits. Ties are
broken by ascending ``doc_id``, nulls last; the maximum long value is reserved as a null sentinel.
Rows with the same ``query_id``, including null, form one query. An empty corpus or query set
returns no hits. Long documents and queries are not truncated, and use memory proportional to their
term count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from formcast.llm.batches import (
    Batches,
    as_lists,
    split_batches,
    map_batches,
    map_groups,
    sizes_to_offsets,
    get_offsets,
    as_single_list,
    run_offsets,
)
from formcast.llm.block_max_wand import TopKHits, PostingLists
from formcast.llm.corpus import text_or_empty
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups
from formcast.operators.ranking import leaderboard
from formcast.sources.scratch import (
    materialize,
    materialize_large_rows,
    materialize_with_cleanup,
)

SHARD_TERMS = 5_000_000
# Term limit per query block. Each block is one row and may exceed the limit by one query.
QUERY_BLOCK_TERMS = 250_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NULL_ID = 2**63 - 1
_MAX_SHARD_DOCUMENTS = 2**15
# The first pass searches about one in this many shards.
_EARLY_EVERY = 8
_SHARD_SCHEMA = (
    "documents long, length long, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, frequencies array<int>, places binary, counts binary"
)
_BLOCK_SCHEMA = (
    "number long, ids array<long>, floors array<double>, offsets array<long>, "
    "vocabulary array<string>, terms array<int>, weights array<double>"
)
_HIT_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class BM25:
    """BM25 parameters: term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the document-dependent factor of the BM25 score."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1.0) / (term_freqs + length_norm)


@dataclass(frozen=True)
class SearchIndex:
    """A table with one row per shard, plus corpus statistics. It can be saved and reopened."""

    shards: DataFrame
    shard_count: int
    documents: int
    mean_length: float

    @classmethod
    def open(cls, shards: DataFrame) -> SearchIndex:
        """Compute corpus statistics from stored shards, which may be a union of separate builds."""
        shard_count, doc_count, total_length = shards.agg(
            count("*"), F.sum("documents"), F.sum("length")
        ).first()
        return cls(
            shards,
            shard_count,
            doc_count or 0,
            total_length / doc_count if total_length else 1.0,
        )


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def build_index(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> SearchIndex:
    """Index each document's full text, in shards of about ``shard_terms`` term occurrences."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id")
    tokenized = docs.select(doc_id, extract_terms(text_or_empty()).alias("terms"))

    def index_partition(batches: Batches) -> Batches:
        return map(_build_inverted_index, _batch_into_shards(batches, shard_terms))

    return SearchIndex.open(
        materialize(map_batches(tokenized, index_partition, _SHARD_SCHEMA))
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25 = BM25(),
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` hits per query, with ``doc_id``, ``score`` and a 1-based ``rank``.

    ``queries`` must have ``query_id`` and ``text`` columns. Every query block is evaluated against
    every shard.
    """
    if k < 1:
        raise ValueError("At least one hit must be asked for.")
    spark = queries.sparkSession
    search_partition = partial(_search_tiles, scoring, index.mean_length, k)
    is_first_pass = xxhash64("doc_ids") % _EARLY_EVERY == 0

    def search_shards(shards: DataFrame, query_df: DataFrame) -> DataFrame:
        blocks = materialize_large_rows(
            map_groups(query_df, "block", _pack_block, _BLOCK_SCHEMA)
        )
        # The hint makes each task read its own split of both tables; Spark would otherwise
        # broadcast one of them.
        block_structs = blocks.select(struct("*").alias("block")).hint(
            "shuffle_replicate_nl"
        )
        tiles = shards.select(struct("*").alias("shard")).crossJoin(block_structs)
        return map_batches(tiles, search_partition, _HIT_SCHEMA)

    def select_top_k(hits: DataFrame) -> DataFrame:
        return leaderboard(hits, ["query_id"], [desc("score"), "doc_id"], k, "rank")

    def run_two_pass_search() -> DataFrame:
        query_df = materialize_with_cleanup(
            spark, lambda: _build_query_blocks(index, queries, block_terms)
        )
        unbounded = query_df.withColumn("floor", lit(0.0))
        first_hits = materialize(
            select_top_k(search_shards(index.shards.filter(is_first_pass), unbounded))
        )
        thresholds = first_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded = lookup_join(
            query_df, thresholds, ["query_id"], nulls_match=True
        ).fillna(0.0, "floor")
        return select_top_k(
            first_hits.drop("rank").union(
                search_shards(index.shards.filter(~is_first_pass), bounded)
            )
        )

    results = materialize_with_cleanup(spark, run_two_pass_search)
    return results.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID)))


def _build_query_blocks(
    index: SearchIndex, queries: DataFrame, block_terms: int
) -> DataFrame:
    """Assign each query to a ``block`` and weight its ``terms`` by corpus-wide IDF."""
    doc_freqs = (
        index.shards.select(inline(arrays_zip("terms", "frequencies")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("frequencies").alias("df"))
    )
    query_terms = queries.select(
        col("query_id").cast("long").alias("query_id"),
        explode(extract_terms(text_or_empty())).alias("term"),
    )
    idf = log1p((index.documents - col("df") + 0.5) / (col("df") + 0.5))
    term_struct = struct("df", "term", (col("count") * idf).alias("weight"))
    weighted_queries = materialize(
        lookup_join(
            query_terms.groupBy("query_id", "term").count(),
            doc_freqs,
            ["term"],
            "inner",
        )
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(term_struct)).alias("terms"),
            count("*").alias("size"),
        )
    )
    query_sizes = OrderedGroups.of(
        weighted_queries.select("query_id", "size"), [], ["query_id"]
    )
    blocks = query_sizes.sum_before("earlier", col("size")).select(
        "query_id", floor(col("earlier") / block_terms).alias("block")
    )
    return lookup_join(weighted_queries, blocks, ["query_id"], nulls_match=True)


def _pack_block(queries: pa.Table) -> pa.Table:
    """Pack queries into one row, each with its terms rarest first as ``vocabulary`` indices."""
    query_ids, thresholds, terms = (
        queries[name].combine_chunks() for name in ("query_id", "floor", "terms")
    )
    encoded_terms = terms.flatten().field("term").dictionary_encode()
    columns = {
        "ids": query_ids,
        "floors": thresholds,
        "offsets": get_offsets(terms),
        "vocabulary": encoded_terms.dictionary,
        "terms": encoded_terms.indices,
        "weights": terms.flatten().field("weight"),
    }
    packed = {name: as_single_list(values) for name, values in columns.items()}
    return pa.table({"number": queries["block"][:1], **packed})


def _batch_into_shards(batches: Batches, shard_terms: int) -> Iterator[pa.Table]:
    """Buffer consecutive documents, yielding a shard once the term or document limit is reached."""
    buffer, term_count, doc_count = [], 0, 0
    for batch in split_batches(batches, "terms", max(1, shard_terms // 16)):
        for start in range(0, len(batch), _MAX_SHARD_DOCUMENTS):
            buffer.append(batch.slice(start, _MAX_SHARD_DOCUMENTS))
            term_count += get_offsets(buffer[-1]["terms"])[-1]
            doc_count += len(buffer[-1])
            if term_count >= shard_terms or doc_count >= _MAX_SHARD_DOCUMENTS:
                yield pa.Table.from_batches(buffer)
                buffer, term_count, doc_count = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_inverted_index(docs: pa.Table) -> pa.RecordBatch:
    """Build one shard, sorting documents by length so that impacts are similar within a block."""
    lengths = pc.list_value_length(docs["terms"]).to_numpy().astype(np.int64)
    length_order = np.argsort(lengths, kind="stable")
    encoded_terms = pc.list_flatten(docs["terms"]).dictionary_encode().combine_chunks()
    keys = encoded_terms.indices.to_numpy().astype(np.int64)
    keys <<= 16
    keys |= np.repeat(np.argsort(length_order).astype(np.uint16), lengths)
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    term_freqs = np.diff(offsets)
    return pa.record_batch(
        {
            "documents": [len(docs)],
            "length": [lengths.sum()],
            "doc_ids": [docs["doc_id"].to_numpy()[length_order]],
            "lengths": [lengths[length_order]],
            "terms": as_lists(
                encoded_terms.dictionary, np.array([0, len(encoded_terms.dictionary)])
            ),
            "frequencies": [np.bincount(keys >> 16).astype(np.int32)],
            "places": [keys.astype("<u2").tobytes()],
            "counts": [
                term_freqs.astype(
                    np.min_scalar_type(term_freqs.max(initial=0))
                ).tobytes()
            ],
        }
    )


def _open_shard(
    shard: pa.StructScalar, vocabulary: pa.Array, scoring: BM25, mean_length: float
) -> tuple[PostingLists, np.ndarray]:
    """Return the shard's posting lists for ``vocabulary``, and each term's list index or -1."""
    vocab_ids = pc.index_in(shard["terms"].values, vocabulary).fill_null(-1).to_numpy()
    term_to_list = np.full(len(vocabulary), -1)
    term_to_list[vocab_ids[vocab_ids >= 0]] = np.arange(
        np.count_nonzero(vocab_ids >= 0)
    )

    doc_freqs = shard["frequencies"].values.to_numpy()
    posting_mask = np.repeat(vocab_ids >= 0, doc_freqs)
    doc_indices = np.frombuffer(shard["places"].as_buffer(), "<u2")[posting_mask]
    byte_width = (
        len(shard["counts"].as_buffer()) // len(posting_mask)
        if len(posting_mask)
        else 1
    )
    term_freqs = np.frombuffer(shard["counts"].as_buffer(), f"<u{byte_width}")[
        posting_mask
    ]
    impacts = scoring.impacts(
        term_freqs, (shard["lengths"].values.to_numpy() / mean_length)[doc_indices]
    )
    doc_ids = shard["doc_ids"].values.to_numpy()
    return (
        PostingLists(
            doc_ids, sizes_to_offsets(doc_freqs[vocab_ids >= 0]), doc_indices, impacts
        ),
        term_to_list,
    )


def _search_tiles(
    scoring: BM25, mean_length: float, k: int, batches: Batches
) -> Batches:
    """Yield the top ``k`` hits for each query in this task, across all of the task's shards."""
    query_ids, top_hits = {}, {}
    for shard, block in (tile for batch in batches for tile in zip(*batch.columns)):
        block_id = block["number"].as_py()
        if block_id not in top_hits:
            query_ids[block_id] = pa.array(block["ids"].as_py(), pa.int64())
            top_hits[block_id] = [
                TopKHits(floor=threshold) for threshold in block["floors"].as_py()
            ]
        terms, weights, term_offsets = (
            block[name].values.to_numpy() for name in ("terms", "weights", "offsets")
        )
        postings, term_to_list = _open_shard(
            shard, block["vocabulary"].values, scoring, mean_length
        )
        list_ids = term_to_list[terms]
        offsets = sizes_to_offsets(list_ids >= 0)[term_offsets].tolist()
        list_ids, weights = list_ids[list_ids >= 0], weights[list_ids >= 0]
        top_hits[block_id] = [
            postings.search(list_ids[start:end], weights[start:end], hits, k)
            for start, end, hits in zip(offsets, offsets[1:], top_hits[block_id])
        ]
        del postings
    for block_id, block_hits in top_hits.items():
        doc_ids, scores, _ = zip(*block_hits)
        hit_query_ids = query_ids[block_id].take(
            np.repeat(np.arange(len(block_hits)), list(map(len, scores)))
        )
        hits = {"doc_id": np.concatenate(doc_ids), "score": np.concatenate(scores)}
        yield pa.record_batch({"query_id": hit_query_ids, **hits})
