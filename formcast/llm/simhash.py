"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

A fingerprint bit is set if it is set in more than half of the text's word shingle hashes.
Fingerprints within Hamming distance ``radius`` are linked, and each connected component is a group.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. The bits are split
into ``radius + 1`` bands: two fingerprints within the radius must match on at least one band, and
so share a bucket. Oversized buckets are split recursively on their remaining bits, which bounds
bucket size without losing matches. Tasks use bit-sliced comparisons and emit a spanning forest
rather than all matching pairs.

Null text and text without words have fingerprint 0 and are matched like any other. Duplicate rows
each get an output row. A group's id is null only if every ``doc_id`` in it is null. Empty input
gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from formcast.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    run_offsets,
    rebatch_by_key,
)
from formcast.llm.bit_slices import BITS, find_close_pairs, unpack_bits
from formcast.llm.components import connected_components, union_components
from formcast.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BUCKET_LIMIT = 8192

_SHINGLE_BATCH_SIZE = 2**16 - 1


def compute_simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_size`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def fingerprints(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``document_key`` and ``fingerprint``, reinterpreted as a signed long."""

    def hash_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            hashes = [
                compute_simhash(text, shingle_size)
                for text in batch["text"].to_pylist()
            ]
            signed_hashes = np.array(hashes, np.uint64).view(np.int64)
            yield pa.record_batch(
                {
                    DOCUMENT_KEY_COLUMN: batch[DOCUMENT_KEY_COLUMN],
                    "fingerprint": signed_hashes,
                }
            )

    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    key_type = texts.schema[DOCUMENT_KEY_COLUMN].dataType.simpleString()
    return map_batches(
        texts, hash_partition, f"{DOCUMENT_KEY_COLUMN} {key_type}, fingerprint long"
    )


def cluster_fingerprints(
    fingerprint_df: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``group``, the smallest ``fingerprint`` in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``fingerprint_df`` is
    read twice, so it should be materialized.
    """
    if not 1 <= 2**radius <= bucket_limit:
        raise ValueError(
            "The radius must be from 0 to the binary logarithm of the bucket limit."
        )

    def find_components() -> DataFrame:
        distinct_fingerprints = fingerprint_df.select("fingerprint").distinct()
        bucketed = reduce(
            DataFrame.union,
            _build_bounded_buckets(distinct_fingerprints, radius, bucket_limit),
        )
        partitioned = bucketed.repartition("bucket").sortWithinPartitions(
            "bucket", "fingerprint"
        )
        edges = map_batches(
            partitioned, partial(_find_spanning_edges, radius), "node long, root long"
        )
        return connected_components(edges).toDF("fingerprint", "group")

    clustered = lookup_join(
        fingerprint_df,
        materialize_with_cleanup(fingerprint_df.sparkSession, find_components),
        ["fingerprint"],
    )
    return clustered.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    ``component_id`` is the smallest id in the group, and ``keeper`` holds that document's key.
    """
    clustered = cluster_fingerprints(
        materialize(fingerprints(docs, shingle_size)), radius
    )
    group_stats = clustered.groupBy("group").agg(
        F.min(DOCUMENT_KEY_COLUMN).alias("keeper"), count("*").alias("component_size")
    )
    return lookup_join(clustered, group_stats, ["group"]).select(
        col(DOCUMENT_KEY_COLUMN)["doc_id"].alias("doc_id"),
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    clustered = cluster_fingerprints(
        materialize(fingerprints(docs, shingle_size)), radius
    )
    retained_keys = materialize(
        clustered.groupBy("group").agg(
            F.min(DOCUMENT_KEY_COLUMN).alias(DOCUMENT_KEY_COLUMN),
            count("*").alias("size"),
        )
    )
    duplicates = lookup_join(
        clustered, retained_keys.filter("size > 1").select("group"), ["group"], "semi"
    )
    return filter_documents_by_key(docs, retained_keys, duplicates)


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame, radius: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame of ``bucket`` and ``fingerprint`` per level of bucket splitting."""
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    zero_mask_df = distinct_fingerprints.sparkSession.range(1, numPartitions=1)
    initial_masks = zero_mask_df.select(_extend_masks(col("id"), radius)).first()[0]
    pending = distinct_fingerprints.withColumn(
        "masks", lit(initial_masks).cast("array<long>")
    )
    while True:
        exploded = pending.select("fingerprint", explode("masks").alias("mask"))
        bucketed = materialize(exploded.select("*", bucket))
        oversized = (
            bucketed.groupBy("bucket", "mask")
            .count()
            .filter(col("count") > bucket_limit)
        )
        buckets_to_split = materialize(
            oversized.withColumn("masks", _extend_masks(col("mask"), radius))
        )
        if buckets_to_split.isEmpty():
            yield bucketed.select("bucket", "fingerprint")
            return
        joined = lookup_join(bucketed, buckets_to_split, ["bucket", "mask"])
        yield joined.filter(col("masks").isNull()).select("bucket", "fingerprint")
        pending = joined.filter(col("masks").isNotNull())


def _extend_masks(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` extensions of ``mask``, assigning its unset bits round-robin."""
    single_bits = lit([1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)])
    unset_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(unset_bits, lambda _, index: index % (radius + 1) == band)
        return aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(radius)), build_band_mask)


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        hashes = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_close_pairs(
            hashes, run_offsets(batch["bucket"].to_numpy()), radius
        ):
            roots = union_components(roots, node_indices[left], node_indices[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
