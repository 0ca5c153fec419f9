import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from formcast.llm import queries, simhash
from formcast.llm.bit_slices import find_close_pairs
from formcast.llm.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import data_dir, make_df, settings


def reference_simhash(text):
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = Counter(
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    )
    bit_counts = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(starts)
    )


def brute_force_groups(values, radius):
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_groups({value for _, value in fingerprints}, 2)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def make_clustered_fingerprints(seed, num_clusters, count, max_flips):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count))
    values = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips]
    return np.array(values, np.uint64)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    for text in EDGE_CASE_TEXTS:
        assert simhash.compute_simhash((text or "").encode()) == reference_simhash(text)
    spark_hash = spark.range(1).select(xxhash64(lit("a b É"))).first()[0]
    assert simhash.compute_simhash("A\n\tb  É".encode()) == spark_hash % 2**64


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    values = make_clustered_fingerprints(radius, 4, 500, 5)
    offsets = [0, 1, 64, 66, 130, 500]
    pair_batches = find_close_pairs(values, np.array(offsets), radius)
    assert sorted(
        pair for later, earlier in pair_batches for pair in zip(earlier, later)
    ) == [
        (i, j)
        for start, end in zip(offsets, offsets[1:])
        for i, j in combinations(range(start, end), 2)
        if int(values[i] ^ values[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_clusters(spark):
    values = make_clustered_fingerprints(0, 2, 700, 6).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        actual = simhash.cluster_fingerprints(
            fingerprints_df, bucket_limit=24
        ).collect()
    groups = brute_force_groups(set(values), 2)
    assert sorted(actual) == sorted((value, min(groups[value])) for value in values)


def test_connected_components_maps_chain_and_hub_graphs_to_minimum_node(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, spoke) for spoke in range(200, 300))]
    edges_df = make_df(
        spark, "node long, root long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 200) for node in (*range(201, 300), 500)]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_groups_and_deduplicates_edge_case_rows_and_near_duplicates(spark):
    base_text = generate_text(0, 3000)
    rows = [
        *make_edge_case_documents(),
        *((n, base_text + f" note {n}") for n in range(20)),
        (30, base_text.upper()),
    ]
    docs = documents(spark, rows)
    actual = simhash.find_near_duplicates(docs).collect()
    expected = Counter(brute_force_components(rows))
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in actual) == expected
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_keys = {row.keeper for row in actual}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        key.doc_id for key in canonical_keys
    )
    assert len(canonical_keys) < len(rows) - 20


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_documents()]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_components(rows)
    ]
    report = queries.near_copies(spark, data_dir("sf0.001")).collect()
    assert sorted(row[:3] for row in report) == sorted(expected)
