import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from formcast.llm import queries
from formcast.llm.sharding import (
    MATRIX_CELLS,
    sample_communication_matrix,
    compute_shard_sizes,
    shuffle_into_shards,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    has_no_python_udfs,
    load_sample_documents,
)
from tests.support import data_dir


def assert_shards_full_and_contiguous(rows, num_shards):
    sizes = compute_shard_sizes(len(rows), num_shards)
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_matrix_has_exact_marginals_at_any_scale():
    sent = [0, 5, 3 * 10**10, 10**9]
    received = compute_shard_sizes(sum(sent), 7)
    matrix = sample_communication_matrix(sent, received, seed=1)
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        sent,
        received,
    )


def test_matrix_cells_follow_hypergeometric_distribution():
    sent = np.array([10, 30, 60])
    received = np.array([50, 25, 25])
    total = 100
    samples = np.array(
        [sample_communication_matrix(sent, received, seed) for seed in range(4000)]
    )
    mean = np.outer(sent, received) / total
    variance = mean * np.outer(total - sent, total - received) / (total * (total - 1))
    np.testing.assert_allclose(samples.mean(axis=0), mean, atol=0.15)
    np.testing.assert_allclose(samples.var(axis=0), variance, rtol=0.1)


def test_matrix_distribution_matches_uniform_permutations():
    senders = [0, 0, 0, 1, 1, 2, 2]
    shards = [0, 0, 0, 1, 1, 2, 2]
    expected = Counter(
        tuple(np.bincount(np.multiply(order, 3) + shards, minlength=9))
        for order in permutations(senders)
    )
    observed = Counter(
        tuple(sample_communication_matrix([3, 2, 2], [3, 2, 2], seed).ravel())
        for seed in range(expected.total())
    )
    assert observed.keys() == expected.keys()
    assert sum(
        (observed[matrix] - n) ** 2 / n for matrix, n in expected.items()
    ) < 2 * len(expected)


def test_adjacent_rows_are_permuted_uniformly(spark):
    shuffled_rows = (
        shuffle_into_shards(spark.range(24_000, numPartitions=7), 3)
        .orderBy("id")
        .collect()
    )
    positions = np.array(
        [row.shard * 8000 + row.slot for row in shuffled_rows]
    ).reshape(-1, 4)
    permutation_counts = Counter(map(tuple, positions.argsort(axis=1).tolist()))
    assert permutation_counts.keys() == set(permutations(range(4)))
    assert sum((count - 250) ** 2 / 250 for count in permutation_counts.values()) < 50


@pytest.mark.parametrize("cells", [MATRIX_CELLS, 15, 2])
def test_shard_and_slot_are_independent_of_input_order(spark, cells):
    shuffled_df = shuffle_into_shards(
        spark.range(20_003, numPartitions=5), 4, matrix_cells=cells
    )
    rows = shuffled_df.collect()
    assert has_no_python_udfs(shuffled_df)
    assert_shards_full_and_contiguous(rows, 4)
    cells = Counter(
        (row.id * 10 // 20_003, row.shard, row.slot * 5 // 5001) for row in rows
    )
    chi_square = sum((count - 100) ** 2 / 100 for count in cells.values())
    assert len(cells) == 200 and 110 < chi_square < 250


@pytest.mark.parametrize("shards", [97, 5000])
def test_shard_sizes_are_exact_when_shard_count_exceeds_matrix_cells(spark, shards):
    shuffled_df = shuffle_into_shards(
        spark.range(3001, numPartitions=4), shards, matrix_cells=30
    )
    rows = shuffled_df.collect()
    assert sorted(row.id for row in rows) == list(range(3001))
    assert_shards_full_and_contiguous(rows, shards)


def test_shuffle_is_deterministic_per_seed(spark):
    df = spark.range(500, numPartitions=3)
    baseline, same_seed, other_seed = (
        set(shuffle_into_shards(df, 3, seed).collect()) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_shuffle_preserves_edge_case_rows(spark, shards):
    docs = documents(spark, make_edge_case_documents())
    shuffled_df = shuffle_into_shards(docs.withColumn("slot", lit("old")), shards)
    rows = shuffled_df.collect()
    assert shuffled_df.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    assert_shards_full_and_contiguous(rows, shards)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        shuffle_into_shards(spark.range(3), 0)


def test_report_covers_every_document(spark):
    report = queries.shard_assignment(spark, data_dir("sf0.001")).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in load_sample_documents()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in report) == sorted(expected)
    assert_shards_full_and_contiguous(report, 24)
