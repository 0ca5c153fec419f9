"""Tests for histogram aggregation over per-tree bootstrap samples."""

import tracemalloc

import numpy as np
import pytest

from formcast.learning import bootstrap
from formcast.learning.blocks import Block, descend
from formcast.learning.bootstrap import Bootstrap
from formcast.learning.histograms import Level


def test_trees_share_split_cache_and_skip_inactive_nodes():
    rng = np.random.default_rng(1)
    row_seeds = rng.integers(0, 2**63, 500, np.uint64)
    bins = rng.integers(0, 4, (2, 500), "u1")
    block = Block(row_seeds, bins[1] % 2, bins)
    sampler = Bootstrap(range(2), 42, 4, (1, 1))
    root = Level(np.array([0]), np.array([1]), 0, 0)
    feature_ids = np.array([[0], [0]])
    split_cache = {}
    for tree in sampler.trees:
        left, right = sampler._tally(
            block, split_cache, tree, [root], feature_ids, np.array([True, False])
        )
        assert left[0, :2].all() and not left[0, 2:].any() and not right.any()
    assert list(split_cache) == [(0, 1)]


@pytest.mark.parametrize(
    "depth, bins", [(0, 16), (1, 2), (3, 32), (5, 32), (2, 300), (9, 32)]
)
def test_histogram_matches_row_by_row_integer_counts(depth, bins):
    rng, num_rows = np.random.default_rng(depth), 700
    values = rng.integers(0, bins, (5, num_rows), np.min_scalar_type(bins))
    block = Block(
        rng.integers(0, 2**64, num_rows, "u8"),
        rng.integers(0, 2, num_rows, "u1"),
        values,
    )
    levels = [
        Level(*rng.integers(0, [[5], [bins]], (2, 2**n)), 0, 0) for n in range(depth)
    ]
    feature_ids = rng.integers(0, 5, (2**depth, 3))
    multiplier = np.random.SeedSequence([42, 0]).generate_state(1, np.uint64) | 1
    weights = bootstrap._POISSON_TABLE[block.lots * multiplier >> 54]
    expected = np.zeros((*feature_ids.shape, bins, 3), int)
    for row, node, label, weight in zip(
        values.T, descend(values, levels), block.winners, weights
    ):
        expected[node, range(3), row[feature_ids[node]]] += [
            label * weight,
            (1 - label) * weight,
            weight > 0,
        ]
    sampler = Bootstrap(range(1), 42, bins, (1, 1))
    actual = sampler._tally(block, {}, 0, levels, feature_ids, np.ones(2**depth, bool))
    assert actual.dtype == np.int64 and np.array_equal(actual, expected)


def test_large_bin_count_does_not_overflow_into_other_totals(spark):
    def make_negative_block(num_rows):
        zeros = np.zeros(num_rows, np.uint8)
        return Block(
            np.random.default_rng(0).integers(0, 2**64, num_rows, "u8"),
            zeros,
            zeros[None],
        )

    blocks = spark.sparkContext.parallelize([2_500_000], 1).map(make_negative_block)
    totals = Bootstrap(range(1), 42, 1, (1, 1)).count(
        blocks, [], np.array([[0]]), np.array([True])
    )
    assert totals.ravel() / 2_500_000 == pytest.approx([0, 1, 1 - 1 / np.e], rel=0.01)


@pytest.mark.parametrize("depth", [0, 5])
def test_large_block_histogram_matches_sum_of_chunks_with_bounded_memory(depth):
    rng = np.random.default_rng(depth)
    num_rows = 300_001
    values = rng.integers(0, 32, (5, num_rows), "u1")
    block = Block(
        rng.integers(0, 2**64, num_rows, "u8"),
        rng.integers(0, 2, num_rows, "u1"),
        values,
    )
    levels = [
        Level(*rng.integers(0, [[5], [32]], (2, 2**n)), 0, 0) for n in range(depth)
    ]
    tree_args = 0, levels, rng.integers(0, 5, (2**depth, 3)), np.ones(2**depth, bool)
    sampler = Bootstrap(range(1), 42, 32, (1, 1))
    expected = sum(
        sampler._tally(chunk, {}, *tree_args) for chunk in block.parts(10_000)
    )
    tracemalloc.start()
    actual = sampler._tally(block, {}, *tree_args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(actual, expected) and peak_bytes < 14 * num_rows
