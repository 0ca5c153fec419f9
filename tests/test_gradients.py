"""Tests for block caching and histogram precision in gradient boosting."""

import gc
import pickle

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from formcast.learning.blocks import Block
from formcast.learning.gradients import BoostingRound, at_base_score
from formcast.learning.imbalance import ClassSizes, without_oversampling
from formcast.learning.matrix import TrainingMatrix
from formcast.learning.models import fit_trees


def test_cached_blocks_are_small_and_are_not_serialized_twice(spark, monkeypatch):
    features = array(*(col("id") % float(modulus) for modulus in range(2, 18))).alias(
        "features"
    )
    winner = (col("id") % 2).cast("int").alias("winner")
    train_df = spark.range(60_000).select(
        col("id").alias("result_id"), winner, features
    )
    matrix = TrainingMatrix(without_oversampling(train_df), ClassSizes(30_000, 30_000))
    pickled_sizes = []
    original_count = BoostingRound.count

    def spy_count(boosting_round, scored_rdd, *args):
        pickled_sizes.extend(scored_rdd.map(pickle.dumps).map(len).collect())
        assert scored_rdd.getStorageLevel().deserialized
        return original_count(boosting_round, scored_rdd, *args)

    monkeypatch.setattr(BoostingRound, "count", spy_count)
    fit_trees(matrix, "gradient_boosting", maxIter=1, maxDepth=1)
    assert max(pickled_sizes) < 1 << 20 and sum(pickled_sizes) < 26 * 60_000


@pytest.mark.parametrize("weight", [19, 2**46 + 6])
def test_histogram_totals_are_exact_beyond_double_precision(weight):
    num_rows = 50_001
    bins = np.ones((3, num_rows), np.uint8)
    block = Block(
        np.arange(num_rows, dtype=np.uint64), np.ones(num_rows, np.uint8), bins
    )
    scored_block = at_base_score(0.0, 1, ["first"], block)
    (totals,) = BoostingRound((), 2, weight, 1)._tally(
        [], np.array([True]), 3, [scored_block]
    )
    expected_last_bin = [num_rows * (weight // 2), num_rows * (weight // 4), num_rows]
    assert totals.tolist() == [[[[0, 0, 0], expected_last_bin]] * 3]


def test_histogram_worker_freezes_existing_objects_to_skip_gc_scans(spark):
    block = Block(
        np.arange(9, dtype=np.uint64), np.ones(9, np.uint8), np.ones((1, 9), np.uint8)
    )
    freeze_count = spark.sparkContext.accumulator(0)

    def score_and_record_freeze_count(block):
        freeze_count.add(gc.get_freeze_count())
        return at_base_score(0.0, 1, ["first"], block)

    scored_rdd = spark.sparkContext.parallelize([block], 1).map(
        score_and_record_freeze_count
    )
    totals = BoostingRound((), 2, 4, 4).count(
        scored_rdd, [], np.array([[0]]), np.array([True])
    )
    assert totals.tolist() == [[[[0, 0, 0], [18, 9, 9]]]]
    assert freeze_count.value > 10_000
