"""Tests for generating synthetic winner rows by oversampling."""

import numpy as np

from formcast.learning.imbalance import ClassSizes, oversample
from tests.support import get_executed_plan, make_df


def test_oversample_interpolates_with_one_join_and_no_interpreted_lambda(spark):
    vectors = np.random.default_rng(3).normal(size=(100, 3))
    rows = [(n, int(n < 10), vector) for n, vector in enumerate(vectors.tolist())]
    train_df = make_df(
        spark, "result_id long, winner int, features array<double>", rows
    )
    synthetic_df = oversample(train_df, ClassSizes(10, 90), 3).filter("is_synthetic")
    plan = get_executed_plan(synthetic_df).partition("Initial Plan")[0]
    assert plan.count("Join") == 1 and "lambdafunction" not in plan
    synthetic_rows = synthetic_df.collect()
    assert sorted(row.row_id for row in synthetic_rows) == list(range(1, 81))
    for row in synthetic_rows:
        base = vectors[row.base_id]
        neighbour = vectors[row.neighbour_id]
        assert row.features == (base + row.blend * (neighbour - base)).tolist()
