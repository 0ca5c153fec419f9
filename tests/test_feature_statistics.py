"""Tests for the feature statistics used to fit preprocessing."""

import math

import pytest

from formcast.learning.preprocessing import feature_statistics
from tests.support import get_executed_plan, make_df, collect_sorted_tuples


def test_aggregates_numeric_features_without_exploding_rows(spark):
    df = make_df(
        spark, "grid double, wins int", [(1.0, None), (5.0, None), (None, None)]
    )
    stats_df = feature_statistics(df, ["grid", "wins"])
    assert collect_sorted_tuples(stats_df) == [
        ("grid", None, 3, 1, 6, 3, pytest.approx(math.sqrt(8 / 3))),
        ("wins", None, 3, 3, None, None, None),
    ]
    assert "Generate" not in get_executed_plan(stats_df).rpartition("Aggregate")[2]
    assert feature_statistics(df.limit(0), ["grid"]).isEmpty()
