"""Tests for feature-building shuffles when no table is small enough to broadcast."""

import re

from formcast.history.feature_table import training_features
from formcast.history.sql import TRAINING_FEATURES
from formcast.learning import training_sets
from formcast.operators.ordered import OrderedGroups
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
    collect_sorted_tuples,
)


def test_results_are_shuffled_only_for_window_functions(spark, odd_tables, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        features_df = training_features(odd_tables)
        assert_matches_sql(features_df, TRAINING_FEATURES, odd_dir)
        shuffles = re.findall(
            "Exchange hashpartitioning.*", get_executed_plan(features_df)
        )
    assert not [keys for keys in shuffles if "race_id" in keys and "driver_id" in keys]
    assert not [
        keys for keys in shuffles if re.search(r"isnull\((driver|constructor)_id", keys)
    ]


def test_lookup_within_keeps_duplicates_and_never_matches_null_keys(spark):
    rows = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, None), (5, None, 1)]
    df = make_df(spark, "id int, driver int, race int", rows)
    lookup_rows = [(1, 1, 10), (1, 3, 20), (1, None, 30), (None, 1, 40)]
    points_df = make_df(spark, "driver int, race int, points int", lookup_rows)
    driver_groups = OrderedGroups.of(df, ["driver"], ["id"])
    joined_df = driver_groups.lookup_within(df, points_df, ["race", "driver"])
    assert collect_sorted_tuples(joined_df, "id", "points") == [
        (1, 10),
        (2, 10),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_materialize_features_joins_lookup_tables_without_reshuffling(
    spark, odd_tables, monkeypatch
):
    def collect_with_plan(df):
        return df.toArrow(), get_executed_plan(df).split("\n+- == Initial Plan")[0]

    monkeypatch.setattr(training_sets, "materialize", collect_with_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual, plan = training_sets.materialize_features(odd_tables)
    assert len(re.findall(r"SortMergeJoin \[driver_id#\w+, race_id#", plan)) == 2
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert not [keys for keys in shuffles if "race_id" in keys and "driver_id" in keys]
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    keys = ["result_id", "league_id", "race_year"]
    assert_same_rows(actual, training_features(odd_tables, keys=keys).toArrow())
