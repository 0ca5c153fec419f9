"""Tests for requests, race-by-race forecasts, entry lists and backtests, using synthetic data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from formcast.features import PRE_RACE_FEATURES
from formcast.history.feature_table import training_features
from formcast.plans import archive_forecasts
from formcast.season.context import Season
from formcast.season.requests import predict_named_race
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    override_slice_size,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def season(spark):
    roster_rows = [
        (1, 1, 7, "Ada"),
        (2, 1, 8, "Bo"),
        (3, 1, 7, "Ada"),
        (4, 1, None, None),
    ]
    roster_rows += [(5, 2, 7, "Cy")]
    races = [
        (1, 1, "hill cup (2 Nov)"),
        (2, 1, "Hill Cup (9 Nov)"),
        (3, 1, "Hill Cup (9 Mar)"),
    ]
    roster_schema = "roster_id long, league_id long, driver_id long, driver_name string"
    results = [(1, None, None, "1", "Bo"), (2, None, None, "1", "Cy")]
    tables = {
        "roster": make_df(spark, roster_schema, roster_rows),
        "race_calendar": table(spark, "race_calendar", races),
        "grid_overrides": table(spark, "grid_overrides", [(2, 8, 9)]),
        "season_results": table(spark, "season_results", results),
    }
    return Season(spark, tables, date(2025, 10, 1))


def test_entry_features_match_row_appended_to_archive(spark, odd_tables, forest):
    race_id = 2 * 10**12
    # One case per race: hot driver and team keys, typical keys, a new driver at an unknown circuit.
    rows = [
        (race_id, 3, 1, 1, "4"),
        (race_id + 1, 5, 20, 12, "x"),
        (race_id + 2, None, 500, 500, "1"),
    ]
    schema = "race_id long, circuit_id long, driver_id long, constructor_id long, grid string"
    entries_df = make_df(spark, schema, rows)
    new_ids = dict.fromkeys(["result_id", "qualify_id", "standing_id"], col("race_id"))

    def append_entries(name):
        return odd_tables[name].unionByName(
            entries_df.withColumns(new_ids), allowMissingColumns=True
        )

    table_names = ("race_results", "qualifying", "driver_standings", "races")
    features_df = training_features(
        {**odd_tables, **{name: append_entries(name) for name in table_names}}
    )
    expected_df = forest.score(
        features_df.filter(col("race_id") >= race_id), "win_probability"
    )

    duplicated_df = entries_df.union(entries_df.withColumn("race_id", lit(1)))
    predictions = archive_forecasts.predict_entries(
        forest, duplicated_df, odd_tables
    ).toArrow()
    columns = ["race_id", "driver_id", *PRE_RACE_FEATURES, "win_probability"]
    actual = predictions.sort_by(
        [("race_id", "ascending"), ("win_probability", "descending")]
    )
    assert_same_rows(actual[3:].select(columns), expected_df.select(columns).toArrow())
    assert actual["race_rank"].to_pylist() == [1, 2, 3, 1, 1, 1]


@pytest.mark.parametrize("slice_rows", [1000, 2])
def test_season_replay_matches_hand_computed_results(spark, slice_rows):
    schema = "result_id int, race_id int, driver_id int, finish_position double, probability double"
    results = [
        (1, 10, 1, 2.9, 0.6),
        (2, 10, 2, 1.0, 0.3),
        (3, 10, 2, 9.0, 0.9),
        (4, 20, 1, None, 0.4),
        (5, 20, 2, 11.0, 0.4),
        (6, 30, 2, 10.0, 0.2),
        (7, 30, 3, 1.0, 0.7),
    ]
    scored_df = make_df(spark, schema, results).selectExpr(
        "*", "1 AS league_id", "2021 AS race_year"
    )
    columns = ["races_left", "points_before", "race_rank", "forecast_points", "is_pick"]
    with override_slice_size(spark, slice_rows):
        replayed_df = archive_forecasts.replay_seasons(scored_df)
    assert collect_sorted_tuples(
        replayed_df, "result_id", *columns, "final_points", "is_champion"
    ) == [
        (1, 3, 0, 1, 3 * 25, True, 18, False),
        (2, 3, 0, 2, 3 * 18, False, 26, True),
        (4, 2, 18, 1, 18 + 2 * 25, True, 18, False),
        (5, 2, 25, 2, 25 + 2 * 18, False, 26, True),
        (6, 1, 25, 2, 25 + 18, True, 26, True),
        (7, 1, 0, 1, 25, False, 25, False),
    ]
    accuracy_df = archive_forecasts.pick_accuracy(replayed_df)
    assert collect_sorted_tuples(accuracy_df) == [
        (1, 1, 1, 1.0),
        (2, 1, 0, 0.0),
        (3, 1, 0, 0.0),
    ]


def test_backtest_rejects_years_overlapping_validation_split(odd_tables, forest):
    with pytest.raises(ValueError, match="val years 2020-2020 overlap"):
        archive_forecasts.backtest_championship(forest, odd_tables, (2020, 2024))
