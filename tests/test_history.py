"""Tests for historical features on worked examples, and for stored table maintenance."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from formcast.history.driver_form import group_by_driver, with_rolling_form
from formcast.history.feature_table import feature_coverage, training_features
from formcast.history.leak_free import leak_free_features
from formcast.history.results import clean_results
from formcast.history.team_record import group_by_team, with_team_record
from formcast.sources.folders import latest_version
from tests.support import (
    assert_same_rows,
    column,
    override_slice_size,
    table,
    collect_sorted_tuples,
)


def result(result_id, race_id, driver_id=1, constructor_id=1, **overrides):
    ids = {"result_id": result_id, "race_id": race_id, "driver_id": driver_id}
    return {
        **ids,
        "constructor_id": constructor_id,
        "recorded_at": datetime(2024, 1, 1),
        **overrides,
    }


def test_rolling_form_uses_only_prior_results(spark):
    career = [
        ("1", 25),
        ("R", 0),
        ("3", 15),
        ("1", 25),
        ("2", 18),
        ("4", 12),
        ("1", 25),
    ]
    rows = [
        result(n, n, finish_position=pos, points=str(points))
        for n, (pos, points) in enumerate(career)
    ]
    form_df = with_rolling_form(
        group_by_driver(clean_results(table(spark, "race_results", rows)))
    )
    expected = {
        "points_moving_avg": [None, 25, 12.5, 40 / 3, 40 / 3, 58 / 3, 55 / 3],
        "win_rate_5": [None, 1, 0.5, 1 / 3, 0.5, 0.4, 0.2],
        "podium_rate_5": [None, 1, 0.5, 2 / 3, 0.75, 0.8, 0.6],
        "avg_position_5": [None, 1, 1, 2, 5 / 3, 1.75, 2.5],
    }
    for name, values in expected.items():
        assert column(form_df, name, "race_id") == pytest.approx(values)


@pytest.mark.parametrize("slice_length", [3, 1000])
def test_team_points_stddev_is_numerically_stable(spark, slice_length):
    large_points = [1e9 + n % 3 for n in range(20)]
    rows = [result(n, n, constructor_id=1, points="0.1") for n in range(20)]
    rows += [
        result(20 + n, n, constructor_id=2, points=str(points))
        for n, points in enumerate(large_points)
    ]
    with override_slice_size(spark, slice_length):
        teams_df = with_team_record(
            group_by_team(clean_results(table(spark, "race_results", rows)))
        )
    stddevs = column(teams_df, "constructor_points_std", "result_id")
    assert stddevs[:20] == [None, None] + [0.0] * 18
    assert stddevs[22:] == pytest.approx(
        [np.std(large_points[:n], ddof=1) for n in range(2, 20)], 1e-5
    )


def test_training_features_tolerate_missing_optional_sources(odd_tables, caplog):
    partial_tables = {
        name: df for name, df in odd_tables.items() if name != "driver_standings"
    }
    partial_tables["qualifying"] = partial_tables["qualifying"].drop("qual_position")
    requested = [
        "tyre_age",
        "points_championship",
        "qual_position_avg",
        "constructor_wins",
    ]
    features_df = training_features(partial_tables, requested)
    assert features_df.columns[-3:] == requested[1:]
    assert "tyre_age" in caplog.text
    assert collect_sorted_tuples(feature_coverage(features_df, requested)) == [
        ("constructor_wins", True, 3, "numeric", odd_tables["race_results"].count()),
        ("points_championship", True, 1, "numeric", 0),
        ("qual_position_avg", True, 2, "numeric", 0),
        ("tyre_age", False, None, None, None),
    ]


def test_leak_free_features_ignore_outcomes_on_or_after_race_date(odd_tables):
    cutoff_date = date(2018, 3, 31)
    later_race_ids = column(
        odd_tables["races"].filter(col("race_date") >= cutoff_date), "race_id"
    )

    def overwrite_outcomes(table_name, *columns):
        is_later_race = col("race_id").isin(later_race_ids)
        return odd_tables[table_name].withColumns(
            {c: when(is_later_race, "1").otherwise(col(c)) for c in columns}
        )

    modified_tables = {
        "races": odd_tables["races"],
        "race_results": overwrite_outcomes("race_results", "finish_position", "points"),
        "qualifying": overwrite_outcomes("qualifying", "qual_position"),
        "driver_standings": overwrite_outcomes("driver_standings", "points"),
    }
    before, after = (
        leak_free_features(tables).filter(col("race_date") <= cutoff_date).toArrow()
        for tables in (odd_tables, modified_tables)
    )
    assert cutoff_date in before["race_date"].to_pylist()
    assert_same_rows(after, before)
