"""Tests for the current season's schedule, points and form calculations."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import udf
from formcast.functions.points import PointsScale
from formcast.season import form, schedule, standings
from formcast.season.context import Season
from formcast.season.grid import build_starting_grid
from tests.support import column, make_df, table, collect_sorted_tuples

TODAY = date(2025, 10, 1)


@pytest.fixture
def season(spark):
    """Build a one-league season with four roster entries, one completed race and two remaining."""
    roster_entries = [("Ada", "Red"), ("Bo", "Red"), ("Cy", None), (None, "Blue")]
    calendar_entries = [
        "Hill Cup (9 Mar)",
        "Lake Cup - Town (1 Oct)",
        "Sea Cup (2 Nov)",
    ]
    rows_by_table = {
        "roster": [
            (n, 1, n, None, *entry, None, None)
            for n, entry in enumerate(roster_entries, start=1)
        ],
        "race_calendar": [
            (n, 1, text) for n, text in enumerate(calendar_entries, start=1)
        ],
        "season_results": [
            (1, "Hill Cup", "2025-03-09", "1", "C.", None, None),
            (1, "Hill Cup", "2025-03-09", "2", "Bo", None, "1:20.0"),
        ],
        "driver_aliases": [(1, "C.", "Cy")],
        "grid_overrides": [(3, 3, 1)],
    }
    return Season(
        spark,
        {name: table(spark, name, rows_by_table[name]) for name in rows_by_table},
        TODAY,
    )


def test_parse_calendar_uses_given_year_and_reference_date(spark):
    cases = {
        "North Cup - Oslo (29 Feb)": (
            "North Cup - Oslo",
            date(2028, 2, 29),
            False,
            "Upcoming",
        ),
        "North Cup (6jan) - completed": (
            "North Cup",
            date(2028, 1, 6),
            True,
            "Completed",
        ),
        "North (5 Jan) Cup": ("NorthCup", date(2028, 1, 5), False, "Upcoming"),
        "South Cup (31 Feb) (1 Mar)": ("South Cup", None, False, "Next"),
        "South Cup (3 March)": ("South Cup (3 March)", None, False, "Next"),
    }
    calendar_df = table(
        spark, "race_calendar", [(n, 1, text) for n, text in enumerate(cases)]
    )
    season = Season(
        spark, {"race_calendar": calendar_df}, date(2027, 12, 31), year=2028
    )
    assert [
        row[2:] for row in collect_sorted_tuples(schedule.parse_calendar(season))
    ] == list(cases.values())


def test_completed_races_uses_all_race_identifier_columns(spark):
    results_df = make_df(
        spark, "league_id int, race string, round int", [(1, " Hill", 4), (1, None, 4)]
    )
    assert collect_sorted_tuples(schedule.completed_races(results_df)) == [
        (1, "4", 2),
        (1, "hill", 1),
    ]
    assert schedule.completed_races(results_df.select("league_id")).isEmpty()


def test_points_scale_and_lap_bonus_are_configurable(spark, season):
    custom_season = Season(
        spark, season.tables, TODAY, scale=PointsScale((9, 6), lap_bonus=2)
    )
    points_df = standings.award_points(custom_season)
    assert collect_sorted_tuples(points_df, "driver_name", "points") == [
        ("Bo", 8),
        ("Cy", 9),
    ]


def test_team_form_uses_defaults_when_roster_has_no_team_column(season):
    season_without_teams = season.with_tables(roster=season.roster.drop("team_name"))
    form_df = form.with_team_form(
        form.compute_recent_form(season_without_teams), season_without_teams
    )
    assert set(
        collect_sorted_tuples(form_df, "team_mean", "team_std", "team_rank")
    ) == {(0, 0, 999)}


def test_each_distinct_race_name_is_normalised_once_per_league(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf
    def normalise_name(name):
        call_count.add(1)
        return name and name.lower()

    rows = [(1, "Coast"), (1, "COAST"), (1, None), (2, "Coast")] * 50
    results_df = make_df(spark, "league_id bigint, race_name string", rows)
    actual = schedule.completed_races(results_df, normalise_name).collect()
    assert sorted(map(tuple, actual)) == [(1, "coast", 100), (2, "coast", 50)]
    assert call_count.value == 4
