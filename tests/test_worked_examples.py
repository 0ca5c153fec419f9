"""Tests for report queries on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from formcast.history import queries as history
from formcast.season import queries as season
from tests.support import write_parquet_tables, collect_sorted_tuples


def results(*rows):
    """Build race_results rows from (race, driver, position, points, grid) tuples, with IDs from 1."""
    columns = ("race_id", "driver_id", "finish_position", "points", "grid")
    return [
        {"result_id": result_id, "constructor_id": 1, **dict(zip(columns, row))}
        for result_id, row in enumerate(rows, start=1)
    ]


def make_races(*years):
    common_fields = {"league_id": 1, "circuit_id": 1}
    return [
        {
            "race_id": race_id,
            "race_year": year,
            "race_name": f"Race {race_id}",
            **common_fields,
        }
        for race_id, year in enumerate(years, start=1)
    ]


def roster(*driver_names):
    return [
        {
            "roster_id": roster_id,
            "league_id": 1,
            "driver_id": roster_id,
            "driver_name": name,
        }
        for roster_id, name in enumerate(driver_names, start=1)
    ]


def make_season_results(*rows):
    """Build season_results rows from (driver, position, date, fastest lap) tuples."""
    columns = ("driver_name", "finish_position", "race_date", "fastest_lap")
    return [{"league_id": 1, **dict(zip(columns, row))} for row in rows]


def test_race_podiums(spark, tmp_path):
    full_race = [
        (1, 10, "10"),
        (1, 11, "2"),
        (1, 11, "3"),
        (1, 12, "R"),
        (1, 13, "2.0"),
        (1, 14, "11"),
    ]
    two_driver_race = [(2, 10, "1"), (2, 10, "2"), (2, 11, "3")]
    unmatched_race = [(9, 12, "3"), (9, 11, "2"), (9, 10, "1")]
    data_dir = write_parquet_tables(
        tmp_path,
        race_results=results(*full_race, *two_driver_race, *unmatched_race),
        races=make_races(2020, 2020),
    )
    assert collect_sorted_tuples(history.race_podiums(spark, data_dir)) == [
        (1, "Race 1", 2020, 11, 13, 10),
        (9, None, None, 10, 11, 12),
    ]


def test_form_leaders(spark, tmp_path):
    declining_driver = [
        (1, 1, "1", "25"),
        (2, 1, "5", "9"),
        (3, 1, "R", "x"),
        (4, 1, "9", "3"),
        (5, 1),
    ]
    other_drivers = [
        (4, 2, "1", "20"),
        (5, 2),
        (4, 3, "7", "6"),
        (5, 3),
        (4, 4, "8", "4"),
        (5, 4),
    ]
    new_and_absent_drivers = [(5, 5, "1", "25"), (4, 6, "2", "99")]
    data_dir = write_parquet_tables(
        tmp_path,
        race_results=results(
            *declining_driver, *other_drivers, *new_and_absent_drivers
        ),
        races=make_races(*[2020] * 6),
        drivers=[{"driver_id": 2, "surname": "Bo"}],
    )
    assert collect_sorted_tuples(history.form_leaders(spark, data_dir)) == [
        (1, 1, 5, 2, "Bo", 20, 1),
        (1, 2, 5, 1, None, (9 + 3) / 2, 1 / 4),
        (1, 3, 5, 3, None, 6, 0),
    ]


def test_audit_history(spark, tmp_path):
    data_dir = write_parquet_tables(
        tmp_path,
        race_results=results(
            (1, 1, "\\N", "", " 3"), (1, 1, "3rd", "1"), (7, 2, "1", "NaN")
        ),
        qualifying=[
            {"qualify_id": 4, "race_id": 1, "driver_id": 1, "qual_position": "pole"}
        ],
        races=[
            *make_races(2020),
            {"race_id": 2},
            {"race_id": 3, "race_year": 2020, "circuit_id": 8},
        ],
        drivers=[{"driver_id": 1}],
        constructors=[{"constructor_id": 1}],
        circuits=[{"circuit_id": 1}],
    )
    assert collect_sorted_tuples(history.audit_history(spark, data_dir)) == [
        ("qualifying", 4, "qual_position", "not_a_number"),
        ("race_results", 2, "driver_id", "repeated"),
        ("race_results", 2, "finish_position", "not_a_number"),
        ("race_results", 3, "driver_id", "unmatched"),
        ("race_results", 3, "points", "not_a_number"),
        ("race_results", 3, "race_id", "unmatched"),
        ("races", 2, "circuit_id", "missing"),
        ("races", 2, "race_year", "missing"),
        ("races", 3, "circuit_id", "unmatched"),
    ]


def test_match_driver_names(spark, tmp_path):
    data_dir = write_parquet_tables(
        tmp_path,
        roster=roster("Ada", "Ada", "Bo"),
        season_results=make_season_results(
            *zip(["Ada", "Ada", "A.", "A", "ada", "Bee", None])
        ),
        driver_aliases=[
            (1, "A.", "Ada"),
            (1, "A", "A."),
            (1, "Ada", "Bo"),
            (2, "Bee", "Bo"),
        ]
        * 2,
    )
    assert collect_sorted_tuples(season.match_driver_names(spark, data_dir)) == [
        (1, "A", "A.", "alias", False, 1),
        (1, "A.", "Ada", "alias", True, 1),
        (1, "Ada", "Ada", "roster", True, 2),
        (1, "Bee", "Bee", "none", False, 1),
        (1, "ada", "ada", "none", False, 1),
    ]


def test_resolve_alias_chains(spark, tmp_path):
    alias_targets = {
        "a": "b",
        "b": "c",
        "c": "Ada",
        "Ada": "a",
        "d": "gone",
        "x": "y",
        "y": "z",
        "z": "y",
    }
    alias_rows = [(1, *pair) for pair in alias_targets.items()]
    data_dir = write_parquet_tables(
        tmp_path, roster=roster("Ada"), driver_aliases=alias_rows
    )
    assert collect_sorted_tuples(season.resolve_alias_chains(spark, data_dir)) == [
        (1, "Ada", "roster", "Ada", 0),
        (1, "a", "roster", "Ada", 3),
        (1, "b", "roster", "Ada", 2),
        (1, "c", "roster", "Ada", 1),
        (1, "d", "dead_end", "gone", 1),
        *((1, name, "loop", None, None) for name in "xyz"),
    ]


def test_title_contenders(spark, tmp_path):
    data_dir = write_parquet_tables(
        tmp_path,
        roster=roster("Ada", "Bo", "Cy"),
        season_results=make_season_results(
            ("Ada", "1"), ("Ada", "9"), ("Bo", "12", None, "1:20.0")
        ),
        race_calendar=[(1, 1, "Hill Cup (9 Mar)"), (2, 1, "Sea Cup (2 Nov)")],
    )
    assert collect_sorted_tuples(season.title_contenders(spark, data_dir)) == [
        (1, 1, "Ada", 27, 1, 53, 27, True),
        (2, 1, "Bo", 1, 1, 27, 27, True),
        (3, 1, "Cy", 0, 1, 26, 27, False),
    ]


def test_championship_leaders(spark, tmp_path):
    day1, day2, day3 = (f"2025-03-0{day}" for day in (1, 2, 3))
    tied_results = [
        ("Bo", "1", day1),
        ("Ada", "2", day1),
        ("A.", "1", day2),
        ("Bo", "2", day2),
    ]
    no_change_results = [("Guest", "1", day3), ("Bo", "15", day3), ("Bo", "1", "soon")]
    data_dir = write_parquet_tables(
        tmp_path,
        roster=roster("Ada", "Bo"),
        season_results=make_season_results(*tied_results, *no_change_results),
        driver_aliases=[(1, "A.", "Ada")],
    )
    assert collect_sorted_tuples(season.championship_leaders(spark, data_dir)) == [
        (1, date(2025, 3, 1), "Bo", 25, False),
        (1, date(2025, 3, 2), "Ada", 43, True),
        (1, date(2025, 3, 3), "Ada", 43, False),
    ]


def test_audit_season(spark, tmp_path):
    race_date = "2025-03-09"
    data_dir = write_parquet_tables(
        tmp_path,
        roster=roster("Ada", "Ada", None),
        season_results=make_season_results(
            *[("Guest", "1", race_date)] * 3, ("A.", "DNF", "2025-02-30")
        ),
        driver_aliases=[(1, "A.", "Ada")],
        race_calendar=[(1, 1, "Hill Cup (9 Mar)"), (2, 1, "Sea Cup (31 Feb)")],
        grid_overrides=[(1, 1, 5), (1, 77, 6)],
    )
    assert collect_sorted_tuples(
        season.audit_season(spark, data_dir).drop("league_id")
    ) == [
        ("grid_overrides", "driver_id", "unmatched", 1, "77"),
        ("race_calendar", "race_name", "undated", 1, "Sea Cup"),
        ("roster", "driver_name", "missing", 1, None),
        ("roster", "driver_name", "repeated", 1, "Ada"),
        ("season_results", "driver_name", "repeated", 2, "Guest"),
        ("season_results", "driver_name", "unmatched", 3, "Guest"),
        ("season_results", "finish_position", "not_a_number", 1, "DNF"),
        ("season_results", "race_date", "not_a_date", 1, "2025-02-30"),
    ]
