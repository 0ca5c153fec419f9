"""Tests for queries on Parquet files that differ from the declared schema. All data is synthetic."""

import pytest

from formcast.history import queries as history
from formcast.learning import queries as learning
from formcast.season import queries as season
from tests.support import column, write_parquet_tables, collect_sorted_tuples

RESULT_SCHEMA = "league_id bigint, driver_name string, race_name string, race_id int"
# File order is C, G, A, E, B, F, D; race_id order is A to G.
RESULT_ROWS = [(1, "Ada", name, "ABCDEFG".index(name) + 1) for name in "CGAEBFD"]


@pytest.mark.parametrize(
    "id_column, latest_first", [("race_id", "GFEDC"), ("other", "DFBEA")]
)
def test_undated_results_sort_by_race_id_with_file_order_fallback(
    spark, tmp_path, id_column, latest_first
):
    results = (RESULT_SCHEMA.replace("race_id", id_column), RESULT_ROWS)
    recent_df = season.recent_results(
        spark, write_parquet_tables(tmp_path, season_results=results)
    )
    assert column(recent_df, "race_name", "recency") == list(latest_first)
    assert dict(recent_df.dtypes)["race_date"] == "timestamp_ntz"


def test_completed_races_uses_available_identifier_columns(spark, tmp_path):
    results = (
        "league_id bigint, race string, round int",
        [(1, " Hill ", 1), (1, "hill", None)],
    )
    completed_df = season.completed_races(
        spark, write_parquet_tables(tmp_path, season_results=results)
    )
    assert collect_sorted_tuples(completed_df) == [(1, "1", 1), (1, "hill", 2)]


def test_team_rank_defaults_to_999_without_team_column(spark, tmp_path):
    roster = ("roster_id bigint, league_id bigint, driver_name string", [(1, 1, "Ada")])
    form_df = season.team_form(spark, write_parquet_tables(tmp_path, roster=roster))
    assert collect_sorted_tuples(form_df) == [(1, 1, None, 0.0, 0.0, 0.0, 999)]


def test_training_sets_require_race_year_column(spark, tmp_path):
    folder = write_parquet_tables(
        tmp_path, races=("race_id bigint, circuit_id bigint", [(1, 1)])
    )
    with pytest.raises(ValueError, match="races lacks required columns: race_year"):
        learning.prepare_training_sets(spark, folder)


def test_resolves_aliases_casts_types_and_null_fills_optional_columns(spark, tmp_path):
    schema = "raceId int, driverId int, constructorId int, grid int, position double, points float"
    folder = write_parquet_tables(
        tmp_path,
        race_results=(schema, [(5, 6, 7, 2, 1.0, 12.5)]),
        races=("raceId string, year string, circuitId int", [("5", "2020", 9)]),
    )
    enriched_df = history.enrich_results(spark, folder)
    assert collect_sorted_tuples(enriched_df) == [
        (1, 5, 6, 7, 2, 1, 12.5, 2020, None, 9, *[None] * 5)
    ]
