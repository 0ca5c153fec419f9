"""Archive reports: race podiums and driver form rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from formcast.history.driver_form import ENTRY_KEYS, group_by_driver, with_rolling_form
from formcast.history.results import clean_results, join_dimensions
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import first_row_per_group, leaderboard, pivot_top_n
from formcast.sources.tables import Tables


def race_podiums(tables: Tables) -> DataFrame:
    """Return the top three drivers of each race that has at least three finishers, one row per race.

    Multiple rows for the same driver and race are deduplicated, keeping the best finish.
    """
    finish_order = ["finish_position", "result_id"]
    podium_columns = ["winner_id", "second_id", "third_id"]
    finishers = clean_results(tables["race_results"]).dropna(subset=["finish_position"])
    podiums = pivot_top_n(
        first_row_per_group(finishers, ENTRY_KEYS, finish_order),
        ["race_id"],
        finish_order,
        "driver_id",
        podium_columns,
    )
    race_columns = ["race_name", "race_year"]
    return join_dimensions(podiums, tables, race_columns).select(
        "race_id", *race_columns, *podium_columns
    )


def form_leaders(tables: Tables, top_n: int = 3) -> DataFrame:
    """Return the top drivers by rolling mean points before each league's latest archived race."""
    results = clean_results(tables["race_results"])
    latest_races = (
        tables["races"]
        .join(results.select("race_id").distinct(), "race_id")
        .groupBy("league_id")
        .agg(F.max("race_id").alias("race_id"))
    )
    entrants = (
        results.join(latest_races, "race_id")
        .groupBy("league_id", "driver_id")
        .agg(F.min("result_id").alias("result_id"))
    )
    entrant_results = lookup_join(
        results, entrants.select("driver_id").distinct(), ["driver_id"], "semi"
    )
    form_df = (
        with_rolling_form(group_by_driver(results), entrant_results)
        .join(entrants.drop("driver_id"), "result_id")
        .dropna(subset=["points_moving_avg"])
    )
    rank_order = [desc("points_moving_avg"), "driver_id"]
    leaders = leaderboard(form_df, ["league_id"], rank_order, top_n, "form_place")
    return join_dimensions(leaders, tables, ["surname"]).select(
        "league_id",
        "form_place",
        *ENTRY_KEYS,
        "surname",
        "points_moving_avg",
        "win_rate_5",
    )
