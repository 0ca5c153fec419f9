"""Predefined archive queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.history import (
    audit,
    driver_form,
    feature_table,
    leak_free,
    reports,
    results,
)
from formcast.history.driver_form import (
    FORM_FEATURES,
    QUALIFYING_FEATURES,
    STANDINGS_FEATURES,
)
from formcast.history.team_record import (
    TEAM_FEATURES,
    fill_cold_start,
    last_place,
    group_by_team,
    with_team_record,
)
from formcast.sources.tables import ParquetTables


def enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned results joined to the race, driver, constructor and circuit dimensions."""
    return results.enrich_results(ParquetTables(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per result with the 17 model features."""
    return feature_table.training_features(ParquetTables(spark, data_dir))


def driver_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with the driver's rolling points, win rate, podium rate and position."""
    results_df = results.clean_results(ParquetTables(spark, data_dir)["race_results"])
    form_df = driver_form.with_rolling_form(driver_form.group_by_driver(results_df))
    return form_df.select("result_id", "race_id", "driver_id", *FORM_FEATURES)


def qualifying_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying entry with the driver's mean position over the previous three."""
    qualifying = ParquetTables(spark, data_dir)["qualifying"]
    return driver_form.qualifying_form(qualifying).drop("first_of_race")


def prior_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standings row with the driver's pre-race championship points and position."""
    standings = ParquetTables(spark, data_dir)["driver_standings"]
    return driver_form.prior_standings(standings).drop("first_of_race")


def driver_circuit_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with the driver's number of prior wins at the same circuit."""
    tables = ParquetTables(spark, data_dir)
    results_df = results.clean_results(tables["race_results"])
    results_with_circuit = results.join_dimensions(results_df, tables, ["circuit_id"])
    driver_circuits = driver_form.group_by_driver(results_df).refined(
        results_with_circuit, "circuit_id"
    )
    wins_df = driver_form.with_circuit_wins(driver_circuits)
    return wins_df.select("result_id", "driver_id", "circuit_id", "circuit_wins")


def constructor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with its team's prior record; new teams default to last place."""
    results_df = results.clean_results(ParquetTables(spark, data_dir)["race_results"])
    filled_df = fill_cold_start(
        with_team_record(group_by_team(results_df)), last_place(results_df)
    )
    return filled_df.select("result_id", "constructor_id", *TEAM_FEATURES)


def attach_side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to every qualifying and standings row for the same race and driver."""
    tables = ParquetTables(spark, data_dir)
    joined_df = driver_form.join_all_matches(tables["race_results"], tables)
    return joined_df.select(
        "result_id",
        "qualify_id",
        "standing_id",
        *QUALIFYING_FEATURES,
        *STANDINGS_FEATURES,
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time history features, computed only from earlier race dates."""
    return leak_free.leak_free_features(ParquetTables(spark, data_dir))


def race_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived race with its top three finishers."""
    return reports.race_podiums(ParquetTables(spark, data_dir))


def form_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three drivers in the best form going into each league's latest archived race."""
    return reports.form_leaders(ParquetTables(spark, data_dir))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive rows with invalid numbers, unmatched ids, duplicates or missing race data."""
    return audit.audit_history(ParquetTables(spark, data_dir))
