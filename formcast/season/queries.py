"""Predefined queries for the current season, over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formcast.features import ALL_FEATURES
from formcast.functions.points import PointsScale
from formcast.functions.text import title_key
from formcast.operators.columns import add_missing_columns
from formcast.season import audit, form, grid, names, schedule, standings
from formcast.season.context import DRIVER_KEYS, Season
from formcast.sources.tables import ParquetTables

# Default as-of date for the queries in this module.
REPORT_DATE = date(2025, 10, 1)

_RACE = ["calendar_id", "league_id", "race_name"]


def open_season(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    year: int | None = None,
    scale: PointsScale = PointsScale(),
) -> Season:
    """Create a ``Season`` backed by a directory of Parquet tables."""
    return Season(spark, ParquetTables(spark, data_dir), today, year, scale)


def season_calendar(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    year: int | None = None,
) -> DataFrame:
    """Parse calendar entries into race name, date, completed flag and status."""
    races = schedule.parse_calendar(open_season(spark, data_dir, today, year))
    return races.select(*_RACE, "race_date", "completed", "status")


def completed_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's races that have results, keyed by normalised name."""
    return schedule.completed_races(open_season(spark, data_dir).results)


def remaining_races(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each league's remaining races, numbered starting from its next race."""
    races = schedule.rank_remaining_races(open_season(spark, data_dir, today))
    return races.select(*_RACE, "race_date", "remaining_order")


def remaining_races_by_title(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the remaining races, ignoring town and hyphens when matching names to results."""
    races = schedule.rank_remaining_races(
        open_season(spark, data_dir, today), title_key
    )
    renamed = races.withColumnRenamed("race_key", "title_key")
    return renamed.select(*_RACE, "title_key", "race_date", "remaining_order")


def recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest five results."""
    latest = form.get_recent_results(open_season(spark, data_dir).results)
    with_race_date = add_missing_columns(
        latest, {"race_date": lit(None).cast("timestamp_ntz")}
    )
    return with_race_date.select(
        *DRIVER_KEYS, "recency", "race_name", "race_date", "finish_position"
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each roster driver by their latest five results."""
    driver_form = form.compute_recent_form(open_season(spark, data_dir))
    return driver_form.select(
        "roster_id", *DRIVER_KEYS, "result_count", "form", "form_rank"
    )


def recent_form_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver form with aliases resolved, alongside the unresolved ``plain_form``."""
    season = open_season(spark, data_dir)
    resolved = form.compute_recent_form(season, use_aliases=True).select(
        "roster_id", *DRIVER_KEYS, col("form").alias("resolved_form"), "form_rank"
    )
    return form.with_form(resolved, season.results).select(
        "roster_id",
        *DRIVER_KEYS,
        col("resolved_form").alias("form"),
        col("form").alias("plain_form"),
        "form_rank",
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster driver with their team's form mean, standard deviation and rank."""
    season = open_season(spark, data_dir)
    return form.with_team_form(
        form.with_form(season.roster, season.results), season
    ).select(
        "roster_id",
        "league_id",
        "team_name",
        "form",
        "team_mean",
        "team_std",
        "team_rank",
    )


def starting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's grid, using qualifying slots where given and roster order otherwise."""
    return grid.build_starting_grid(open_season(spark, data_dir)).select(
        "calendar_id", "roster_id", "driver_id", "default_grid", "grid", "overridden"
    )


def match_driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each driver name in the results to its roster spelling and flag unmatched names."""
    return names.match_driver_names(open_season(spark, data_dir))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively and report dead ends and cycles."""
    return names.resolve_alias_chains(open_season(spark, data_dir))


def award_points(
    spark: SparkSession, data_dir: str, scale: PointsScale = PointsScale()
) -> DataFrame:
    """Return the championship points for each result of a roster driver."""
    return standings.award_points(open_season(spark, data_dir, scale=scale))


def season_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-to-date points and standing of each roster driver."""
    return standings.driver_standings(open_season(spark, data_dir))


def season_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-to-date points and standing of each team."""
    season = open_season(spark, data_dir)
    return standings.team_standings(standings.recorded_points(season), season)


def title_contenders(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Flag the drivers who can still win their league."""
    return standings.title_contenders(open_season(spark, data_dir, today))


def championship_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's leader after each race day."""
    return standings.championship_leaders(open_season(spark, data_dir))


def audit_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, non-numeric positions, unmatched names and duplicate rows per league."""
    return audit.audit_season(open_season(spark, data_dir))
