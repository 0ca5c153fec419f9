"""Starting grid positions for every roster row in every race of its league."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, map_from_arrays

from formcast.operators.columns import coerce_numeric
from formcast.operators.joins import join_many_to_many, lookup_join
from formcast.operators.ranking import with_row_number
from formcast.season.context import LEAGUE_KEYS, Season


def with_default_grid(roster: DataFrame, season: Season) -> DataFrame:
    """Add ``default_grid``: the ``grid`` column if present, else the row number within the league."""
    if "grid" not in roster.columns:
        return with_row_number(
            roster, LEAGUE_KEYS, ["roster_id"], "default_grid", season.field_bound
        )
    roster = coerce_numeric(roster, ["grid"])
    return roster.withColumn("default_grid", col("grid").try_cast("int")).drop("grid")


def build_race_entries(
    races: DataFrame, roster: DataFrame, season: Season
) -> DataFrame:
    """Join ``races`` to ``roster`` on league, giving one row per race and roster row."""
    inputs_by_id_col = {"calendar_id": races, "roster_id": roster}
    return join_many_to_many(inputs_by_id_col, season.league_sizes, "inner")


def apply_grid_overrides(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``grid``: the override for the race and driver, else the default.

    An override does not shift other drivers' positions.
    """
    join_keys = ["calendar_id", "driver_id"]
    slots = overrides.groupBy(*join_keys).agg(F.max("grid_slot").alias("grid_slot"))
    grid_cols = {
        "grid": coalesce("grid_slot", "default_grid"),
        "overridden": col("grid_slot").isNotNull(),
    }
    return (
        lookup_join(entries, slots, join_keys).withColumns(grid_cols).drop("grid_slot")
    )


def with_grid_overrides(
    season: Season, races: DataFrame, slots: Mapping[int, int]
) -> Season:
    """Return the season with grid ``slots``, keyed by ``driver_id``, upserted for ``races``.

    They replace any existing overrides for the same driver and race.
    """
    if not slots:
        return season
    slot_by_driver = map_from_arrays(lit(list(slots)), lit(list(slots.values())))
    updates = races.select(
        "calendar_id", explode(slot_by_driver).alias("driver_id", "grid_slot")
    )
    unchanged = lookup_join(
        season.overrides, updates, ["calendar_id", "driver_id"], "anti"
    )
    return season.with_tables(
        grid_overrides=unchanged.select(updates.columns).union(updates)
    )


def build_starting_grid(
    season: Season, races: DataFrame | None = None, roster: DataFrame | None = None
) -> DataFrame:
    """Build the grid for ``races`` (default: all). Pass ``roster`` to include extra roster columns."""
    races = (
        season.calendar.select("calendar_id", "league_id") if races is None else races
    )
    roster = with_default_grid(season.roster if roster is None else roster, season)
    return apply_grid_overrides(
        build_race_entries(races, roster, season), season.overrides
    )
