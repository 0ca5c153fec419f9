"""Input tables and scoring rules for the current season, across any number of leagues."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formcast.functions.points import PointsScale
from formcast.operators.joins import JoinKeyStats
from formcast.operators.ranking import group_size_bound
from formcast.sources.tables import Tables, table_or_empty, add_missing_columns

LEAGUE_KEYS = ["league_id"]
# Driver names are scoped to a league and must match exactly.
DRIVER_KEYS = ["league_id", "driver_name"]
# Roster columns included in reports.
ROSTER_COLUMNS = ["roster_id", "league_id", "driver_name", "team_name"]


@dataclass(frozen=True)
class Season:
    """The state of the season as of ``today``. Missing tables are treated as empty.

    Calendar rows have no year; ``year`` supplies it and defaults to the year of ``today``.
    """

    spark: SparkSession
    tables: Tables
    today: date
    year: int | None = None
    scale: PointsScale = PointsScale()

    @cached_property
    def roster(self) -> DataFrame:
        return self._table("roster", optional=["driver_id", "team_name"])

    @cached_property
    def results(self) -> DataFrame:
        optional = ["race_name", "finish_position", "driver_name", "fastest_lap"]
        return self._table("season_results", optional)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._table("race_calendar")

    @cached_property
    def aliases(self) -> DataFrame:
        return self._table("driver_aliases")

    @cached_property
    def overrides(self) -> DataFrame:
        return self._table("grid_overrides")

    @property
    def has_teams(self) -> bool:
        """Whether the source roster has a ``team_name`` column."""
        return "team_name" in self._table("roster").columns

    @cached_property
    def field_bound(self) -> int:
        """Upper bound on roster size per league, used to choose how rankings are partitioned."""
        return group_size_bound(self.roster, LEAGUE_KEYS)

    @cached_property
    def league_sizes(self) -> JoinKeyStats:
        """Calendar and roster row counts by league, used to partition their many-to-many join."""
        return JoinKeyStats.take([self.calendar, self.roster], LEAGUE_KEYS)

    def with_tables(self, **tables: DataFrame) -> Season:
        """Return a copy of the season with the given tables replaced."""
        return replace(self, tables=ChainMap(tables, self.tables))

    def of_league(self, league_id: int) -> Season:
        """Return a copy filtered to one league. Overrides are scoped by their calendar rows."""
        table_names = ("roster", "season_results", "race_calendar", "driver_aliases")
        in_league = col("league_id") == league_id
        return self.with_tables(
            **{name: self._table(name).filter(in_league) for name in table_names}
        )

    def _table(self, name: str, optional: Sequence[str] = ()) -> DataFrame:
        """Load a table, adding any missing ``optional`` columns as nulls."""
        return add_missing_columns(
            table_or_empty(self.spark, self.tables, name), name, optional
        )
