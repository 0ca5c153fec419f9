"""Data quality checks for manually entered rows that would silently distort standings or forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from formcast.functions.dates import to_timestamp
from formcast.functions.numbers import to_number
from formcast.operators.columns import quoted
from formcast.operators.joins import lookup_join
from formcast.season.context import DRIVER_KEYS, Season
from formcast.season.names import with_canonical_name, with_roster_flag
from formcast.season.schedule import parse_calendar
from formcast.sources.schemas import LINE_NUMBER

# Maps (column, fault) to an expression for the number of invalid source rows that a row represents.
_Checks = dict[tuple[str, str], Column]


def audit_season(season: Season) -> DataFrame:
    """Return one row per league, table, column and fault, with a ``row_count`` and an ``example``.

    ``not_a_date`` results sort as the oldest, and a ``not_a_number`` position sets a driver's
    form to 0. ``unmatched`` results and overrides, and roster rows with a ``missing`` name, earn no
    points or have no effect. ``repeated`` rows are double-counted, and ``undated`` races are never due.
    """
    checks_by_table = {
        "season_results": _result_checks(season),
        "roster": _roster_checks(season),
        "race_calendar": _calendar_checks(season),
        "grid_overrides": _override_checks(season),
    }
    return (
        reduce(
            DataFrame.union,
            (
                _summarize_checks(name, *df_and_checks)
                for name, df_and_checks in checks_by_table.items()
            ),
        )
        .filter(col("row_count") > 0)
        .groupBy("league_id", "table_name", "column_name", "fault")
        .agg(F.sum("row_count").alias("row_count"), F.min("example").alias("example"))
    )


def _result_checks(season: Season) -> tuple[DataFrame, _Checks]:
    results = season.results.drop(LINE_NUMBER)
    deduplicated = results.groupBy(*map(quoted, results.columns)).count()
    flagged = with_roster_flag(
        with_canonical_name(deduplicated, season), season.roster, "canonical_name"
    )
    row_count = col("count")
    dtypes = dict(flagged.dtypes)
    checks = {
        ("driver_name", "unmatched"): when(~col("on_roster"), row_count),
        ("driver_name", "repeated"): row_count - 1,
    }
    for col_name, fault, parse in [
        ("race_date", "not_a_date", to_timestamp),
        ("finish_position", "not_a_number", to_number),
    ]:
        if dtypes.get(col_name) == "string":
            raw_value = col(col_name)
            checks[col_name, fault] = when(
                raw_value.isNotNull() & parse(raw_value).isNull(), row_count
            )
    return flagged, checks


def _roster_checks(season: Season) -> tuple[DataFrame, _Checks]:
    is_name_null = isnull("driver_name")
    row_count = col("count")
    return season.roster.groupBy(*DRIVER_KEYS).count(), {
        ("driver_name", "missing"): when(is_name_null, row_count),
        ("driver_name", "repeated"): when(~is_name_null, row_count - 1),
    }


def _calendar_checks(season: Season) -> tuple[DataFrame, _Checks]:
    return parse_calendar(season), {
        ("race_name", "undated"): when(isnull("race_date"), 1)
    }


def _override_checks(season: Season) -> tuple[DataFrame, _Checks]:
    join_keys = ["league_id", "driver_id"]
    overrides = season.overrides.join(season.calendar, "calendar_id", "left")
    unmatched = lookup_join(
        overrides, season.roster.select(*join_keys).distinct(), join_keys, "anti"
    )
    return unmatched, {("driver_id", "unmatched"): lit(1)}


def _summarize_checks(table_name: str, df: DataFrame, checks: _Checks) -> DataFrame:
    findings = [
        struct(
            lit(col_name).alias("column_name"),
            lit(fault).alias("fault"),
            count.cast("bigint").alias("row_count"),
            col(col_name).cast("string").alias("example"),
        )
        for (col_name, fault), count in checks.items()
    ]
    return df.select(
        "league_id", lit(table_name).alias("table_name"), inline(array(*findings))
    )
