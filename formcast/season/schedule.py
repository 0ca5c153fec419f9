"""Parse calendar entries such as ``Title - Town (9 Mar) - COMPLETED`` and find remaining races."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from formcast.functions.dates import date_in_year
from formcast.functions.text import SPACE, SPACE_RUN, normalize_key, strip
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import (
    first_row_per_group,
    group_size_bound,
    with_row_number,
)
from formcast.season.context import LEAGUE_KEYS, Season

NameKeyFunc = Callable[[Column], Column]

# Columns that may hold the race name in a results table.
RACE_COLUMNS = ("race_name", "race", "raceName", "round")

_DATE_TOKEN = rf"\(([0-9]{{1,2}}){SPACE}*+([A-Za-z]{{3}})\)"
_PADDED_DATE_TOKEN = rf"(?:{SPACE_RUN})?{_DATE_TOKEN}{SPACE}*+"
_COMPLETED_PATTERN = "(?i:completed)"
_COMPLETED_SUFFIX_PATTERN = rf"-{SPACE}*+{_COMPLETED_PATTERN}{SPACE}*+\z"


def parse_calendar(season: Season) -> DataFrame:
    """Parse each calendar entry into ``race_name``, ``race_date``, ``completed`` and ``status``.

    The date comes from the first date token and is null if that token is not a valid date. The name
    is the entry text without date tokens or a trailing ``- COMPLETED``. A race not marked completed
    is ``Upcoming`` if it is dated today or later, and ``Next`` if it is overdue or undated.
    """
    text = col("entry_text")
    day, month = (regexp_extract(text, _DATE_TOKEN, group) for group in (1, 2))
    text_without_suffix = regexp_replace(text, _COMPLETED_SUFFIX_PATTERN, "")
    status = (
        when(col("completed"), "Completed")
        .when(
            col("race_date") >= lit(season.today.isoformat()).cast("date"), "Upcoming"
        )
        .otherwise("Next")
    )
    parsed_cols = {
        "race_name": strip(regexp_replace(text_without_suffix, _PADDED_DATE_TOKEN, "")),
        "race_date": date_in_year(season.year or season.today.year, month, day),
        "completed": text.rlike(_COMPLETED_PATTERN),
    }
    return (
        season.calendar.withColumns(parsed_cols)
        .withColumn("status", status)
        .drop("entry_text")
    )


def completed_races(
    results: DataFrame, key_func: NameKeyFunc = normalize_key
) -> DataFrame:
    """Return the ``race_key`` and result row count of each league's races that have results."""
    name_cols = [name for name in RACE_COLUMNS if name in results.columns]
    distinct_keys = array_distinct(
        array(*map(key_func, map(col, name_cols))).cast("array<string>")
    )
    # Pre-aggregate by raw name: keys are expensive to compute and each race has few spellings.
    name_counts = results.groupBy("league_id", *name_cols).count()
    return (
        name_counts.select(
            "league_id", explode(distinct_keys).alias("race_key"), "count"
        )
        .filter(col("race_key").isNotNull())
        .groupBy("league_id", "race_key")
        .agg(F.sum("count").alias("result_rows"))
    )


def remaining_races(season: Season, key_func: NameKeyFunc = normalize_key) -> DataFrame:
    """Return calendar entries that are not marked completed, not in the past and have no results.

    ``key_func`` derives the join key used to match calendar names to result names. With
    ``title_key``, differences in town or hyphenation are ignored.
    """
    is_pending = (col("status") == "Upcoming") | (
        ~col("completed") & isnull("race_date")
    )
    races = (
        parse_calendar(season)
        .filter(is_pending)
        .withColumn("race_key", key_func(col("race_name")))
    )
    completed = completed_races(season.results, key_func)
    return lookup_join(races, completed, ["league_id", "race_key"], "anti")


def rank_remaining_races(
    season: Season, key_func: NameKeyFunc = normalize_key
) -> DataFrame:
    """Return the remaining races with ``remaining_order``, where 1 is the league's next race."""
    max_group_size = group_size_bound(season.calendar, LEAGUE_KEYS)
    races = remaining_races(season, key_func)
    return with_row_number(
        races, LEAGUE_KEYS, ["calendar_id"], "remaining_order", max_group_size
    )


def next_races(season: Season) -> DataFrame:
    """Return the first remaining race of each league that has one."""
    return first_row_per_group(remaining_races(season), LEAGUE_KEYS, ["calendar_id"])
