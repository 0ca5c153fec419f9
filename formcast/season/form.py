"""Driver and team form, computed from the most recent races of the current season."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lit,
    rint,
    stddev_samp,
    when,
)

from formcast.functions.numbers import to_number
from formcast.functions.points import position_score
from formcast.operators.columns import coerce_timestamp
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import (
    with_competition_rank,
    leaderboard,
    with_group_aggregates,
)
from formcast.season.context import LEAGUE_KEYS, DRIVER_KEYS, Season
from formcast.season.names import canonicalize_names
from formcast.sources.schemas import LINE_NUMBER

RECENT_RESULT_COUNT = 5
DEFAULT_TEAM_RANK = 999

# Scaling by this makes every form value an integer, so team totals are exact and equal means tie.
_FORM_DENOMINATOR = math.lcm(*range(1, RECENT_RESULT_COUNT + 1))


def get_recent_results(
    results: DataFrame, limit: int = RECENT_RESULT_COUNT
) -> DataFrame:
    """Return each driver's latest results, with ``recency`` 1 for the most recent.

    Results are ordered by date, nulls last. Without a date column the order falls back to race id,
    and then to the line number in the source file.
    """
    parsed = coerce_timestamp(results.dropna(subset=["driver_name"]), "race_date")
    tiebreakers = [
        asc_nulls_last(c)
        for c in ("race_name", "finish_position")
        if c in results.columns
    ]
    return leaderboard(
        parsed,
        DRIVER_KEYS,
        [_result_sort_key(parsed).desc_nulls_last(), *tiebreakers],
        limit,
        "recency",
    )


def mean_form_score() -> Column:
    """Return a group's mean position score, or 0 if any position is non-numeric (e.g. ``DNF``)."""
    position = to_number(col("finish_position").cast("string"))
    all_numeric = count(position) == count("finish_position")
    return when(all_numeric, avg(position_score(position))).otherwise(0.0)


def with_form(roster: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``form`` and its ``result_count`` to the roster; both are 0 without results."""
    driver_form = (
        get_recent_results(results)
        .groupBy(*DRIVER_KEYS)
        .agg(
            count("*").cast("int").alias("result_count"),
            mean_form_score().alias("form"),
        )
    )
    return lookup_join(roster, driver_form, DRIVER_KEYS).fillna(
        0, ["result_count", "form"]
    )


def compute_recent_form(season: Season, use_aliases: bool = False) -> DataFrame:
    """Return the roster with each row's form and its ``form_rank`` within the league."""
    results = (
        canonicalize_names(season.results, season) if use_aliases else season.results
    )
    roster = with_form(season.roster, results)
    return with_competition_rank(
        roster, LEAGUE_KEYS, "form", "form_rank", season.field_bound
    )


def with_team_form(roster: DataFrame, season: Season) -> DataFrame:
    """Add the mean and standard deviation of form in each row's team, and the rank of that mean.

    Ranks count roster rows, not teams, so teams of two rank 1, 1, 3, 3. Rows without a team get a
    mean and standard deviation of 0.
    """
    if not season.has_teams:
        defaults = {"team_mean": 0.0, "team_std": 0.0, "team_rank": DEFAULT_TEAM_RANK}
        return roster.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    aggregates = {
        "form_parts": avg(rint(col("form") * _FORM_DENOMINATOR)),
        "form_spread": stddev_samp("form"),
        "lowest_form": F.min("form"),
        "highest_form": F.max("form"),
    }
    has_team = col("team_name").isNotNull()
    has_variance = col("lowest_form") < col("highest_form")
    team_stats = {
        "team_mean": when(has_team, col("form_parts") / _FORM_DENOMINATOR).otherwise(
            0.0
        ),
        "team_std": when(has_team & has_variance, col("form_spread")).otherwise(0.0),
    }
    roster = with_group_aggregates(
        roster, [*LEAGUE_KEYS, "team_name"], aggregates, season.field_bound
    )
    roster = roster.withColumns(team_stats).drop(*aggregates)
    return with_competition_rank(
        roster, LEAGUE_KEYS, "team_mean", "team_rank", season.field_bound
    )


def _result_sort_key(results: DataFrame) -> Column:
    if "race_date" in results.columns:
        return col("race_date")
    for col_name in ("race_id", "raceId", LINE_NUMBER):
        if col_name in results.columns:
            return col(col_name).try_cast("bigint")
    raise ValueError(
        f"Results need a race_date, race_id or {LINE_NUMBER} column to be ordered."
    )
