"""Season-to-date championship points and standings for drivers and teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lit, struct

from formcast.functions.points import PointsScale
from formcast.operators.columns import coerce_numeric, coerce_timestamp
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import with_row_number, with_group_aggregates
from formcast.season.context import LEAGUE_KEYS, ROSTER_COLUMNS, DRIVER_KEYS, Season
from formcast.season.names import canonicalize_names, restrict_to_roster
from formcast.season.schedule import remaining_races


def with_points(results: DataFrame, scale: PointsScale) -> DataFrame:
    """Add ``place_points``, ``lap_bonus`` and their sum ``points`` to season results."""
    points_cols = {
        "place_points": scale.for_place(col("finish_position")),
        "lap_bonus": scale.for_lap(col("fastest_lap")),
    }
    scored = coerce_numeric(results, ["finish_position"]).withColumns(points_cols)
    return scored.withColumn("points", col("place_points") + col("lap_bonus"))


def award_points(season: Season) -> DataFrame:
    """Return the results of roster drivers, with canonical names and the points earned."""
    results = restrict_to_roster(canonicalize_names(season.results, season), season)
    return with_points(results, season.scale).select(
        *DRIVER_KEYS,
        "race_name",
        "finish_position",
        "place_points",
        "lap_bonus",
        "points",
    )


def sum_points_by_name(results: DataFrame, season: Season) -> DataFrame:
    """Sum ``points`` per canonical name, pre-aggregating by raw name before the alias lookup."""
    total_points = F.sum("points").alias("points")
    points_by_raw_name = (
        with_points(results, season.scale).groupBy(*DRIVER_KEYS).agg(total_points)
    )
    return (
        canonicalize_names(points_by_raw_name, season)
        .groupBy(*DRIVER_KEYS)
        .agg(total_points)
    )


def recorded_points(season: Season) -> DataFrame:
    """Return roster rows with their driver's ``points``. Duplicate names each get the full total."""
    totals = sum_points_by_name(season.results, season)
    return lookup_join(
        season.roster.select(*ROSTER_COLUMNS), totals, DRIVER_KEYS
    ).fillna(0, ["points"])


def with_standing(roster: DataFrame, points_col: str, season: Season) -> DataFrame:
    """Add a 1-based ``standing`` per league, by descending ``points_col`` and then roster order."""
    return with_row_number(
        roster,
        LEAGUE_KEYS,
        [-col(points_col), "roster_id"],
        "standing",
        season.field_bound,
    )


def driver_standings(season: Season) -> DataFrame:
    """Return the current drivers' championship standings for every league."""
    return with_standing(recorded_points(season), "points", season)


def team_standings(
    roster: DataFrame, season: Season, sum_cols: Sequence[str] = ("points",)
) -> DataFrame:
    """Sum ``sum_cols`` per team and rank by the last column. Rows with a null team form one group."""
    teams = roster.groupBy(*LEAGUE_KEYS, "team_name").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        count("*").cast("int").alias("line_count"),
    )
    order_by = [-col(sum_cols[-1]), isnull("team_name"), "team_name"]
    ranked = with_row_number(
        teams, LEAGUE_KEYS, order_by, "standing", season.field_bound
    )
    return ranked.select("league_id", "standing", "team_name", *sum_cols, "line_count")


def championship_leaders(season: Season) -> DataFrame:
    """Return each league's leader after each race day, and whether the lead changed that day.

    Undated results are excluded. Running totals never decrease, so the leader is the driver with
    the highest total seen so far, and totals need not be forward-filled for days a driver did not
    race. Both windows operate on daily aggregates rather than individual results.
    """
    dated_results = coerce_timestamp(season.results, "race_date").dropna(
        subset=["race_date"]
    )
    daily_points = (
        canonicalize_names(with_points(dated_results, season.scale), season)
        .groupBy(*DRIVER_KEYS, col("race_date").cast("date").alias("race_date"))
        .agg(F.sum("points").alias("points"))
    )
    first_roster_ids = season.roster.groupBy(*DRIVER_KEYS).agg(
        F.min("roster_id").alias("roster_id")
    )
    running_total = F.sum("points").over(
        Window.partitionBy(*DRIVER_KEYS).orderBy("race_date")
    )
    ranking_key = struct(
        "total", (-col("roster_id")).alias("precedence"), "driver_name"
    )
    league_window = Window.partitionBy(*LEAGUE_KEYS).orderBy("race_date")
    leader_name = col("leader.driver_name")
    return (
        lookup_join(daily_points, first_roster_ids, DRIVER_KEYS, "inner")
        .withColumn("total", running_total)
        .groupBy(*LEAGUE_KEYS, "race_date")
        .agg(F.max(ranking_key).alias("best_of_day"))
        .withColumn("leader", F.max("best_of_day").over(league_window))
        .select(
            "league_id",
            "race_date",
            leader_name.alias("leader_name"),
            col("leader.total").alias("leader_points"),
            coalesce(
                leader_name != lag(leader_name).over(league_window), lit(False)
            ).alias("lead_changed"),
        )
    )


def with_races_left(roster: DataFrame, season: Season) -> DataFrame:
    """Add ``races_left``, the number of remaining races in each row's league."""
    races_left = count("*").cast("int").alias("races_left")
    remaining_counts = remaining_races(season).groupBy(*LEAGUE_KEYS).agg(races_left)
    return lookup_join(roster, remaining_counts, LEAGUE_KEYS).fillna(0, ["races_left"])


def title_contenders(season: Season) -> DataFrame:
    """Flag roster rows that could at least tie the leader by scoring all remaining points."""
    leader_agg = {"leader_points": F.max("points")}
    roster = with_races_left(recorded_points(season), season)
    best_total = (
        col("points") + col("races_left").cast("bigint") * season.scale.most_per_race
    )
    return with_group_aggregates(
        roster, LEAGUE_KEYS, leader_agg, season.field_bound
    ).select(
        "roster_id",
        *DRIVER_KEYS,
        "points",
        "races_left",
        best_total.alias("best_total"),
        "leader_points",
        (best_total >= col("leader_points")).alias("in_contention"),
    )
