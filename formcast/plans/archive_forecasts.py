"""Upcoming-race predictions and past-season backtests from a saved model and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, min_by, struct

from formcast.features import PRE_RACE_FEATURES, align_features
from formcast.functions.points import PointsScale
from formcast.history.driver_form import ENTRY_KEYS
from formcast.history.entries import entry_features
from formcast.history.feature_table import training_features
from formcast.history.team_record import TEAM_KEY
from formcast.learning.bundle import ModelBundle
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups
from formcast.operators.ranking import (
    first_row_per_group,
    group_size_bound,
    with_row_number,
    with_group_aggregates,
)
from formcast.sources.scratch import materialize
from formcast.sources.tables import Tables

_SEASON_KEYS = ["league_id", "race_year"]
_DRIVER_SEASON_KEYS = [*_SEASON_KEYS, "driver_id"]
# Result columns that a backtest needs in addition to the features.
REPLAY_KEYS = ("result_id", *ENTRY_KEYS, *_SEASON_KEYS, "finish_position")


def predict_entries(
    bundle: ModelBundle, entries: DataFrame, archive: Tables
) -> DataFrame:
    """Return the entries with features, ``win_probability`` and ``race_rank``, without refitting.

    ``entries`` has ``race_id``, ``circuit_id``, ``driver_id``, ``constructor_id`` and ``grid``,
    with one row per race and driver.
    """
    features = align_features(entry_features(entries, archive), bundle.features)
    scored = bundle.score(features, "win_probability")
    predictions = scored.select(
        *ENTRY_KEYS, TEAM_KEY, *PRE_RACE_FEATURES, "win_probability"
    )
    order = [-col("win_probability"), "driver_id"]
    max_race_entries = group_size_bound(entries, ["race_id"])
    return with_row_number(
        predictions, ["race_id"], order, "race_rank", max_race_entries
    )


def backtest_championship(
    bundle: ModelBundle,
    archive: Tables,
    years: tuple[int, int],
    scale: PointsScale = PointsScale(),
    table: DataFrame | None = None,
) -> DataFrame:
    """Run ``replay_seasons`` on ``years``, which must not overlap the train or validation split.

    Pass the archive's feature ``table``, with the ``REPLAY_KEYS``, if it has been built already.
    """
    first_year, last_year = years
    for split in ("train", "val"):
        split_start, split_end = bundle.recipe["years"][split]
        if split_start <= last_year and first_year <= split_end:
            raise ValueError(
                f"The model's {split} years {split_start}-{split_end} overlap the replayed ones."
            )
    features = (
        training_features(archive, bundle.features, REPLAY_KEYS)
        if table is None
        else table
    )
    return replay_seasons(
        bundle.score(features.filter(col("race_year").between(*years))), scale
    )


def replay_seasons(scored: DataFrame, scale: PointsScale = PointsScale()) -> DataFrame:
    """Compute the championship forecast before each race, alongside the actual season outcome.

    A driver's forecast is ``points_before`` plus the points for their ``probability`` rank in this
    race, multiplied by ``races_left``. ``is_pick`` flags the predicted champion and ``is_champion``
    the actual one. Only a driver's first result per race counts, and ties go to the lowest driver id.
    """
    points = scale.for_place(col("finish_position")).cast("bigint").alias("points")
    results = scored.select(
        "result_id", *ENTRY_KEYS, *_SEASON_KEYS, "probability", points
    )
    entries = materialize(first_row_per_group(results, ENTRY_KEYS, ["result_id"]))
    max_group_size = group_size_bound(entries, _SEASON_KEYS)

    def top_driver_by(points_col: str) -> Column:
        return min_by("driver_id", struct(-col(points_col), "driver_id"))

    season_totals = entries.groupBy(*_DRIVER_SEASON_KEYS).agg(
        F.sum("points").alias("final_points")
    )
    season_totals = with_group_aggregates(
        season_totals,
        _SEASON_KEYS,
        {"champion": top_driver_by("final_points")},
        max_group_size,
    )
    races = entries.select(*_SEASON_KEYS, "race_id").distinct()
    races = with_row_number(
        races, _SEASON_KEYS, [bitwise_not("race_id")], "races_left", max_group_size
    )

    driver_seasons = OrderedGroups.of(entries, _DRIVER_SEASON_KEYS, ["race_id"])
    forecasts = lookup_join(
        driver_seasons.sum_before("points_before", col("points")),
        season_totals,
        _DRIVER_SEASON_KEYS,
    )
    forecasts = lookup_join(forecasts, races.drop(*_SEASON_KEYS), ["race_id"])
    probability_desc = [-col("probability"), "driver_id"]
    forecasts = with_row_number(
        forecasts, ["race_id"], probability_desc, "race_rank", max_group_size
    )
    remaining_points = col("races_left").cast("bigint") * scale.for_place(
        col("race_rank")
    )
    forecasts = forecasts.withColumn(
        "forecast_points", col("points_before") + remaining_points
    )
    forecasts = with_group_aggregates(
        forecasts,
        ["race_id"],
        {"pick": top_driver_by("forecast_points")},
        max_group_size,
    )
    return forecasts.select(
        *ENTRY_KEYS,
        "result_id",
        *_SEASON_KEYS,
        "races_left",
        "points_before",
        "probability",
        "race_rank",
        "forecast_points",
        (col("driver_id") == col("pick")).alias("is_pick"),
        "final_points",
        (col("driver_id") == col("champion")).alias("is_champion"),
    )


def pick_accuracy(backtest: DataFrame) -> DataFrame:
    """Compute the count and accuracy of champion predictions by number of races left."""
    return (
        backtest.filter("is_pick")
        .groupBy("races_left")
        .agg(count("*").alias("picks"), count_if("is_champion").alias("right_picks"))
        .withColumn("right_share", col("right_picks") / col("picks"))
    )
