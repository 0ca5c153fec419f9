"""Point-in-time driver form features, computed from the results before each race.

A driver's history is ordered by ``race_id`` across years and leagues. Every row counts toward
the window, including duplicate entries for the same race, and the current row is always
excluded from its own features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from formcast.functions.numbers import flag
from formcast.functions.points import is_win
from formcast.operators.columns import coerce_numeric, add_missing_columns
from formcast.operators.joins import JoinKeyStats, join_many_to_many
from formcast.operators.ordered import OrderedGroups
from formcast.session import run_concurrently
from formcast.sources.tables import Tables, table_or_empty

SHORT_WINDOW = 3
LONG_WINDOW = 5
FORM_FEATURES = ("points_moving_avg", "win_rate_5", "podium_rate_5", "avg_position_5")
QUALIFYING_FEATURES = ("qual_position_avg",)
STANDINGS_FEATURES = ("points_championship", "position_championship")

ENTRY_KEYS = ["race_id", "driver_id"]


def form_measures() -> dict[str, tuple[Column, int]]:
    """Map each form feature to the expression it averages and its window size in results.

    A null finish position counts as 0 in both rates but is excluded from the mean position.
    """
    position = col("finish_position")
    return {
        "points_moving_avg": (col("points"), SHORT_WINDOW),
        "win_rate_5": (is_win(position), LONG_WINDOW),
        "podium_rate_5": (flag(position <= 3), LONG_WINDOW),
        "avg_position_5": (position, LONG_WINDOW),
    }


def group_by_driver(df: DataFrame, row_id_col: str = "result_id") -> OrderedGroups:
    """Group rows by driver, ordered by race and row id."""
    return OrderedGroups.of(df, ["driver_id"], ["race_id", row_id_col])


def with_rolling_form(
    driver_groups: OrderedGroups, target_df: DataFrame | None = None
) -> DataFrame:
    """Add rolling mean points, win rate, podium rate and mean position; null on a first result."""
    rolling_aggs = {
        name: (avg(value), window_size)
        for name, (value, window_size) in form_measures().items()
    }
    return driver_groups.trailing(rolling_aggs, target_df)


def with_circuit_wins(
    driver_circuit_groups: OrderedGroups, target_df: DataFrame | None = None
) -> DataFrame:
    """Add the number of prior wins per driver and circuit; null where ``circuit_id`` is null."""
    wins_df = driver_circuit_groups.sum_before(
        "circuit_wins", is_win(col("finish_position")), target_df
    )
    has_circuit = col("circuit_id").isNotNull()
    return wins_df.withColumn("circuit_wins", when(has_circuit, col("circuit_wins")))


def qualifying_form(qualifying_df: DataFrame) -> DataFrame:
    """Return each qualifying entry with the driver's mean position over the previous three."""
    rolling_aggs = {"qual_position_avg": (avg("qual_position"), SHORT_WINDOW)}
    return _compute_trailing_aggregates(
        qualifying_df, "qualify_id", ["qual_position"], rolling_aggs
    )


def prior_standings(standings_df: DataFrame) -> DataFrame:
    """Return each standings row with the points and position from the driver's previous row."""
    lag_aggs = {
        "points_championship": (F.max("points"), 1),
        "position_championship": (F.max("standing_position"), 1),
    }
    return _compute_trailing_aggregates(
        standings_df, "standing_id", ["points", "standing_position"], lag_aggs
    )


def build_auxiliary_features(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return qualifying form and prior standings, with one row per race and driver.

    Duplicate entries keep their first row. A missing table yields null features.
    """
    return merge_auxiliary_parts(*build_auxiliary_parts(spark, tables))


def build_auxiliary_parts(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    """Return the qualifying and standings features separately, deduplicated by race and driver."""
    qualifying_df, standings_df = _get_auxiliary_tables(spark, tables)
    feature_dfs = run_concurrently(
        spark,
        lambda: qualifying_form(qualifying_df),
        lambda: prior_standings(standings_df),
    )
    return [
        df.filter("first_of_race").select(*ENTRY_KEYS, *features)
        for df, features in zip(feature_dfs, (QUALIFYING_FEATURES, STANDINGS_FEATURES))
    ]


def merge_auxiliary_parts(
    qualifying_form_df: DataFrame, prior_standings_df: DataFrame
) -> DataFrame:
    """Merge the outputs of ``build_auxiliary_parts`` into one row per race and driver."""
    feature_aggs = [
        F.max(name).alias(name) for name in (*QUALIFYING_FEATURES, *STANDINGS_FEATURES)
    ]
    return (
        qualifying_form_df.unionByName(prior_standings_df, allowMissingColumns=True)
        .groupBy(ENTRY_KEYS)
        .agg(*feature_aggs)
    )


def join_all_matches(results_df: DataFrame, tables: Tables) -> DataFrame:
    """Left join each result to every combination of its matching qualifying and standings rows."""
    qualifying_df, standings_df = _get_auxiliary_tables(results_df.sparkSession, tables)
    join_inputs = {
        "result_id": results_df,
        "qualify_id": qualifying_form(qualifying_df),
        "standing_id": prior_standings(standings_df),
    }
    key_stats = JoinKeyStats.take([results_df, qualifying_df, standings_df], ENTRY_KEYS)
    return join_many_to_many(join_inputs, key_stats, "left").drop("first_of_race")


def _get_auxiliary_tables(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    return [
        table_or_empty(spark, tables, name)
        for name in ("qualifying", "driver_standings")
    ]


def _compute_trailing_aggregates(
    df: DataFrame,
    row_id_col: str,
    numeric_cols: list[str],
    aggregates: dict[str, tuple[Column, int]],
) -> DataFrame:
    """Compute trailing window aggregates per driver, and flag each driver's first row per race."""
    df = add_missing_columns(
        df, {name: lit(None).cast("double") for name in numeric_cols}
    )
    typed_df = coerce_numeric(
        df.select(row_id_col, *ENTRY_KEYS, *numeric_cols), numeric_cols
    )
    windowed_df = group_by_driver(typed_df, row_id_col).trailing(
        {**aggregates, "previous_race": (F.max("race_id"), 1)}
    )
    is_first_of_race = ~col("previous_race").eqNullSafe(col("race_id"))
    return windowed_df.select(
        row_id_col, *ENTRY_KEYS, *aggregates, is_first_of_race.alias("first_of_race")
    )
