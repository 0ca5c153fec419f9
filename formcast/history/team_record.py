"""Team statistics: mean and standard deviation of points, mean position and win count.

A record is a small struct of partial aggregates over any set of results. Two records merge exactly
(Chan, Golub and LeVeque, 1979), so a heavily skewed team's history can be aggregated by slice or
by day instead of in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from formcast.functions.numbers import safe_divide
from formcast.operators.columns import alias_columns
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import SLICE_COLUMN, OrderedGroups, preceding_rows_frame

TEAM_KEY = "constructor_id"
TEAM_ORDER = ("race_id", "driver_id", "result_id")
TEAM_FEATURES = (
    "constructor_points_mean",
    "constructor_points_std",
    "constructor_position_mean",
    "constructor_wins",
)

_ADDITIVE_FIELDS = ("scored", "points", "placed", "positions", "wins")


def aggregate_record(window: WindowSpec | None = None) -> Column:
    """Aggregate cleaned results into a record struct, per group or over ``window`` if given."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    points_count = apply_window(count("points"))
    fields = {
        "scored": points_count,
        "points": apply_window(F.sum("points")),
        "placed": apply_window(count("finish_position")),
        "positions": apply_window(F.sum("finish_position")),
        "wins": apply_window(count_if(col("finish_position") == 1)),
        "squares": apply_window(var_pop("points")) * points_count,
        "lowest": apply_window(F.min("points")),
        "highest": apply_window(F.max("points")),
    }
    return struct(*alias_columns(fields))


def derive_team_features(record: Column) -> dict[str, Column]:
    """Derive the team feature columns from a record. Undefined statistics are null."""
    stddev = sqrt(record["squares"] / (record["scored"] - 1))
    # Floating-point error must not give identical points a non-zero standard deviation.
    corrected_stddev = when(record["lowest"] == record["highest"], 0.0).otherwise(
        stddev
    )
    return {
        "constructor_points_mean": try_divide(record["points"], record["scored"]),
        "constructor_points_std": when(record["scored"] > 1, corrected_stddev),
        "constructor_position_mean": try_divide(record["positions"], record["placed"]),
        "constructor_wins": _or_zero(record["wins"]),
    }


def merge_records(records: DataFrame) -> DataFrame:
    """Merge any number of partial ``record`` rows into one row per team."""
    record = col("record")
    totals = {name: F.sum(record[name]) for name in _ADDITIVE_FIELDS}
    mean = try_divide(totals["points"], totals["scored"]).alias("mean")
    between_group_squares = record["scored"] * F.pow(
        try_divide(record["points"], record["scored"]) - col("mean"), 2
    )
    totals["squares"] = F.sum(record["squares"] + between_group_squares)
    totals |= {"lowest": F.min(record["lowest"]), "highest": F.max(record["highest"])}
    records_with_mean = lookup_join(
        records, records.groupBy(TEAM_KEY).agg(mean), [TEAM_KEY]
    )
    return records_with_mean.groupBy(TEAM_KEY).agg(
        struct(*alias_columns(totals)).alias("record")
    )


def compute_prior_records(results: DataFrame, period_column: str) -> DataFrame:
    """Return one row per team and period, with a ``record`` aggregated over all earlier periods.

    A single task processes all of a team's periods, so ``period_column`` must have low
    cardinality, such as days or slices.
    """
    prior_window = preceding_rows_frame(
        Window.partitionBy(TEAM_KEY).orderBy(period_column)
    )
    period_record = col("own")
    prior_record = col("record")
    totals = {
        name: F.sum(period_record[name]).over(prior_window) for name in _ADDITIVE_FIELDS
    }
    totals["lowest"] = F.min(period_record["lowest"]).over(prior_window)
    totals["highest"] = F.max(period_record["highest"]).over(prior_window)
    sum_of_squares = F.sum(
        period_record["squares"]
        + _between_group_sum_of_squares(prior_record, period_record)
    ).over(prior_window)
    return (
        results.groupBy(TEAM_KEY, period_column)
        .agg(aggregate_record().alias("own"))
        .withColumn("record", struct(*alias_columns(totals)))
        .select(
            TEAM_KEY,
            period_column,
            prior_record.withField("squares", sum_of_squares).alias("record"),
        )
    )


def group_by_team(results: DataFrame) -> OrderedGroups:
    """Group results by team, ordered by race and then by driver."""
    return OrderedGroups.of(results, [TEAM_KEY], TEAM_ORDER)


def with_team_record(
    history: OrderedGroups,
    target_df: DataFrame | None = None,
    initial_record: Column | None = None,
) -> DataFrame:
    """Add team features computed over all preceding rows, including a team-mate's in the same race.

    ``initial_record`` is the record of each row's team before the start of ``history``.
    """
    df = history.rows if target_df is None else target_df
    window_record = aggregate_record(preceding_rows_frame(history.window))
    if history.cuts:
        df = (
            history.with_carry(
                df, compute_prior_records(history.cut_rows(), SLICE_COLUMN)
            )
            .withColumn("nearby", window_record)
            .withColumn("record", _merge_record_pair(col("record"), col("nearby")))
        )
    else:
        df = df.withColumn("record", window_record)
    if initial_record is not None:
        df = df.withColumn("record", _merge_record_pair(initial_record, col("record")))
    return df.withColumns(derive_team_features(col("record"))).drop(
        "record", "nearby", SLICE_COLUMN
    )


def last_place(results: DataFrame) -> Column:
    """Return the maximum finish position in the cleaned results as a scalar subquery."""
    return results.agg(F.max("finish_position")).scalar()


def fill_cold_start(df: DataFrame, position: Column) -> DataFrame:
    """Fill null team features: 0 for the points statistics, ``position`` for the mean position."""
    return df.withColumns(
        {
            "constructor_points_mean": _or_zero(col("constructor_points_mean")),
            "constructor_points_std": _or_zero(col("constructor_points_std")),
            "constructor_position_mean": coalesce(
                "constructor_position_mean", position
            ),
        }
    )


def _merge_record_pair(left: Column, right: Column) -> Column:
    fields = {
        name: _or_zero(left[name]) + _or_zero(right[name])
        for name in (*_ADDITIVE_FIELDS, "squares")
    }
    fields["squares"] += _between_group_sum_of_squares(left, right)
    fields["lowest"] = least(left["lowest"], right["lowest"])
    fields["highest"] = greatest(left["highest"], right["highest"])
    return struct(*alias_columns(fields))


def _between_group_sum_of_squares(left: Column, right: Column) -> Column:
    """Return the sum of squares due to the difference between two records' mean points."""
    left_count = left["scored"].cast("double")
    right_count = right["scored"].cast("double")
    mean_delta = try_divide(left["points"], left_count) - try_divide(
        right["points"], right_count
    )
    return safe_divide(
        F.pow(mean_delta, 2) * left_count * right_count, left_count + right_count
    )


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
