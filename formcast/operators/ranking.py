"""Skew-safe ranking and top-k per group that avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from formcast.operators.columns import alias_columns
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups, slice_rows
from formcast.sources.scratch import materialize

Order = Sequence[Column | str]


def group_size_bound(rows: DataFrame, by: Sequence[str]) -> int:
    """Return an upper bound on group size; the exact maximum if the table exceeds one slice."""
    row_count = rows.count()
    if row_count <= slice_rows(rows.sparkSession):
        return row_count
    return rows.groupBy(*by).count().agg(F.max("count")).first()[0]


def leaderboard(
    rows: DataFrame, by: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in column ``name``.

    Spark also applies limits of up to 1000 on the map side, so a skewed group shuffles
    only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= k)


def first_row_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return leaderboard(rows, by, order, 1, "_place").drop("_place")


def pivot_top_n(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot ``value_col`` of each group's top rows into ``output_cols``, one row per group.

    Groups too small to fill every column are dropped.
    """
    pivot_exprs = [
        F.max(when(col("_place") == rank, col(value_col))).alias(name)
        for rank, name in enumerate(output_cols, start=1)
    ]
    return (
        leaderboard(rows, by, order, len(output_cols), "_place")
        .groupBy(*by)
        .agg(count("*").alias("_filled"), *pivot_exprs)
        .filter(col("_filled") == len(output_cols))
        .drop("_filled")
    )


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    max_group_size: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Number each group's rows from 1 in ascending ``order``, which must have no ties.

    ``max_group_size`` is an upper bound on group size. If that many rows fit in one task, this is
    a plain window; otherwise the rows are materialized and large groups are numbered in slices.
    """
    if _fits_one_task(rows, max_group_size):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn(name, row_number.cast(kind))
    indexed = OrderedGroups.of(materialize(rows), by, order).sum_before(name, lit(1))
    return indexed.withColumn(name, (col(name) + 1).cast(kind))


def with_competition_rank(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    name: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``; null values get a null rank.

    Ties share the lowest rank. If ``max_group_size`` (see ``with_row_number``) allows large groups,
    equal values are pre-aggregated, so that even a very large tie is ranked as a single row.
    """
    if _fits_one_task(rows, max_group_size):
        rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(value_col)))
        return rows.withColumn(name, when(col(value_col).isNotNull(), rank))
    rows = materialize(rows)
    value_counts = materialize(
        rows.dropna(subset=[value_col]).groupBy(*by, value_col).count()
    )
    preceding_counts = OrderedGroups.of(value_counts, by, [-col(value_col)]).sum_before(
        name, col("count")
    )
    ranks = preceding_counts.select(
        *by, value_col, (col(name) + 1).cast("int").alias(name)
    )
    return lookup_join(rows, ranks, [*by, value_col], nulls_match=True)


def with_group_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row of the group.

    If ``max_group_size`` (see ``with_row_number``) allows large groups, the aggregates are computed
    separately and joined back.
    """
    if _fits_one_task(rows, max_group_size):
        window = Window.partitionBy(*by)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    rows = materialize(rows)
    return lookup_join(
        rows, rows.groupBy(*by).agg(*alias_columns(aggregates)), by, nulls_match=True
    )


def _fits_one_task(rows: DataFrame, max_group_size: int | None) -> bool:
    return max_group_size is not None and max_group_size <= slice_rows(
        rows.sparkSession
    )
