"""Skew-resistant window functions over groups of any size.

A plain window sends each group to one task, which stalls a job when one team or league holds
a large share of the table. This module range-partitions oversized groups into consecutive
*slices*. Windows are evaluated per slice, and each slice receives the small amount of state it
needs from earlier slices: their totals or their last few rows.

Slice boundaries are sampled, as in a distributed sort. They only affect how work is distributed
and never change a result. DataFrames with no oversized group use plain windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from formcast.functions.arrays import count_at_most
from formcast.operators.columns import constant_array, alias_columns, quoted
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize, scratch_scope

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.formcast.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

# Caps the number of slice boundaries in a query plan and of broadcast per-slice totals. Larger
# tables get larger slices rather than more of them.
MAX_CUTS = 50_000
_SAMPLES_PER_SLICE = 16

# The grouping columns and the sort order within each group.
Grouping = tuple[Sequence[str], Sequence[Column | str]]


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _SliceBoundaries:
    in_cut_group: Column
    slice_number: Column
    shortest_slice: int


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped ``by`` some columns, in an ascending ``order`` that must be unique per group.

    The window methods accept ``onto``: the same rows (or a subset of whole groups) with columns
    added by other steps. Cross-slice state is always read from ``rows``, so chained windows do
    not recompute earlier steps.
    """

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[Column, ...]
    row_count: int
    cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Choose slice boundaries for any oversized groups. Pass ``row_count`` to skip a count."""
        return cls.several(df, [(group_cols, order_cols)], row_count)[0]

    @classmethod
    def several(
        cls, df: DataFrame, groupings: Sequence[Grouping], row_count: int | None = None
    ) -> list[OrderedGroups]:
        """Build one instance per grouping, like ``of``, taking all boundaries from one sample."""
        total_rows = df.count() if row_count is None else row_count
        unsliced = [
            cls(df, tuple(by), _to_columns(order), total_rows, None)
            for by, order in groupings
        ]
        if total_rows <= slice_rows(df.sparkSession):
            return unsliced
        all_boundaries = _choose_slice_boundaries(df, unsliced, total_rows)
        return [
            replace(groups, cuts=boundaries)
            for groups, boundaries in zip(unsliced, all_boundaries)
        ]

    def refined(self, df: DataFrame, col_name: str) -> OrderedGroups:
        """Subdivide the groups by a column added in ``df``. Resample only if groups are sliced."""
        group_cols = (*self.by, col_name)
        if not self.cuts:
            return replace(self, rows=df, by=group_cols)
        return self.of(df, group_cols, self.order, self.row_count)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each slice, or over each group if none are sliced."""
        partition_cols = [*self.by, SLICE_COLUMN] if self.cuts else list(self.by)
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def cut_rows(self) -> DataFrame:
        """Return the rows of sliced groups, with their slice number."""
        return self._sliced(self.rows.filter(self.cuts.in_cut_group))

    def uncut_rows(self) -> DataFrame:
        """Return the rows of groups that are not sliced."""
        return self.rows.filter(~self.cuts.in_cut_group)

    def with_carry(self, onto: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Add slice numbers to ``onto`` and broadcast-join the per-slice state in ``carry_df``.

        ``carry_df`` has one row per slice of a sliced group, so at most twice ``MAX_CUTS`` rows.
        """
        return lookup_join(
            self._sliced(onto),
            broadcast(carry_df),
            [*self.by, SLICE_COLUMN],
            nulls_match=True,
        )

    def with_group_rows(self, onto: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table with at most one row per group, reusing the window shuffle.

        If groups are sliced, the result keeps ``SLICE_COLUMN`` for the next window over them.
        """
        group_cols = list(self.by)
        if not self.cuts:
            return onto.join(lookup_df.hint("shuffle_hash"), group_cols, "left")
        slices_df = broadcast(
            self.cut_rows().select(*group_cols, SLICE_COLUMN).distinct()
        )
        replicated_df = lookup_df.join(slices_df, group_cols, "left").fillna(
            {SLICE_COLUMN: 0}
        )
        return self._sliced(onto).join(
            replicated_df.hint("shuffle_hash"), [*group_cols, SLICE_COLUMN], "left"
        )

    def lookup_within(
        self, onto: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join a lookup table on unique ``keys``, which must include the grouping columns.

        A join would reshuffle both sides by all keys. A window over their union preserves the
        partitioning of earlier windows over these groups, but is only suitable for unsliced groups.
        """
        if self.cuts:
            return lookup_join(onto, lookup_df, keys)
        tagged_lookup_df = lookup_df.dropna(subset=list(keys)).withColumn(
            "_offered", lit(True)
        )
        key_window = Window.partitionBy(*dict.fromkeys([*self.by, *keys]))
        lookup_values = {
            name: F.max(name).over(key_window)
            for name in lookup_df.columns
            if name not in keys
        }
        return (
            onto.unionByName(tagged_lookup_df, allowMissingColumns=True)
            .withColumns(lookup_values)
            .filter(F.col("_offered").isNull())
            .drop("_offered")
        )

    def trailing(
        self,
        aggregates: Mapping[str, tuple[Column, int]],
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Add a rolling aggregate over up to ``n`` preceding rows per ``name: (aggregate, n)``."""
        df = self.rows if onto is None else onto
        window = self.window
        rolling_cols = {
            name: aggregate.over(window.rowsBetween(-lookback, -1))
            for name, (aggregate, lookback) in aggregates.items()
        }
        if not self.cuts:
            return df.withColumns(rolling_cols)
        overlap_df = self._overlap(max(lookback for _, lookback in aggregates.values()))
        return (
            self._sliced(df)
            .unionByName(
                overlap_df.withColumn("_borrowed", lit(True)), allowMissingColumns=True
            )
            .withColumns(rolling_cols)
            .filter(F.col("_borrowed").isNull())
            .drop("_borrowed", SLICE_COLUMN)
        )

    def sum_before(
        self, output_col: str, value: Column, onto: DataFrame | None = None
    ) -> DataFrame:
        """Add the running total of ``value`` over the group's preceding rows, starting at 0."""
        df = self.rows if onto is None else onto
        local_sum = coalesce(
            F.sum(value).over(preceding_rows_frame(self.window)), lit(0)
        )
        if not self.cuts:
            return df.withColumn(output_col, local_sum)
        preceding_slices = preceding_rows_frame(
            Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        )
        carry_df = (
            self.cut_rows()
            .groupBy(*self.by, SLICE_COLUMN)
            .agg(F.sum(value).alias("_carry"))
            .withColumn("_carry", F.sum("_carry").over(preceding_slices))
        )
        total = local_sum + coalesce("_carry", lit(0))
        return (
            self.with_carry(df, carry_df)
            .withColumn(output_col, total)
            .drop("_carry", SLICE_COLUMN)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return (
            df
            if SLICE_COLUMN in df.columns
            else df.withColumn(SLICE_COLUMN, self.cuts.slice_number)
        )

    def _overlap(self, lookback: int) -> DataFrame:
        """Copy each slice's last ``lookback`` rows to later slices whose frames may include them."""
        desc_window = Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(
            *map(desc, self.order)
        )
        slices_ahead = math.ceil(lookback / self.cuts.shortest_slice)
        return (
            self.cut_rows()
            .withColumn("_from_end", F.row_number().over(desc_window))
            .filter(F.col("_from_end") <= lookback)
            .withColumn(
                SLICE_COLUMN,
                explode(
                    sequence(
                        F.col(SLICE_COLUMN) + 1, F.col(SLICE_COLUMN) + slices_ahead
                    )
                ),
            )
            .drop("_from_end")
        )


def _to_columns(cols: Sequence[Column | str]) -> tuple[Column, ...]:
    return tuple(F.col(col) if isinstance(col, str) else col for col in cols)


def _sort_key(groups: OrderedGroups) -> Column:
    key_cols = [*map(F.col, groups.by), *groups.order]
    return struct(*(col.alias(f"part_{index}") for index, col in enumerate(key_cols)))


def _group_hash(groups: OrderedGroups) -> str:
    """Return SQL that hashes the group key. A collision only treats a small group as oversized."""
    return f"xxhash64({', '.join(['0', *map(quoted, groups.by)])})"


def _choose_slice_boundaries(
    df: DataFrame, groupings: Sequence[OrderedGroups], row_count: int
) -> list[_SliceBoundaries | None]:
    """Use every n-th sampled row of a group as a boundary; small groups have too few samples."""
    # Target a size well below the limit: slice sizes vary, and one task may process several.
    target_rows = math.ceil(
        max(slice_rows(df.sparkSession) / 4, 2 * row_count / MAX_CUTS)
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, target_rows)
    key_structs = {
        f"view_{index}": struct(
            expr(_group_hash(groups)).alias("group"), _sort_key(groups).alias("at")
        )
        for index, groups in enumerate(groupings)
    }
    sample_df = df.select(*alias_columns(key_structs)).sample(
        samples_per_slice / target_rows, seed=0
    )

    def select_boundary_rows(struct_col: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("group").orderBy("at"))
        return (
            sample_df.select(f"{struct_col}.*")
            .withColumn("nth", row_number)
            .filter((F.col("nth") > 1) & ((F.col("nth") - 1) % samples_per_slice == 0))
            .select(lit(struct_col).alias("view"), "group", to_json("at").alias("at"))
        )

    with scratch_scope(df.sparkSession):
        if len(key_structs) > 1:
            sample_df = materialize(sample_df)
        all_boundary_rows = reduce(
            DataFrame.union, map(select_boundary_rows, key_structs)
        ).take(MAX_CUTS * len(key_structs))

    def build_boundaries(
        struct_col: str, groups: OrderedGroups
    ) -> _SliceBoundaries | None:
        boundary_rows = [row for row in all_boundary_rows if row.view == struct_col][
            :MAX_CUTS
        ]
        if not boundary_rows:
            return None
        # Inline the boundaries as a literal, so they need no join and are never copied into rows.
        boundaries_json = f"[{','.join(row.at for row in boundary_rows)}]"
        boundaries = sort_array(
            constant_array(
                boundaries_json, sample_df.schema[struct_col].dataType["at"].dataType
            )
        )
        group_hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({row.group for row in boundary_rows})
        )
        in_sliced_group = expr(f"{_group_hash(groups)} in ({group_hashes})")
        slice_number = when(
            in_sliced_group,
            count_at_most(_sort_key(groups), boundaries, len(boundary_rows)),
        ).otherwise(0)
        return _SliceBoundaries(in_sliced_group, slice_number, samples_per_slice)

    return list(map(build_boundaries, key_structs, groupings))
