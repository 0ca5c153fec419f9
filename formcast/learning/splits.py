"""Temporal splits by year, so that a model is always tested on races after its training data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from formcast.sources.scratch import materialize
from formcast.sources.tables import create_local_table

log = logging.getLogger(__name__)


class YearSplits(NamedTuple):
    """Inclusive year ranges. They apply independently, so they may overlap or leave gaps."""

    train: tuple[int, int]
    val: tuple[int, int]
    test: tuple[int, int]

    def holds(self, split_name: str) -> Column:
        """Return a predicate for rows whose ``race_year`` falls in the given split."""
        return col("race_year").between(*getattr(self, split_name))

    def holds_any(self) -> Column:
        """Return a predicate for rows whose ``race_year`` falls in at least one split."""
        return self.holds("train") | self.holds("val") | self.holds("test")


DEFAULT_SPLITS = YearSplits(train=(1950, 2022), val=(2023, 2023), test=(2024, 2024))
# Four test years contain enough winners for a meaningful model comparison.
BENCHMARK_SPLITS = YearSplits(train=(1950, 2019), val=(2020, 2020), test=(2021, 2024))
FIVE_YEAR_SPLITS = YearSplits(train=(1950, 2019), val=(2020, 2020), test=(2020, 2024))
SPLIT_SCHEMES = {
    "default": DEFAULT_SPLITS,
    "benchmark": BENCHMARK_SPLITS,
    "five_year": FIVE_YEAR_SPLITS,
}


def temporal_split(df: DataFrame, splits: YearSplits) -> DataFrame:
    """Return each row once per split that contains its year, labeled with ``split_name``."""
    if "race_year" not in df.columns:
        raise ValueError("Splitting by year needs a race_year column.")
    split_names = array(
        *(when(splits.holds(name), name) for name in YearSplits._fields)
    )
    return df.withColumn("split_name", explode(split_names)).filter(
        col("split_name").isNotNull()
    )


def warn_empty_split(splits: YearSplits, split_name: str) -> None:
    """Log a warning that a split has no rows."""
    log.warning(
        "The %s split is empty: no results in %d-%d.",
        split_name,
        *getattr(splits, split_name),
    )


def split_summary(
    results_df: DataFrame, races_df: DataFrame, schemes: Mapping[str, YearSplits]
) -> DataFrame:
    """Return the size and class balance of every split in every scheme.

    Empty splits are included and logged. ``results_df`` must contain ``race_id``, ``driver_id``
    and ``winner``.
    """
    key_cols = ["scheme", "split_name"]
    split_keys = [(scheme, name) for scheme in schemes for name in YearSplits._fields]

    def build_key_struct(scheme: str, name: str) -> Column:
        return struct(lit(scheme).alias("scheme"), lit(name).alias("split_name"))

    def group_by_split(df: DataFrame):
        matches = [
            when(schemes[s].holds(name), build_key_struct(s, name))
            for s, name in split_keys
        ]
        return df.select("*", inline(array(*matches))).groupBy(*key_cols)

    # Pre-aggregate results to races and driver-years before exploding them into their splits.
    race_years_df = races_df.select("race_id", "race_year")
    race_counts_df = results_df.groupBy("race_id").agg(
        count("*").alias("row_count"), F.sum("winner").alias("winner_count")
    )
    sizes_df = group_by_split(race_counts_df.join(race_years_df, "race_id")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("winner_count").alias("winner_count"),
        count("*").alias("race_count"),
    )
    driver_years_df = (
        results_df.join(race_years_df, "race_id")
        .select("race_year", "driver_id")
        .distinct()
    )
    driver_counts_df = group_by_split(driver_years_df).agg(
        count_distinct("driver_id").alias("driver_count")
    )
    all_splits_df = create_local_table(
        results_df.sparkSession, "scheme string, split_name string", split_keys
    )
    summary_df = materialize(
        all_splits_df.join(sizes_df, key_cols, "left")
        .join(driver_counts_df, key_cols, "left")
        .fillna(0)
        .withColumn("winner_share", try_divide("winner_count", "row_count"))
    )
    for empty_split in summary_df.filter(col("row_count") == 0).collect():
        warn_empty_split(schemes[empty_split.scheme], empty_split.split_name)
    return summary_df
