"""Skew-resistant joins that distribute hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence, Sized
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from formcast.session import estimate_task_count
from formcast.sources.scratch import materialize

# Target number of rows per salt bucket, for one join key on one side of the join.
BLOCK_ROWS = 64
_MAX_BROADCAST_KEYS = 100_000
# Maximum size of a broadcast key bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 19
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join a lookup table directly before or after a ``groupBy`` on the same keys.

    Adaptive query execution (AQE) splits a skewed join partition only if no other operator shares
    the join's shuffles. A plain join would share them with the aggregation, sending a hot key to a
    single task. A null-safe join hashes different expressions, so it gets its own shuffles. Spark
    can still broadcast the lookup table if it is small.
    """
    keys = list(keys)
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@contextmanager
def in_place_joins(spark: SparkSession) -> Iterator[None]:
    """Avoid reshuffling DataFrames that are already partitioned by a subset of the join keys.

    Spark reads the setting at execution time, so build and materialize the result inside the block.
    """
    previous_value = spark.conf.get(_ALL_KEYS_SETTING)
    spark.conf.set(_ALL_KEYS_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS_SETTING, previous_value)


def in_place_joins_enabled(spark: SparkSession) -> bool:
    """Return whether the setting applied by ``in_place_joins`` is currently in effect."""
    return spark.conf.get(_ALL_KEYS_SETTING).lower() == "false"


def prefilter_by_bitmap(
    df: DataFrame, other_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Keep rows that match ``other_df`` on any of ``id_cols``, plus some false positives.

    Broadcasts a bitmap of the hashed ids in ``other_df``, so later exact joins shuffle only the
    rows that pass. The bitmap size is capped: more ids only raise the false positive rate.
    """
    joined_df, might_match = df, lit(False)
    for id_col in id_cols:
        position = pmod(xxhash64(col(id_col).cast("bigint")), lit(64 * _BITMAP_WORDS))
        word = shiftright(position, 6)
        bit = (position % 64).cast("int")
        bits_by_word = other_df.select(word.alias("_word"), bit.alias("bit")).groupBy(
            "_word"
        )
        bitmap = bits_by_word.agg(
            expr("bit_or(shiftleft(1L, bit))").alias(f"_bits_{id_col}")
        )
        joined_df = joined_df.withColumn("_word", word).join(
            broadcast(bitmap), "_word", "left"
        )
        might_match |= getbit(f"_bits_{id_col}", bit) == 1
    return joined_df.filter(might_match).select(*df.columns)


class JoinKeyStats(NamedTuple):
    """Estimated join output size (``matches``) and row counts of any hot keys (``crowded``)."""

    keys: list[str]
    matches: float
    crowded: DataFrame | None

    @classmethod
    def take(cls, dfs: Sequence[DataFrame], keys: Sequence[str]) -> JoinKeyStats:
        """Count rows per join key in one pass. The stats can be reused for subsets of ``dfs``."""
        salt_cols = _salt_column_names(dfs)
        tagged_df = reduce(
            DataFrame.union,
            (
                df.select(*keys, lit(name).alias("axis"))
                for df, name in zip(dfs, salt_cols)
            ),
        )
        key_counts = tagged_df.groupBy(*keys).agg(
            *(
                greatest(count_if(col("axis") == name), lit(1)).alias(name)
                for name in salt_cols
            )
        )
        is_hot_key = greatest(*salt_cols) > BLOCK_ROWS
        rows_per_key = math.prod(map(col, salt_cols), start=1.0)
        output_rows, num_hot_keys = key_counts.agg(
            F.sum(rows_per_key), count_if(is_hot_key)
        ).first()
        hot_keys_df = (
            materialize(key_counts.filter(is_hot_key), lasting=True)
            if num_hot_keys
            else None
        )
        if 0 < num_hot_keys <= _MAX_BROADCAST_KEYS:
            hot_keys_df = broadcast(hot_keys_df)
        return cls(list(keys), output_rows or 0, hot_keys_df)


def join_many_to_many(
    dfs_by_id_col: Mapping[str, DataFrame], key_stats: JoinKeyStats, how: str
) -> DataFrame:
    """Join DataFrames that may each have many rows per join key, salting the hot keys.

    ``dfs_by_id_col`` maps each DataFrame's row id column to the DataFrame. A hot key yields the
    Cartesian product of its rows, which AQE cannot anticipate because it only sees input sizes.
    Each side therefore hashes a hot key's rows into salt buckets, and every combination of
    buckets becomes a separate join key (Afrati and Ullman, 2010). Without hot keys, plain joins
    are used and Spark may broadcast a small side. ``how`` is ``inner`` or ``left``.
    """
    keys, salt_cols, dfs = (
        key_stats.keys,
        _salt_column_names(dfs_by_id_col),
        list(dfs_by_id_col.values()),
    )
    if key_stats.crowded is not None:
        salted_dfs = [
            _salt_rows(
                lookup_join(df, key_stats.crowded, keys),
                id_col,
                own_salt_col,
                salt_cols,
            )
            for (id_col, df), own_salt_col in zip(dfs_by_id_col.items(), salt_cols)
        ]
        keys = keys + salt_cols
        num_partitions = estimate_task_count(
            key_stats.crowded.sparkSession, key_stats.matches, per_task=BLOCK_ROWS**2
        )
        dfs = [df.repartition(num_partitions, *keys) for df in salted_dfs]
    return reduce(lambda acc, df: acc.join(df, keys, how), dfs).drop(*salt_cols)


def _salt_column_names(dfs: Sized) -> list[str]:
    return [f"_block_{index}" for index in range(len(dfs))]


def _salt_rows(
    df: DataFrame, id_col: str, own_salt_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Replace key counts with salts: hash into ``own_salt_col`` and replicate across the others."""
    for salt_col in salt_cols:
        num_buckets = coalesce(ceil(col(salt_col) / BLOCK_ROWS), lit(1))
        if salt_col == own_salt_col:
            df = df.withColumn(salt_col, pmod(xxhash64(id_col), num_buckets))
        else:
            df = df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1)))
    return df
