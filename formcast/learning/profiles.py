"""Profile training feature distributions and measure training-serving skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from formcast.features import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    UNKNOWN,
)
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize
from formcast.sources.tables import create_local_table


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    num_bins: int = 32,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute equal-frequency cut points for each feature in one pass using quantile sketches.

    The rank error is at most ``relative_error`` times the number of values. Nulls are ignored.
    """
    probabilities = [i / num_bins for i in range(1, num_bins)]

    def build_profile(name: str) -> Column:
        return struct(
            lit(name).alias("feature_name"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, math.ceil(1 / relative_error)).alias(
                "cuts"
            ),
        )

    return (
        df.agg(array(*map(build_profile, features)).alias("profiles"))
        .select(inline("profiles"))
        .select("*", posexplode("cuts").alias("index", "cut_value"))
        .withColumn("cut_number", col("index") + 1)
        .select("feature_name", "cut_number", "value_count", "cut_value")
    )


def train_serve_skew(
    train_df: DataFrame, serving_df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Return each feature's training and serving means and its ``outside_share``.

    This is the fraction of serving values outside the training range (numeric features) or
    unseen in training (categorical features).
    """
    join_keys = ["feature_name", "category"]
    numeric_value = col("number")
    frequency = col("copies")
    train_stats = materialize(
        _unpivot_features(train_df, features)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("train_rows"),
            avg(numeric_value).alias("train_mean"),
            F.min(numeric_value).alias("low"),
            F.max(numeric_value).alias("high"),
        )
    )
    serving_counts = (
        _unpivot_features(serving_df, features)
        .groupBy(*join_keys, "number")
        .agg(count("*").alias("copies"))
    )
    is_out_of_range = (
        isnull("train_rows")
        | (numeric_value < col("low"))
        | (numeric_value > col("high"))
    )
    drift_df = (
        lookup_join(serving_counts, train_stats, join_keys, nulls_match=True)
        .groupBy("feature_name")
        .agg(
            (F.sum(numeric_value * frequency) / F.sum(frequency)).alias("serving_mean"),
            (
                F.sum(when(is_out_of_range, frequency).otherwise(0)) / F.sum(frequency)
            ).alias("outside_share"),
        )
    )
    train_means = train_stats.groupBy("feature_name").agg(
        F.max("train_mean").alias("train_mean"), lit(True).alias("has_values")
    )
    feature_names_df = create_local_table(
        train_df.sparkSession, "feature_name string", [(name,) for name in features]
    )
    return (
        feature_names_df.join(train_means, "feature_name", "left")
        .join(drift_df, "feature_name", "left")
        .withColumn("outside_share", when(col("has_values"), col("outside_share")))
        .drop("has_values")
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per feature value, stored in either ``number`` or ``category``."""

    def to_struct(name: str) -> Column:
        is_categorical = name in CATEGORICAL_FEATURES
        category = coalesce(col(name), lit(UNKNOWN)) if is_categorical else lit(None)
        numeric_value = lit(None) if is_categorical else col(name)
        return struct(
            lit(name).alias("feature_name"),
            category.cast("string").alias("category"),
            numeric_value.cast("double").alias("number"),
        )

    unpivoted_df = df.select(inline(array(*map(to_struct, features))))
    return unpivoted_df.dropna(how="all", subset=["category", "number"])
