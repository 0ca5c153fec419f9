"""Binary classification predictions and metrics. Winners are the positive class."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from formcast.functions.numbers import flag, safe_divide

DEFAULT_THRESHOLD = 0.5
OUTCOMES = ("true_pos", "false_pos", "false_neg", "true_neg")
METRICS = ("accuracy", "precision", "recall", "f_score")


def apply_threshold(
    scored_df: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``predicted`` (1 if probability >= threshold) and its confusion matrix ``outcome``."""
    is_predicted_winner = col("predicted") == 1
    is_winner = col("winner") == 1
    outcome = (
        when(is_predicted_winner & is_winner, "true_pos")
        .when(is_predicted_winner, "false_pos")
        .when(is_winner, "false_neg")
        .otherwise("true_neg")
    )
    predictions_df = scored_df.withColumn(
        "predicted", flag(col("probability") >= threshold)
    )
    return predictions_df.withColumn("outcome", outcome)


def count_outcomes(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per group with the four confusion matrix counts."""
    count_aggs = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return apply_threshold(scored_df, threshold).groupBy(*group_cols).agg(*count_aggs)


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count a group's ``winners`` and ``losers``."""
    is_winner = col("winner") == 1
    return [count_if(is_winner).alias("winners"), count_if(~is_winner).alias("losers")]


def outcome_count_aggs(is_predicted_winner: Column) -> list[Column]:
    """Return aggregates that roll up ``class_count_aggs`` output into confusion matrix counts."""
    matrix_cells = product(
        (is_predicted_winner, ~is_predicted_winner), ("winners", "losers")
    )
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(outcome)
        for outcome, (condition, count_col) in zip(OUTCOMES, matrix_cells)
    ]


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add totals and metrics derived from confusion matrix counts. A zero denominator gives 0.

    Each metric is a single division of integers, so mathematically equal scores compare equal.
    """
    true_pos, false_pos, false_neg, true_neg = map(col, OUTCOMES)
    actual_pos = true_pos + false_neg
    predicted_pos = true_pos + false_pos
    row_count = actual_pos + false_pos + true_neg
    return counts_df.withColumns(
        {
            "row_count": row_count,
            "winner_count": actual_pos,
            "accuracy": safe_divide(true_pos + true_neg, row_count),
            "precision": safe_divide(true_pos, predicted_pos),
            "recall": safe_divide(true_pos, actual_pos),
            "f_score": safe_divide(2 * true_pos, actual_pos + predicted_pos),
        }
    )


def classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the row count, winner count, accuracy, precision, recall and F-score per group."""
    metrics_df = with_metrics(count_outcomes(scored_df, group_cols, threshold))
    return metrics_df.select(*group_cols, "row_count", "winner_count", *METRICS)
