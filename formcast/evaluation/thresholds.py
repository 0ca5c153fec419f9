"""Decision threshold tuning for win predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from formcast.evaluation.metrics import (
    DEFAULT_THRESHOLD,
    METRICS,
    class_count_aggs,
    outcome_count_aggs,
    with_metrics,
)
from formcast.operators.ranking import first_row_per_group

# The candidate thresholds, in percent.
CANDIDATE_THRESHOLD_PCTS = range(10, 91, 5)


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and metrics per group and ``threshold_pct`` in one pass.

    Rows are pre-aggregated by the highest candidate threshold they meet, so only the aggregated
    counts are compared against every candidate.
    """
    when_clauses = (
        f"when probability >= {percent / 100}D then {percent}"
        for percent in CANDIDATE_THRESHOLD_PCTS[::-1]
    )
    threshold_bucket = expr(f"case {' '.join(when_clauses)} else 0 end").alias(
        "reached_pct"
    )
    counts_df = (
        scored_df.groupBy(*group_cols, threshold_bucket)
        .agg(*class_count_aggs())
        .withColumn("threshold_pct", explode(lit(list(CANDIDATE_THRESHOLD_PCTS))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(*outcome_count_aggs(col("reached_pct") >= col("threshold_pct")))
    )
    return with_metrics(counts_df)


def tune_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = ("f_score",),
) -> DataFrame:
    """Return the lowest ``threshold`` with the best ``score`` for each group and ``metric``.

    Groups without winners cannot be tuned and fall back to the default threshold.
    """
    unknown_metrics = sorted(set(metrics) - set(METRICS))
    if unknown_metrics:
        raise ValueError(
            f"Cannot tune for {unknown_metrics}; the metrics are {METRICS}."
        )
    candidates_df = (
        threshold_sweep(scored_df, group_cols)
        .withColumn("threshold", col("threshold_pct") / 100)
        .filter((col("winner_count") > 0) | (col("threshold") == DEFAULT_THRESHOLD))
        .unpivot([*group_cols, "threshold"], list(metrics), "metric", "score")
    )
    best_df = first_row_per_group(
        candidates_df, [*group_cols, "metric"], [desc("score"), "threshold"]
    )
    return best_df.select(*group_cols, "metric", "threshold", "score")


def best_threshold(scored_df: DataFrame, metric: str = "f_score") -> float:
    """Return the tuned threshold for the entire DataFrame."""
    best_row = tune_thresholds(scored_df, [], [metric]).first()
    return best_row.threshold if best_row else DEFAULT_THRESHOLD
