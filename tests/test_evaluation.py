"""Tests comparing thresholds, metrics and ROC AUC with brute-force calculations."""

import numpy as np
import pytest

from formcast.evaluation import metrics, thresholds
from tests.support import column, make_df, collect_sorted_tuples

PREDICTION_SCHEMA = "winner int, probability double"
EXAMPLE_PREDICTIONS = [
    (1, 0.92),
    (1, 0.62),
    (1, 0.32),
    (0, 0.72),
    (0, 0.62),
    (0, 0.22),
    (0, 0.12),
    (0, 0.02),
]


@pytest.fixture
def scored(spark):
    return make_df(spark, PREDICTION_SCHEMA, EXAMPLE_PREDICTIONS)


def test_probability_equal_to_threshold_predicts_win(spark):
    df = make_df(spark, PREDICTION_SCHEMA, [(0, 0.49), (0, 0.5), (1, 0.49), (1, 0.5)])
    outcomes = column(metrics.apply_threshold(df), "outcome", "winner", "probability")
    assert outcomes == ["true_neg", "false_pos", "false_neg", "true_pos"]


def test_sweep_counts_true_and_false_positives_at_each_threshold(scored):
    expected = [
        (
            pct,
            *(
                sum(w == label and p >= pct / 100 for w, p in EXAMPLE_PREDICTIONS)
                for label in (1, 0)
            ),
        )
        for pct in range(10, 91, 5)
    ]
    sweep_df = thresholds.threshold_sweep(scored, [])
    assert (
        collect_sorted_tuples(sweep_df, "threshold_pct", "true_pos", "false_pos")
        == expected
    )


def test_tuning_breaks_ties_by_lowest_threshold(scored):
    tuned_df = thresholds.tune_thresholds(scored, [], ["accuracy", "f_score", "recall"])
    assert collect_sorted_tuples(tuned_df) == [
        ("accuracy", 0.25, 0.75),
        ("f_score", 0.25, 0.75),
        ("recall", 0.1, 1),
    ]


def test_best_threshold_defaults_without_positives_and_rejects_unknown_metric(scored):
    assert thresholds.best_threshold(scored.filter("winner = 0")) == 0.5
    assert thresholds.best_threshold(scored.limit(0)) == 0.5
    with pytest.raises(ValueError, match="speed"):
        thresholds.best_threshold(scored, "speed")


@pytest.fixture(scope="module")
def populations():
    """Return (labels, scores) for well-spread, tied, near-constant and single-class cases."""
    rng = np.random.default_rng(1)
    labels = (rng.random(3000) < 0.2).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(labels)))
    return {
        "spread": (labels, scores),
        "tied": (labels, scores.round(1)),
        "squeezed": (labels, 0.5 + scores * 1e-9),
        "no winner": (0 * labels, scores),
    }
