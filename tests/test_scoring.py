"""Tests for block-based scoring, using MLlib as the reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from formcast.learning import scoring, training
from formcast.learning.histograms import LEAF, Level
from formcast.learning.models import with_probability
from formcast.learning.scoring import score_in_blocks
from formcast.learning.trees import Trees
from tests.support import assert_same_rows, column


@pytest.mark.parametrize(
    "model_type, size, error",
    [
        ("random_forest", {"numTrees": 7, "maxDepth": 10}, 0),
        ("weighted_boosting", {"maxIter": 3}, 1e-14),
    ],
)
def test_block_scoring_matches_mllib(sets, model_type, size, error):
    bundle = training.train(sets, model_type, tune=False, **size)
    vectors_df = sets.vectors("train").select("result_id", "features")
    actual = column(
        score_in_blocks(bundle.trees, vectors_df), "probability", "result_id"
    )
    expected = column(bundle.score(sets.split("train")), "probability", "result_id")
    assert actual == pytest.approx(expected, rel=0, abs=error)


def test_evaluate_splits_gives_same_metrics_from_trees_or_model(sets, forest):
    tree_metrics_df = training.evaluate_splits(
        replace(forest, model=None), sets, oversample=True
    )
    model_metrics_df = training.evaluate_splits(
        replace(forest, trees=None), sets, oversample=True
    )
    assert_same_rows(tree_metrics_df.toArrow(), model_metrics_df.toArrow())


def test_small_batches_are_combined_into_one_tree_traversal(monkeypatch):
    root = Level(np.array([0]), np.array([0]), np.ones(1), np.zeros(1))
    leaves = Level(
        np.full(2, LEAF), np.zeros(2, int), np.zeros(2), np.array([-1.0, 1.0])
    )
    trees = Trees.of([[root, leaves]], [np.array([0.5])], 0.0)
    batch = pa.record_batch(
        {"winner": [0, 1] * 5000, "features": [[0.0], [1.0]] * 5000}
    )
    block_sizes = []
    original_descend = scoring.descend

    def descend_spy(values, *args):
        block_sizes.append(values.shape[1])
        return original_descend(values, *args)

    monkeypatch.setattr(scoring, "descend", descend_spy)
    (totals,) = scoring._compute_losses(trees, [batch] * 12)
    assert block_sizes == [120_000]
    assert totals["loss"].to_pylist() == pytest.approx([120_000 * np.log1p(1 / np.e)])


@pytest.mark.parametrize(
    "model_type, size, error",
    [
        ("random_forest", {"numTrees": 7, "maxDepth": 10}, 0),
        ("weighted_boosting", {"maxIter": 3}, 1e-14),
    ],
)
def test_bundle_scoring_from_trees_only_matches_mllib(sets, model_type, size, error):
    bundle = training.train(sets, model_type, tune=False, **size)
    mllib_df = with_probability(bundle.model, sets.vectors("train"))
    expected = pytest.approx(
        column(mllib_df, "probability", "result_id"), rel=0, abs=error
    )
    trees_only = replace(bundle, model=None)
    scored_df = trees_only.score(trees_only.score(sets.split("train"), "once"), "twice")
    assert scored_df.columns == [*sets.table.columns, "once", "twice"]
    first_scores, second_scores = zip(
        *scored_df.orderBy("result_id").select("once", "twice").collect()
    )
    assert first_scores == second_scores and list(first_scores) == expected


def test_forest_predicts_in_bounded_chunks_and_sums_trees_in_order(monkeypatch):
    leaf_values = np.random.default_rng(2).random((70, 2))
    root = Level(np.array([0]), np.array([0]), np.ones(1), np.zeros(1))
    tree_levels = [
        [root, Level(np.full(2, LEAF), np.zeros(2, int), np.zeros(2), pair)]
        for pair in leaf_values
    ]
    trees = Trees.of(tree_levels, [np.array([0.5])])
    chunk_sizes, original_pick = [], scoring.pick

    def pick_spy(values, indices):
        chunk_sizes.append(len(indices))
        return original_pick(values, indices)

    monkeypatch.setattr(scoring, "pick", pick_spy)
    (actual,) = scoring._predict_probabilities(
        trees, [pa.array([[0.0], [1.0]] * 50_001)]
    )
    positive_votes = sum(leaf_values)
    negative_votes = sum(1 - leaf_values)
    assert (
        actual.to_pylist()
        == (positive_votes / (negative_votes + positive_votes)).tolist() * 50_001
    )
    assert max(chunk_sizes) <= 1 << 15
