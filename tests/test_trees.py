"""Tests for tree fitting against reference results, model table export and ML pipeline stages."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from formcast.learning import imbalance, training
from formcast.learning.blocks import descend
from formcast.learning.bundle import load_bundle, save_bundle
from formcast.learning.export import ModelTables
from formcast.learning.histograms import LEAF, Level
from formcast.learning.imbalance import ClassSizes
from formcast.learning.matrix import TrainingMatrix, compute_cut_points
from formcast.learning.models import fit_trees
from formcast.learning.stages import as_pipeline_model, build_winner_pipeline
from tests.support import column, make_df

MODEL_SIZE_PARAMS = {
    "random_forest": {"numTrees": 20},
    "gradient_boosting": {"maxIter": 10},
    "weighted_boosting": {"maxIter": 10},
}


def make_training_matrix(spark, features, labels):
    rows = zip(range(len(labels)), map(int, labels), np.array(features, float).tolist())
    train_df = make_df(
        spark, "result_id long, winner int, features array<double>", rows
    )
    return TrainingMatrix(
        imbalance.without_oversampling(train_df), ClassSizes.of(train_df)
    )


def collect_tree_nodes(trees):
    columns = ["tree_number", "node_id", "feature", "split_value", "leaf_value"]
    return [tuple(node.values()) for node in trees.nodes.select(columns).to_pylist()]


def logistic(margin):
    return 1 / (1 + np.exp(-margin))


def test_newton_tree_matches_hand_computed_nodes(spark):
    """The 4 winners and 76 non-winners each total weight 76, so the initial probability is 0.5.

    Feature value 1 has 2 winners, value 2 has 2 winners and 6 non-winners, and value 3 has 70
    non-winners. Their residual sums are 19, 16 and -35, and their hessian sums 9.5, 11 and 17.5.
    """
    features = [[1]] * 2 + [[2]] * 8 + [[3]] * 70
    matrix = make_training_matrix(spark, features, [1] * 4 + [0] * 76)

    def fit_single_tree(**params):
        return fit_trees(
            matrix, "weighted_boosting", maxIter=1, subsamplingRate=1, **params
        )

    def make_leaf(node_id, residual, hessian):
        return 1, node_id, None, None, pytest.approx(0.1 * residual / hessian)

    root = (1, 1, 0, 2.5, None)
    assert fit_single_tree().base_score == 0
    assert collect_tree_nodes(fit_single_tree()) == [
        root,
        make_leaf(2, 35, 20.5 + 1),
        make_leaf(3, -35, 17.5 + 1),
    ]
    # Splitting values 1 and 2 has positive gain, but value 1 is below minChildHessian despite its row weight of 38.
    assert collect_tree_nodes(fit_single_tree(regLambda=0)) == [
        root,
        make_leaf(2, 35, 20.5),
        make_leaf(3, -35, 17.5),
    ]
    expected_nodes = [
        root,
        (1, 2, 0, 1.5, None),
        make_leaf(3, -35, 17.5),
        make_leaf(4, 19, 9.5),
        make_leaf(5, 16, 11),
    ]
    assert (
        collect_tree_nodes(fit_single_tree(regLambda=0, minChildHessian=9.5))
        == expected_nodes
    )


def reference_boosting(features, labels, use_newton, rounds):
    """Yield the expected nodes for gradient or Newton boosting using an exhaustive split search."""
    weights, l2 = (
        (np.where(labels, 19, 1), 1) if use_newton else (np.ones(len(labels)), 0)
    )
    margins = np.full(
        len(labels), math.log(weights[labels].sum() / weights[~labels].sum())
    )
    candidate_splits = [
        (feature, cut)
        for feature in range(features.shape[1])
        for cut in np.arange(9) + 0.5
    ]

    def score_node(mask):
        return residuals[mask].sum() ** 2 / (
            hessians[mask].sum() + l2 if use_newton else mask.sum()
        )

    def can_split(mask, *child_masks):
        if use_newton:
            return all(hessians[child].sum() >= 10 for child in child_masks)
        return mask.sum() >= 20 and all(child.sum() >= 8 for child in child_masks)

    def grow_subtree(tree_number, node_id, mask):
        children = {
            split: (mask & (features[:, split[0]] <= split[1]),)
            for split in candidate_splits
            if node_id < 16
        }
        children = {split: (left, mask & ~left) for split, (left,) in children.items()}
        gains = {
            split: sum(map(score_node, masks))
            for split, masks in children.items()
            if can_split(mask, *masks)
        }
        if gains and max(gains.values()) > score_node(mask) + 1e-9:
            best_split = next(
                split for split in gains if gains[split] > max(gains.values()) - 1e-9
            )
            yield tree_number, node_id, *best_split, None
            yield from grow_subtree(tree_number, 2 * node_id, children[best_split][0])
            yield from grow_subtree(
                tree_number, 2 * node_id + 1, children[best_split][1]
            )
        else:
            leaf_value = 0.1 * residuals[mask].sum() / (hessians[mask].sum() + l2)
            margins[mask] += leaf_value
            yield tree_number, node_id, None, None, pytest.approx(leaf_value, abs=1e-7)

    for tree_number in range(1, rounds + 1):
        probabilities = logistic(margins)
        residuals, hessians = weights * (
            labels - probabilities
        ), weights * probabilities * (1 - probabilities)
        yield from sorted(grow_subtree(tree_number, 1, np.ones(len(labels), bool)))


@pytest.mark.parametrize("model_type", ["gradient_boosting", "weighted_boosting"])
def test_boosted_trees_match_recursive_reference(spark, model_type):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (400, 3))
    labels = rng.random(400) < logistic(features[:, 0] * features[:, 1] / 12 - 3)
    trees = fit_trees(
        make_training_matrix(spark, features, labels),
        model_type,
        maxIter=10,
        subsamplingRate=1,
    )
    expected = reference_boosting(
        features, labels, model_type == "weighted_boosting", rounds=10
    )
    assert collect_tree_nodes(trees) == list(expected)


def test_boosting_writes_no_rows_and_is_independent_of_cache_settings(
    spark, stored_rows, monkeypatch
):
    features = np.random.default_rng(6).integers(0, 10, (300, 3))
    matrix = make_training_matrix(spark, features, features.sum(axis=1) > 17)
    matrix.binned(32)
    stored_rows.clear()
    baseline = fit_trees(matrix, "gradient_boosting", maxIter=9, maxDepth=2)
    assert not stored_rows
    monkeypatch.setattr("formcast.learning.ensembles.ROUNDS_PER_CACHE", 2)
    monkeypatch.setattr("formcast.learning.ensembles.CACHES_PER_LINEAGE", 2)
    monkeypatch.setattr("formcast.learning.ensembles._BOOSTED_ROWS_PER_TASK", 100)
    assert collect_tree_nodes(
        fit_trees(matrix, "gradient_boosting", maxIter=9, maxDepth=2)
    ) == collect_tree_nodes(baseline)


@pytest.mark.parametrize(
    "model_type, size",
    [("random_forest", "numTrees"), ("gradient_boosting", "maxIter")],
)
def test_split_search_supports_more_than_256_bins(spark, model_type, size):
    values = np.arange(300).repeat(20)
    matrix = make_training_matrix(spark, values[:, None], values > 280)
    trees = fit_trees(matrix, model_type, maxBins=1024, maxDepth=2, **{size: 1})
    assert collect_tree_nodes(trees)[0] == (1, 1, 0, 280.5, None)


@pytest.mark.parametrize("depth", [0, 4, 8, 10])
def test_block_traversal_matches_per_row_traversal(depth):
    rng = np.random.default_rng(8)
    bins = rng.integers(0, 9, (3, 200), np.uint8)
    level_sizes = [2**level for level in range(depth)]
    levels = [
        Level(rng.integers(LEAF, 3, n), rng.integers(0, 8, n), 0, 0)
        for n in level_sizes
    ]
    for row, actual_node in zip(bins.T, descend(bins, levels)):
        node = 0
        for feature, cut, *_ in levels:
            node = 2 * node + int(
                feature[node] != LEAF and row[feature[node]] > cut[node]
            )
        assert actual_node == node


def test_forest_is_independent_of_tree_batch_size(spark, sets, monkeypatch):
    baseline = fit_trees(sets.matrix(False), "random_forest", numTrees=5)
    monkeypatch.setattr("formcast.learning.ensembles.MAX_CELLS", 9000)
    assert collect_tree_nodes(
        fit_trees(sets.matrix(False), "random_forest", numTrees=5)
    ) == collect_tree_nodes(baseline)


def test_every_forest_tree_learns_two_split_rule(spark):
    features = np.random.default_rng(4).integers(0, 4, (600, 3))
    labels = (features[:, 0] > 2) & (features[:, 2] > 0)
    matrix = make_training_matrix(spark, features, labels)
    trees = fit_trees(matrix, "random_forest", numTrees=4, featureSubsetStrategy="all")
    expected_nodes = [(1, 0, 2.5, None), (2, None, None, 0), (3, 2, 0.5, None)]
    expected_nodes += [(6, None, None, 0), (7, None, None, 1)]
    assert collect_tree_nodes(trees) == [
        (tree_number, *node) for tree_number in range(1, 5) for node in expected_nodes
    ]
    assert trees.importances()[1] == 0


def test_cut_points_give_equal_frequency_bins_and_ignore_rounding_error():
    assert compute_cut_points(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert compute_cut_points(
        np.array([0.1 + 0.2, 0.3, 0.3, 0.7]), 32
    ) == pytest.approx([0.5])
    assert compute_cut_points(np.zeros(5), 32).size == 0


@pytest.fixture(scope="module", params=MODEL_SIZE_PARAMS)
def exported(request, spark, sets, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("exported"))
    save_bundle(
        training.train(
            sets, request.param, tune=False, **MODEL_SIZE_PARAMS[request.param]
        ),
        export_dir,
    )
    bundle = load_bundle(spark, export_dir, request.param)
    tables = ModelTables.of([bundle], sets.split("train"))
    tables.nodes.write.parquet(f"{export_dir}/nodes")
    return bundle, replace(tables, nodes=spark.read.parquet(f"{export_dir}/nodes"))


def test_nodes_satisfy_minimum_row_and_hessian_constraints(sets, exported):
    bundle, tables = exported
    train_pdf = bundle.preprocessing.apply(sets.split("train")).toPandas()
    nodes = {(node.tree_number, node.node_id): node for node in tables.nodes.collect()}
    margins = np.full(len(train_pdf), nodes[1, 1].base_score)
    min_split_rows, min_leaf_rows, min_hessian = {
        "random_forest": (15, 5, 0),
        "gradient_boosting": (20, 8, 0),
        "weighted_boosting": (2, 1, 10),
    }[bundle.model_type]

    def check_subtree(tree_number, node_id, mask):
        node = nodes.pop((tree_number, node_id))
        assert (
            node.train_rows == mask.sum() >= min_leaf_rows
            and hessians[mask].sum() >= min_hessian
        )
        is_leaf = node.leaf_value is not None
        assert (node.feature_name is None) == (node.split_value is None) == is_leaf
        if is_leaf:
            margins[mask] += node.leaf_value
            return
        assert node.train_rows >= min_split_rows
        goes_left = (train_pdf[node.feature_name] <= node.split_value).to_numpy()
        check_subtree(tree_number, 2 * node_id, mask & goes_left)
        check_subtree(tree_number, 2 * node_id + 1, mask & ~goes_left)

    assert len(nodes) > 100
    for tree_number in sorted({tree_number for tree_number, _ in nodes}):
        hessians = (
            np.where(train_pdf.winner, 19, 1) * logistic(margins) * logistic(-margins)
        )
        check_subtree(tree_number, 1, np.ones(len(train_pdf), bool))
    assert not nodes


def test_exported_table_scores_match_bundle(sets, exported):
    bundle, tables = exported
    test_df = sets.split("test").withColumn("country", lit("never seen"))
    actual = column(
        tables.score(bundle.model_type, test_df), "probability", "result_id"
    )
    assert actual == pytest.approx(
        column(bundle.score(test_df), "probability", "result_id")
    )


def test_reloaded_pipeline_model_matches_bundle_scores_and_predictions(
    sets, forest, tmp_path
):
    as_pipeline_model(forest).save(f"{tmp_path}/model")
    test_df = sets.split("test").withColumn("country", lit("never seen"))
    actual_df = PipelineModel.load(f"{tmp_path}/model").transform(test_df)
    expected_df = forest.predict(test_df)
    for actual_col, expected_col in (
        ("win_probability", "probability"),
        ("predicted", "predicted"),
    ):
        assert column(actual_df, actual_col, "result_id") == column(
            expected_df, expected_col, "result_id"
        )


def test_reloaded_pipeline_fits_same_model(sets, forest, tmp_path):
    build_winner_pipeline(oversample=True, hyperparameters={"numTrees": 30}).save(
        f"{tmp_path}/stages"
    )
    pipeline_model = Pipeline.load(f"{tmp_path}/stages").fit(sets.split("train"))
    actual = column(
        pipeline_model.transform(sets.split("test")), "win_probability", "result_id"
    )
    expected = column(forest.score(sets.split("test")), "probability", "result_id")
    assert actual == pytest.approx(expected)
