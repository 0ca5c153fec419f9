"""Tests for trained models: holdout performance, persistence and downstream analyses."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from formcast.features import PRE_RACE_FEATURES
from formcast.learning import training
from formcast.learning.bundle import load_bundle, save_bundle
from formcast.learning.league_forests import ForestParams, LeagueForests
from formcast.learning.models import MODEL_TYPES
from formcast.learning.splits import BENCHMARK_SPLITS
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.sources.tables import ParquetTables
from tests.support import column, data_dir, make_df, pairwise_auc, settings


def grid_baseline_auc(test_pdf):
    """Return the ROC AUC of predicting winners from grid position alone."""
    return pairwise_auc(test_pdf.winner, -test_pdf.grid.fillna(np.inf))


@pytest.fixture(scope="module")
def grid_auc(sets):
    return grid_baseline_auc(sets.split("test").toPandas())


def reference_best_threshold(pdf):
    def f1_score(threshold):
        predicted = pdf.probability >= threshold
        return (
            2
            * (predicted & (pdf.winner == 1)).sum()
            / (predicted.sum() + pdf.winner.sum())
        )

    return max((percent / 100 for percent in range(10, 91, 5)), key=f1_score)


@pytest.mark.parametrize(
    "model_type", ["random_forest", "gradient_boosting", "weighted_boosting"]
)
def test_holdout_auc_is_close_to_grid_baseline(sets, forest, grid_auc, model_type):
    is_forest = model_type == "random_forest"
    bundle = (
        forest
        if is_forest
        else training.train(sets, model_type, oversample=True, maxIter=15)
    )
    pdf = training.held_out_predictions(bundle, sets).toPandas()
    val_pdf = pdf.query("split_name == 'val'")
    test_pdf = pdf.query("split_name == 'test'")
    assert (len(val_pdf), len(test_pdf)) == (
        sets.sizes["val"].rows,
        sets.sizes["test"].rows,
    )
    assert pdf.probability.between(0, 1).all()
    assert set(pdf.threshold) == {reference_best_threshold(val_pdf)}
    assert (pdf.predicted == (pdf.probability >= pdf.threshold)).all()
    # Boosting overfits the small synthetic dataset; the next test applies the forest's tolerance.
    assert pairwise_auc(test_pdf.winner, test_pdf.probability) > grid_auc - (
        0.05 if is_forest else 0.08
    )


def test_all_models_are_close_to_grid_baseline_on_sample_data(spark):
    features_df = materialize_features(ParquetTables(spark, data_dir("sf0.01")))
    sets = TrainingSets(features_df, BENCHMARK_SPLITS, PRE_RACE_FEATURES)
    for model_type in MODEL_TYPES:
        params = {"numTrees" if model_type == "random_forest" else "maxIter": 15}
        bundle = training.train(sets, model_type, oversample=True, tune=False, **params)
        test_pdf = bundle.score(sets.split("test")).toPandas()
        assert (
            pairwise_auc(test_pdf.winner, test_pdf.probability)
            > grid_baseline_auc(test_pdf) - 0.05
        )


def test_split_metrics_are_consistent_with_scores(spark, sets):
    bundle, metrics_df = training.train_and_evaluate(sets, tune=False, numTrees=10)
    assert bundle.threshold == 0.5
    assert metrics_df.count() == 3
    for metrics in metrics_df.collect():
        pdf = bundle.score(sets.split(metrics.split_name)).toPandas()
        assert (metrics.row_count, metrics.winner_count) == (len(pdf), pdf.winner.sum())
        assert metrics.true_pos == pdf.winner[pdf.probability >= 0.5].sum()
        assert metrics.roc_auc == pytest.approx(
            pairwise_auc(pdf.winner, pdf.probability)
        )


def test_training_is_independent_of_input_partitioning(feature_table, sets, forest):
    repartitioned_sets = TrainingSets(
        feature_table.repartition(5), BENCHMARK_SPLITS, PRE_RACE_FEATURES
    )
    retrained = training.train(repartitioned_sets, oversample=True, numTrees=30)
    original_scores, retrained_scores = (
        column(bundle.score(sets.split("test")), "probability", "result_id")
        for bundle in (forest, retrained)
    )
    assert original_scores == pytest.approx(retrained_scores)


def test_training_is_independent_of_shuffle_partitions(spark):
    def train_and_score(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            features_df = materialize_features(ParquetTables(spark, data_dir("sf0.01")))
            sets = TrainingSets(features_df, BENCHMARK_SPLITS, PRE_RACE_FEATURES)
            forest = training.train(sets, numTrees=10)
            boosted = training.train(
                sets, "gradient_boosting", oversample=True, maxIter=3
            )
            matrix = sets.matrix(oversample=True)
            assert matrix.sizes.rows > 16_000
            assert matrix.rows.select(spark_partition_id()).distinct().count() > 1
            test_df = sets.split("test")
            return [
                (
                    bundle.threshold,
                    column(bundle.score(test_df), "probability", "result_id"),
                )
                for bundle in (forest, boosted)
            ]

    assert train_and_score(2) == train_and_score(8) == train_and_score(200)


def test_feature_importances_are_ranked_and_sum_to_one(spark, forest):
    ranked_pdf = forest.importance_table(spark).orderBy("importance_rank").toPandas()
    assert sorted(ranked_pdf.feature_name) == sorted(PRE_RACE_FEATURES)
    assert ranked_pdf.feature_name[0] == "grid"
    assert ranked_pdf.importance.is_monotonic_decreasing
    assert ranked_pdf.importance.sum() == pytest.approx(1)


def test_model_trained_without_winners_predicts_zero(feature_table):
    no_winner_sets = TrainingSets(
        feature_table.filter("winner = 0"), BENCHMARK_SPLITS, ["grid"]
    )
    bundle = training.train(no_winner_sets, oversample=True, numTrees=2)
    assert set(column(bundle.score(no_winner_sets.split("test")), "probability")) == {0}


def test_unknown_model_type_raises(sets):
    with pytest.raises(ValueError, match="tea_leaves"):
        training.train(sets, "tea_leaves")


def test_loaded_bundle_matches_original(spark, sets, forest, model_dir):
    restored = load_bundle(spark, model_dir)
    test_df = sets.split("test").withColumn("country", lit("never seen"))
    scored_pdf = restored.score(forest.score(test_df, "before"), "after").toPandas()
    assert (scored_pdf.before == scored_pdf.after).all()
    for attr in ("model_type", "threshold", "importances", "features"):
        assert getattr(restored, attr) == getattr(forest, attr)


def test_save_bundle_overwrites_only_on_success(spark, forest, tmp_path):
    folder = str(tmp_path)
    assert load_bundle(spark, folder) is None
    with pytest.raises(ValueError, match="no trained model"):
        save_bundle(None, folder)
    save_bundle(replace(forest, threshold=0.1), folder)
    save_bundle(replace(forest, threshold=0.2), folder)
    with pytest.raises(TypeError):
        save_bundle(replace(forest, threshold=object()), folder)
    assert load_bundle(spark, folder).threshold == 0.2


def test_missing_model_type_and_threshold_use_defaults(spark, forest, tmp_path):
    path = Path(save_bundle(replace(forest, threshold=0.9), str(tmp_path), "old"))
    (settings_file,) = path.glob("*/settings/part-*")
    saved_settings = json.loads(settings_file.read_text())
    del saved_settings["model_type"], saved_settings["threshold"]
    settings_file.write_text(json.dumps(saved_settings))
    settings_file.with_name(f".{settings_file.name}.crc").unlink()
    restored = load_bundle(spark, str(tmp_path), "old")
    assert (restored.model_type, restored.threshold) == ("random_forest", 0.5)


def test_league_forests_predict_held_out_years(sets, grid_auc):
    forests = LeagueForests.fit(sets.split("train"), PRE_RACE_FEATURES)
    scored_pdf = forests.score(sets.split("test")).toPandas()
    league_sizes = sets.split("train").toPandas().groupby("league_id").size()
    assert len(scored_pdf) == sets.sizes["test"].rows
    assert (scored_pdf.train_rows == scored_pdf.league_id.map(league_sizes)).all()
    assert scored_pdf.probability.between(0, 1).all()
    assert pairwise_auc(scored_pdf.winner, scored_pdf.probability) > grid_auc - 0.05


def test_league_forests_fit_separate_model_per_league(spark):
    winning_grid = {1: 1.0, 2: 3.0, 3: None}
    entries = [
        (league, float(grid)) for league in winning_grid for grid in (1, 2, 3, 4) * 30
    ]
    labelled_rows = [
        (n, *entry, int(entry in winning_grid.items()))
        for n, entry in enumerate(entries)
    ]
    df = make_df(
        spark, "result_id int, league_id int, grid double, winner int", labelled_rows
    )
    scored_pdf = (
        LeagueForests.fit(df, ["grid"], ForestParams(trees=3, depth=2))
        .score(df)
        .toPandas()
    )
    assert set(scored_pdf.league_id) == {1, 2}
    assert np.allclose(scored_pdf.probability, scored_pdf.winner)
