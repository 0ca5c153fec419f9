"""Training and evaluation of a single winner model."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formcast.evaluation.metrics import METRICS
from formcast.evaluation.reports import evaluate
from formcast.evaluation.thresholds import best_threshold
from formcast.learning.bundle import ModelBundle
from formcast.learning.imbalance import ClassWeights
from formcast.learning.models import RANDOM_FOREST, fit_trees, resolve_hyperparameters
from formcast.learning.training_sets import TrainingSets
from formcast.session import run_concurrently
from formcast.sources.scratch import materialize

MEASURES = ("threshold", "true_pos", "false_pos", *METRICS, "roc_auc")


def recipe(
    sets: TrainingSets,
    model_type: str,
    oversample: bool,
    tune: bool,
    weights: ClassWeights | None = None,
    **hyperparameters,
) -> dict[str, object]:
    """Return the config and data fingerprints that determine ``train``'s result, as a JSON dict."""
    config = {
        "features": sets.features,
        "years": sets.splits._asdict(),
        "data": sets.fingerprints,
        "oversample": oversample,
        "exact_neighbours": oversample and sets.exact_neighbours,
        "tune": tune,
        "weights": weights,
        "hyperparameters": resolve_hyperparameters(model_type, hyperparameters),
    }
    return json.loads(json.dumps(config))


def train(
    sets: TrainingSets,
    model_type: str = RANDOM_FOREST,
    oversample: bool = False,
    tune: bool = True,
    weights: ClassWeights | None = None,
    **hyperparameters,
) -> ModelBundle:
    """Fit on the training split and, if ``tune`` is set, tune the threshold on validation data.

    ``weights`` and ``hyperparameters`` such as ``numTrees`` override the model type's defaults.
    """
    bundle = fit(sets, model_type, oversample, tune, weights, **hyperparameters)
    return (
        tune_bundle_threshold(bundle, sets, bundle.score(sets.split("val")))
        if tune
        else bundle
    )


def evaluate_splits(
    bundle: ModelBundle, sets: TrainingSets, oversample: bool = False
) -> DataFrame:
    """Return counts and metrics for every non-empty split at the bundle's threshold.

    Training metrics cover the rows used for fitting, including synthetic rows with ``oversample``.
    """
    return _compute_split_metrics(_score_splits(bundle, sets, oversample), bundle)


def train_and_evaluate(
    sets: TrainingSets,
    model_type: str = RANDOM_FOREST,
    oversample: bool = False,
    tune: bool = True,
    **hyperparameters,
) -> tuple[ModelBundle, DataFrame]:
    """Return a trained bundle and per-split metrics, scoring once for tuning and evaluation."""
    bundle = fit(sets, model_type, oversample, tune, **hyperparameters)
    scored = materialize(_score_splits(bundle, sets, oversample))
    if tune:
        bundle = tune_bundle_threshold(
            bundle, sets, scored.filter(col("split_name") == "val")
        )
    return bundle, _compute_split_metrics(scored, bundle)


def held_out_predictions(bundle: ModelBundle, sets: TrainingSets) -> DataFrame:
    """Return the bundle's prediction for every validation and test result."""
    return bundle.predict(sets.held_out()).select(
        "result_id", "split_name", "winner", "probability", "threshold", "predicted"
    )


def fit(
    sets: TrainingSets,
    model_type: str,
    oversample: bool,
    tune: bool,
    weights: ClassWeights | None = None,
    **hyperparameters,
) -> ModelBundle:
    """Run the fitting step of ``train`` without tuning the threshold.

    Callers that set ``tune`` must call ``tune_bundle_threshold`` afterwards.
    """
    params = resolve_hyperparameters(model_type, hyperparameters)
    # The recipe's fingerprint scan uses the cores left idle between the short oversampling steps.
    training_recipe, matrix = run_concurrently(
        sets.table.sparkSession,
        lambda: recipe(sets, model_type, oversample, tune, weights, **params),
        lambda: sets.matrix(oversample),
    )
    trees = fit_trees(matrix, model_type, weights, **params)
    return ModelBundle(
        trees.as_model(sets.table.sparkSession),
        sets.preprocessing,
        model_type,
        importances=dict(zip(sets.features, trees.importances())),
        recipe=training_recipe,
        trees=trees,
    )


def tune_bundle_threshold(
    bundle: ModelBundle, sets: TrainingSets, scored_val_df: DataFrame
) -> ModelBundle:
    """Return the bundle with the best threshold for its scored validation rows."""
    if not sets.sizes["val"].winners:
        return bundle
    return replace(bundle, threshold=best_threshold(scored_val_df))


def _score_splits(
    bundle: ModelBundle, sets: TrainingSets, oversample: bool
) -> DataFrame:
    train_df = sets.matrix(oversample).rows.select(lit("train"), "winner", "features")
    held_out_df = sets.preprocessing.with_vector(sets.held_out())
    return bundle.score_vectors(
        held_out_df.select("split_name", "winner", "features").union(train_df)
    )


def _compute_split_metrics(scored: DataFrame, bundle: ModelBundle) -> DataFrame:
    metrics_df = evaluate(scored, ["split_name"], bundle.threshold)
    return metrics_df.select("split_name", "row_count", "winner_count", *MEASURES)
