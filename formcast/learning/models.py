"""Hyperparameters, training and scoring for the three winner model types."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formcast.learning.ensembles import fit_boosted_trees, grow_forest
from formcast.learning.histograms import MAX_DEPTH, SplitConstraints
from formcast.learning.imbalance import (
    BOOSTING_WEIGHTS,
    EQUAL_WEIGHTS,
    SEED,
    ClassWeights,
)
from formcast.learning.matrix import TrainingMatrix
from formcast.learning.trees import Model, Trees

GRADIENT_BOOSTING = "gradient_boosting"
RANDOM_FOREST = "random_forest"
WEIGHTED_BOOSTING = "weighted_boosting"
# Listed in order of preference, which breaks ties between equal scores.
MODEL_TYPES = (GRADIENT_BOOSTING, RANDOM_FOREST, WEIGHTED_BOOSTING)

# Default hyperparameters per model type, using MLlib's names where they exist.
_TREE_DEFAULTS = {
    "seed": SEED,
    "maxBins": 32,
    "minInstancesPerNode": 1,
    "minInstancesPerSplit": 2,
}
_BOOSTING_DEFAULTS = {
    **_TREE_DEFAULTS,
    "maxIter": 150,
    "maxDepth": 4,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
}
HYPERPARAMETERS = {
    GRADIENT_BOOSTING: {
        **_BOOSTING_DEFAULTS,
        "minInstancesPerNode": 8,
        "minInstancesPerSplit": 20,
    },
    RANDOM_FOREST: {
        **_TREE_DEFAULTS,
        "numTrees": 200,
        "maxDepth": 6,
        "minInstancesPerNode": 5,
        "minInstancesPerSplit": 15,
        "featureSubsetStrategy": "sqrt",
    },
    WEIGHTED_BOOSTING: {
        **_BOOSTING_DEFAULTS,
        "minChildHessian": 10.0,
        "regLambda": 1.0,
    },
}
# Inclusive (min, max) bounds for each numeric hyperparameter.
_HYPERPARAMETER_BOUNDS = {
    "maxDepth": (1, MAX_DEPTH),
    "maxBins": (2, 1024),
    "seed": (0, math.inf),
    **dict.fromkeys(["numTrees", "maxIter", "minInstancesPerNode"], (1, math.inf)),
    **dict.fromkeys(
        ["minInstancesPerSplit", "minChildHessian", "regLambda"], (0, math.inf)
    ),
    **dict.fromkeys(["stepSize", "subsamplingRate"], (0, 1)),
}
_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": int}


def check_model_type(model_type: str) -> None:
    """Raise ``ValueError`` if the model type is not supported."""
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {MODEL_TYPES}."
        )


def resolve_hyperparameters(
    model_type: str, hyperparameters: Mapping[str, object]
) -> dict[str, object]:
    """Validate the given hyperparameters and merge them over the model type's defaults."""
    check_model_type(model_type)
    defaults = HYPERPARAMETERS[model_type]
    for name, value in hyperparameters.items():
        if name not in defaults:
            raise ValueError(
                f"{model_type} has no setting {name}; it has {', '.join(defaults)}."
            )
        if (
            name in _HYPERPARAMETER_BOUNDS
            and not _HYPERPARAMETER_BOUNDS[name][0]
            <= value
            <= _HYPERPARAMETER_BOUNDS[name][1]
        ):
            raise ValueError(
                f"{name} must lie within {_HYPERPARAMETER_BOUNDS[name]}, but is {value}."
            )
        if name == "featureSubsetStrategy" and value not in _FEATURES_PER_SPLIT:
            raise ValueError(f"{name} must be one of {', '.join(_FEATURES_PER_SPLIT)}.")
    return {**defaults, **hyperparameters}


def fit_trees(
    matrix: TrainingMatrix,
    model_type: str,
    weights: ClassWeights | None = None,
    **hyperparameters,
) -> Trees:
    """Fit a tree ensemble. ``weights`` and ``hyperparameters`` override the type's defaults."""
    params = resolve_hyperparameters(model_type, hyperparameters)
    balanced_weights = matrix.sizes.balanced_weights
    default_weights = {
        RANDOM_FOREST: balanced_weights,
        WEIGHTED_BOOSTING: BOOSTING_WEIGHTS,
    }
    weights = weights or default_weights.get(model_type, EQUAL_WEIGHTS)
    binned = matrix.binned(params["maxBins"])
    constraints = SplitConstraints(
        depth=params["maxDepth"],
        leaf_rows=params["minInstancesPerNode"],
        split_rows=params["minInstancesPerSplit"],
        child_hessian=params.get("minChildHessian", 0.0),
        l2=params.get("regLambda", 0.0),
        newton_gain=model_type != GRADIENT_BOOSTING,
    )
    if model_type == RANDOM_FOREST:
        features_per_split = _FEATURES_PER_SPLIT[params["featureSubsetStrategy"]](
            len(binned.cuts)
        )
        forest_args = (
            params["numTrees"],
            max(1, int(features_per_split)),
            params["seed"],
        )
        return grow_forest(binned, weights, constraints, *forest_args)
    boosting_args = (
        params[name] for name in ("maxIter", "stepSize", "subsamplingRate", "seed")
    )
    return fit_boosted_trees(binned, weights, constraints, *boosting_args)


def load_model(model_type: str, path: str) -> Model:
    """Load a model saved in MLlib format."""
    check_model_type(model_type)
    is_forest = model_type == RANDOM_FOREST
    return (
        RandomForestClassificationModel if is_forest else GBTClassificationModel
    ).load(path)


def with_probability(
    model: Model, features_df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Replace the ``features`` array column with the predicted win probability."""
    output_params = {
        model.probabilityCol: "_odds",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(col("features"))),
        output_params,
    )
    return scored_df.withColumn(output_col, vector_to_array(col("_odds"))[1]).drop(
        "features", "_odds"
    )
