"""Model bundles: a trained model plus everything needed for scoring, and their persistence.

Each save writes a new version under ``<folder>/<name>/``, containing ``model`` (MLlib format),
``trees.parquet``, ``codes`` (Parquet) and ``settings`` (JSON). Loading reads the latest complete
version, so an interrupted save leaves the previous bundle active.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formcast.evaluation.metrics import DEFAULT_THRESHOLD, apply_threshold
from formcast.learning.models import RANDOM_FOREST, load_model, with_probability
from formcast.learning.preprocessing import Preprocessing, Scale
from formcast.learning.scoring import score_in_blocks
from formcast.learning.trees import Model, Trees
from formcast.sources.folders import Version, exists, latest_version, new_version
from formcast.sources.tables import create_local_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model with its preprocessing and decision threshold, for scoring raw features.

    ``recipe`` records the training configuration and data, so that a later run can decide whether
    to reuse the model. ``trained_in_run`` is its run number in the folder's run log, if any.
    """

    model: Model
    preprocessing: Preprocessing
    model_type: str = RANDOM_FOREST
    threshold: float = DEFAULT_THRESHOLD
    importances: Mapping[str, float] = field(default_factory=dict)
    recipe: Mapping[str, object] = field(default_factory=dict)
    trees: Trees | None = None
    trained_in_run: int | None = None

    @property
    def features(self) -> list[str]:
        """The feature columns required for scoring, in the model's order."""
        return self.preprocessing.features

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the win probability to a DataFrame of raw features."""
        return self.score_vectors(self.preprocessing.with_vector(df), output_col)

    def score_vectors(
        self, vectors_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Replace the preprocessed ``features`` array with the win probability."""
        if self.trees is None:
            return with_probability(self.model, vectors_df, output_col)
        return score_in_blocks(self.trees, vectors_df, output_col)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, ``threshold``, ``predicted`` and ``outcome`` to labelled rows."""
        scored_df = self.score(df).withColumn("threshold", lit(self.threshold))
        return apply_threshold(scored_df, self.threshold)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by their share of the model's impurity decrease."""
        ranked = sorted(self.importances.items(), key=lambda item: (-item[1], item[0]))
        return create_local_table(
            spark,
            "feature_name string, importance double, importance_rank int",
            [(*item, rank) for rank, item in enumerate(ranked, start=1)],
        )


def save_bundle(
    bundle: ModelBundle | None, folder: str, name: str | None = None
) -> str:
    """Save a bundle under ``name`` (default: the model type), superseding any earlier version.

    Returns the bundle's path.
    """
    if bundle is None or bundle.model is None:
        raise ValueError("There is no trained model to save.")
    preprocessing = bundle.preprocessing
    spark = preprocessing.codes.sparkSession
    settings = {
        "model_type": bundle.model_type,
        "threshold": bundle.threshold,
        "features": bundle.features,
        "importances": dict(bundle.importances),
        "recipe": dict(bundle.recipe),
        "trained_in_run": bundle.trained_in_run,
        "scales": {
            feature: scale._asdict() for feature, scale in preprocessing.scales.items()
        },
    }
    path = f"{folder}/{name or bundle.model_type}"
    with new_version(spark, path, "bundle") as version_path:
        bundle.model.save(f"{version_path}/model")
        if bundle.trees:
            bundle.trees.save(spark, f"{version_path}/trees.parquet")
        preprocessing.codes.write.parquet(f"{version_path}/codes")
        settings_df = create_local_table(
            spark, "value string", [(json.dumps(settings),)]
        )
        settings_df.write.text(f"{version_path}/settings")
    return path


def bundle_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder contains a complete bundle with this name."""
    return latest_version(spark, f"{folder}/{name}") is not None


def load_recipe(
    spark: SparkSession, folder: str, name: str
) -> Mapping[str, object] | None:
    """Read a saved bundle's recipe without loading its model. Return None if there is no bundle."""
    version = latest_version(spark, f"{folder}/{name}")
    return _read_settings(spark, version).get("recipe", {}) if version else None


def load_bundle(
    spark: SparkSession, folder: str, name: str = RANDOM_FOREST
) -> ModelBundle | None:
    """Load a bundle using only its folder. Log a warning and return None if it is missing."""
    version = latest_version(spark, f"{folder}/{name}")
    if version is None:
        log.warning("No %s model has been saved in %s.", name, folder)
        return None
    settings = _read_settings(spark, version)
    trees_path = f"{version.path}/trees.parquet"
    model_type = settings.get("model_type", RANDOM_FOREST)
    scales = {feature: Scale(**scale) for feature, scale in settings["scales"].items()}
    categorical = [feature for feature in settings["features"] if feature not in scales]
    return ModelBundle(
        load_model(model_type, f"{version.path}/model"),
        Preprocessing(scales, categorical, spark.read.parquet(f"{version.path}/codes")),
        model_type,
        settings.get("threshold", DEFAULT_THRESHOLD),
        settings.get("importances", {}),
        settings.get("recipe", {}),
        Trees.load(spark, trees_path) if exists(spark, trees_path) else None,
        settings.get("trained_in_run"),
    )


def _read_settings(spark: SparkSession, version: Version) -> dict:
    return json.loads(
        spark.read.text(f"{version.path}/settings", wholetext=True).first().value
    )
