"""Predefined training queries over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from formcast.features import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PRE_RACE_FEATURES,
)
from formcast.history.feature_table import training_features
from formcast.history.results import clean_results, label_winner, join_dimensions
from formcast.learning import imbalance, splits, training
from formcast.learning.bundle import ModelBundle, load_bundle, save_bundle
from formcast.learning.export import ModelTables
from formcast.learning.league_forests import LeagueForests
from formcast.learning.models import (
    GRADIENT_BOOSTING,
    MODEL_TYPES,
    RANDOM_FOREST,
    WEIGHTED_BOOSTING,
)
from formcast.learning.preprocessing import fit_codes, fit_scaling
from formcast.learning.profiles import feature_quantiles
from formcast.learning.search import build_param_grid, search_hyperparameters
from formcast.learning.splits import BENCHMARK_SPLITS, DEFAULT_SPLITS, YearSplits
from formcast.learning.stages import build_winner_pipeline
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.session import map_concurrently
from formcast.sources.scratch import materialize, scratch_path
from formcast.sources.tables import ParquetTables


def _labelled_results(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    results = label_winner(clean_results(tables["race_results"]))
    return join_dimensions(results, tables, ["race_year", *details])


def _numeric_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = training_features(ParquetTables(spark, data_dir), NUMERIC_FEATURES)
    return features_df.filter(BENCHMARK_SPLITS.holds("train"))


def _build_training_sets(
    spark: SparkSession,
    data_dir: str,
    years: YearSplits = DEFAULT_SPLITS,
    features: Sequence[str] = ALL_FEATURES,
) -> TrainingSets:
    return TrainingSets(
        materialize_features(ParquetTables(spark, data_dir)), years, features
    )


def _train_save_and_score(
    spark: SparkSession, data_dir: str, model_type: str, model_dir: str | None
) -> DataFrame:
    datasets = _build_training_sets(
        spark, data_dir, BENCHMARK_SPLITS, PRE_RACE_FEATURES
    )
    bundle = training.train(datasets, model_type, oversample=True)
    save_bundle(bundle, model_dir or scratch_path(spark, "models"))
    return training.held_out_predictions(bundle, datasets)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of each split under the three year-based split schemes."""
    tables = ParquetTables(spark, data_dir)
    results = label_winner(clean_results(tables["race_results"]))
    return splits.split_summary(results, tables["races"], splits.SPLIT_SCHEMES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training result with class weights that compensate for class imbalance."""
    train_df = _labelled_results(spark, data_dir).filter(
        BENCHMARK_SPLITS.holds("train")
    )
    return imbalance.with_class_weights(train_df.select("result_id", "winner"))


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value and scale of each numeric feature on the training years."""
    return fit_scaling(_numeric_training_rows(spark, data_dir), NUMERIC_FEATURES)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate cut points for 32 equal-frequency bins per numeric training feature."""
    return feature_quantiles(_numeric_training_rows(spark, data_dir))


def fit_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes of the categorical features, including categories unseen in training."""
    results = _labelled_results(spark, data_dir, "circuit_id", *CATEGORICAL_FEATURES)
    all_splits_df = results.filter(BENCHMARK_SPLITS.holds_any())
    return fit_codes(
        all_splits_df, CATEGORICAL_FEATURES, in_train=BENCHMARK_SPLITS.holds("train")
    )


def prepare_training_sets(
    spark: SparkSession, data_dir: str, years: YearSplits = DEFAULT_SPLITS
) -> DataFrame:
    """Split the feature table by year and preprocess it using training-set statistics."""
    datasets = _build_training_sets(spark, data_dir, years)
    return datasets.prepared().select(
        "result_id", "split_name", "winner", *datasets.features
    )


def fit_without_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess grid and nationality with an empty training split that predates the data."""
    years = splits.FIVE_YEAR_SPLITS._replace(train=(1900, 1949))
    features = ["grid", "nationality"]
    results = _labelled_results(spark, data_dir, "nationality").filter(
        years.holds_any()
    )
    features_df = materialize(
        results.select("result_id", "race_year", "winner", *features)
    )
    return (
        TrainingSets(features_df, years, features)
        .prepared()
        .select(
            "split_name",
            "result_id",
            col("grid").alias("grid_scaled"),
            col("nationality").cast("int").alias("nationality_code"),
        )
    )


def winner_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training winner's five nearest neighbours among winners in feature space."""
    datasets = _build_training_sets(spark, data_dir)
    return imbalance.winner_neighbours(
        datasets.vectors("train"), len(datasets.features)
    )


def winner_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each training winner in near-linear time."""
    datasets = _build_training_sets(spark, data_dir)
    train_df = datasets.vectors("train")
    return imbalance.winner_neighbours(train_df, len(datasets.features), exact=False)


def oversample_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with synthetic winners interpolated between neighbours (SMOTE)."""
    return _build_training_sets(spark, data_dir).oversampled()


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_type: str = RANDOM_FOREST,
    years: YearSplits = DEFAULT_SPLITS,
    oversample: bool = False,
    tune: bool = True,
) -> DataFrame:
    """Train on all features and evaluate each split, saving the model if ``model_dir`` is set."""
    datasets = _build_training_sets(spark, data_dir, years)
    bundle, metrics = training.train_and_evaluate(
        datasets, model_type, oversample, tune
    )
    if model_dir:
        save_bundle(bundle, model_dir)
    return metrics


def train_random_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, tune and save a random forest on pre-race features, and score the held-out years."""
    return _train_save_and_score(spark, data_dir, RANDOM_FOREST, model_dir)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, tune and save boosted trees on pre-race features, and score the held-out years."""
    return _train_save_and_score(spark, data_dir, GRADIENT_BOOSTING, model_dir)


def train_weighted_boosting(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, tune and save boosted trees with winners weighted 19x, and score held-out years."""
    return _train_save_and_score(spark, data_dir, WEIGHTED_BOOSTING, model_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pre-race features by random forest feature importance."""
    datasets = _build_training_sets(
        spark, data_dir, BENCHMARK_SPLITS, PRE_RACE_FEATURES
    )
    return training.train(datasets, oversample=True, tune=False).importance_table(spark)


def train_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate random forest for each league and score that league's test years."""
    features_df = materialize_features(ParquetTables(spark, data_dir))
    forests = LeagueForests.fit(
        features_df.filter(BENCHMARK_SPLITS.holds("train")), PRE_RACE_FEATURES
    )
    return forests.score(features_df.filter(BENCHMARK_SPLITS.holds("test")))


def ml_pipeline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a random forest ``PipelineModel``, then score the test years."""
    features_df = materialize_features(ParquetTables(spark, data_dir))
    path = scratch_path(spark, "pipeline")
    build_winner_pipeline().fit(
        features_df.filter(BENCHMARK_SPLITS.holds("train"))
    ).save(path)
    scored_df = PipelineModel.load(path).transform(
        features_df.filter(BENCHMARK_SPLITS.holds("test"))
    )
    return scored_df.select("result_id", "winner", "win_probability", "predicted")
