"""Predefined queries over Parquet tables that span the archive and the current season.

Queries that need a model load it from ``model_dir`` if it is saved there, and train it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.features import ALL_FEATURES, PRE_RACE_FEATURES
from formcast.history.feature_table import training_features
from formcast.learning import profiles
from formcast.learning.bundle import bundle_exists, load_bundle, save_bundle
from formcast.learning.models import GRADIENT_BOOSTING, RANDOM_FOREST
from formcast.learning.splits import BENCHMARK_SPLITS
from formcast.learning.training import train
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.plans import archive_forecasts
from formcast.season.context import ROSTER_COLUMNS
from formcast.season.queries import open_season
from formcast.season.standings import with_races_left
from formcast.session import map_concurrently
from formcast.sources.scratch import scratch_path
from formcast.sources.tables import ParquetTables


def ensure_serving_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_types: Sequence[str] = (RANDOM_FOREST,),
    table: DataFrame | None = None,
) -> str:
    """Return a directory with the given models, training any missing ones on pre-race features.

    Pass the archive's feature ``table`` if it is already materialized.
    """
    output_dir = model_dir or scratch_path(spark, "models")
    missing_types = [
        name for name in model_types if not bundle_exists(spark, output_dir, name)
    ]
    if missing_types:
        if table is None:
            table = materialize_features(ParquetTables(spark, data_dir))
        training_sets = TrainingSets(table, BENCHMARK_SPLITS, PRE_RACE_FEATURES)

        def train_and_save(model_type: str) -> str:
            return save_bundle(
                train(training_sets, model_type, oversample=True), output_dir
            )

        map_concurrently(spark, train_and_save, missing_types)
    return output_dir


def backtest_championship(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the random forest's championship forecast before every race of the test years."""
    archive = ParquetTables(spark, data_dir)
    is_trained = model_dir and bundle_exists(spark, model_dir, RANDOM_FOREST)
    table = (
        None
        if is_trained
        else materialize_features(archive, archive_forecasts.REPLAY_KEYS)
    )
    bundle = load_bundle(
        spark, ensure_serving_models(spark, data_dir, model_dir, table=table)
    )
    return archive_forecasts.backtest_championship(
        bundle, archive, BENCHMARK_SPLITS.test, table=table
    )


def title_pick_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return how often the backtest predicted the champion, by number of races left."""
    return archive_forecasts.pick_accuracy(
        backtest_championship(spark, data_dir, model_dir)
    )
