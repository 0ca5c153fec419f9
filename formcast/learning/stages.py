"""``pyspark.ml`` stages for preprocessing, winner classification and thresholding.

The stages can be used in a ``Pipeline``, tuned with ``CrossValidator``, and saved and loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasProbabilityCol,
    HasThreshold,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from formcast.features import PRE_RACE_FEATURES
from formcast.functions.numbers import flag
from formcast.learning import imbalance
from formcast.learning.bundle import ModelBundle
from formcast.learning.imbalance import ClassSizes
from formcast.learning.matrix import TrainingMatrix
from formcast.learning.models import RANDOM_FOREST, fit_trees
from formcast.learning.preprocessing import Preprocessing


class _PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for stages that are persisted through their params."""


class _PreparerParams(HasInputCols, HasOutputCol):
    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=list(PRE_RACE_FEATURES), outputCol="features")


class FeaturePreparer(Estimator, _PreparerParams, _PersistableStage):
    """Fits imputation values, scaling factors and category encodings for ``inputCols``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        preprocessing = Preprocessing.fit(dataset, self.getInputCols())
        return self._copyValues(FeaturePreparerModel(preprocessing))


class FeaturePreparerModel(Model, _PreparerParams, _PersistableStage):
    """Adds the preprocessed feature vector as ``outputCol``. Encodings are saved as a table."""

    def __init__(self, preprocessing: Preprocessing | None = None):
        super().__init__()
        self.preprocessing = preprocessing
        if preprocessing:
            self._set(inputCols=preprocessing.features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nested_df = dataset.select(
            struct("*").alias("row"), *self.preprocessing.features
        )
        vector_col = array_to_vector(col("features")).alias(self.getOutputCol())
        return self.preprocessing.with_vector(nested_df).select("row.*", vector_col)

    def write(self) -> DefaultParamsWriter:
        return _PreparerWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PreparerReader(cls)


class _PreparerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.preprocessing.as_table().write.parquet(f"{path}/data")


class _PreparerReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePreparerModel:
        model = super().load(path)
        preprocessing_df = self.sparkSession.read.parquet(f"{path}/data")
        model.preprocessing = Preprocessing.from_table(preprocessing_df)
        return model


class WinnerClassifier(Estimator, HasFeaturesCol, HasLabelCol, _PersistableStage):
    """Fits one of the three model types and returns an MLlib classification model."""

    modelType = Param(
        Params._dummy(), "modelType", "the kind of model", TypeConverters.toString
    )
    idCol = Param(
        Params._dummy(),
        "idCol",
        "unique ids that decide draws",
        TypeConverters.toString,
    )
    oversample = Param(
        Params._dummy(), "oversample", "add winners", TypeConverters.toBoolean
    )
    hyperparameters = Param(
        Params._dummy(), "hyperparameters", "settings to replace, by name"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(modelType=RANDOM_FOREST, oversample=False, hyperparameters={})
        self._setDefault(idCol="result_id", labelCol="winner")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> Model:
        train_df = dataset.select(
            col(self.getOrDefault(self.idCol)).alias("result_id"),
            col(self.getLabelCol()).cast("int").alias("winner"),
            vector_to_array(col(self.getFeaturesCol())).alias("features"),
        )
        class_sizes = ClassSizes.of(train_df)
        if self.getOrDefault(self.oversample) and class_sizes.rows:
            oversampled_df = imbalance.oversample(
                train_df, class_sizes, len(train_df.first().features)
            )
            matrix = TrainingMatrix(oversampled_df, class_sizes.oversampled())
        else:
            matrix = TrainingMatrix(
                imbalance.without_oversampling(train_df), class_sizes
            )
        hyperparameters = self.getOrDefault(self.hyperparameters)
        trees = fit_trees(matrix, self.getOrDefault(self.modelType), **hyperparameters)
        return trees.as_model(dataset.sparkSession).setFeaturesCol(
            self.getFeaturesCol()
        )


class WinDecision(Transformer, HasProbabilityCol, HasThreshold, _PersistableStage):
    """Adds ``win_probability`` and ``predicted``, which is 1 at or above ``threshold``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        win_prob = vector_to_array(col(self.getProbabilityCol()))[1]
        output_cols = {
            "win_probability": win_prob,
            "predicted": flag(win_prob >= self.getThreshold()),
        }
        return dataset.withColumns(output_cols)


def build_winner_pipeline(
    features: Sequence[str] = PRE_RACE_FEATURES, **classifier_params
) -> Pipeline:
    """Build a pipeline from raw features to predictions, passing params to ``WinnerClassifier``."""
    preparer = FeaturePreparer(inputCols=list(features))
    return Pipeline(
        stages=[preparer, WinnerClassifier(**classifier_params), WinDecision()]
    )


def as_pipeline_model(bundle: ModelBundle) -> PipelineModel:
    """Convert a bundle to a fitted pipeline that produces the same scores and predictions."""
    decision_stage = WinDecision(threshold=bundle.threshold)
    return PipelineModel(
        [FeaturePreparerModel(bundle.preprocessing), bundle.model, decision_stage]
    )
