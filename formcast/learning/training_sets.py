"""A feature table split by year, with preprocessing fitted on the training split."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formcast.features import ALL_FEATURES, select_features
from formcast.history.feature_table import training_features
from formcast.learning import imbalance
from formcast.learning.fingerprints import Fingerprint, fingerprints
from formcast.learning.imbalance import ClassSizes
from formcast.learning.matrix import TrainingMatrix
from formcast.learning.preprocessing import Preprocessing, feature_statistics
from formcast.learning.splits import (
    DEFAULT_SPLITS,
    YearSplits,
    temporal_split,
    warn_empty_split,
)
from formcast.operators.joins import in_place_joins
from formcast.sources.scratch import materialize, outside_scopes
from formcast.sources.tables import Tables


def materialize_features(
    archive: Tables, keys: Sequence[str] = ("result_id", "league_id", "race_year")
) -> DataFrame:
    """Compute and materialize the archive's feature table, including each result's ``keys``."""
    with in_place_joins(archive["race_results"].sparkSession):
        return materialize(training_features(archive, keys=keys))


class TrainingSets:
    """Shared splits and preprocessing for training and evaluating multiple models consistently.

    The table is scanned many times, so pass a materialized one. Empty splits are logged. If there
    are no training rows, preprocessing is fitted on the other splits combined. If
    ``exact_neighbours`` is false, oversampling uses approximate nearest neighbour search, whose
    cost is close to linear.
    """

    def __init__(
        self,
        table: DataFrame,
        splits: YearSplits = DEFAULT_SPLITS,
        features: Sequence[str] = ALL_FEATURES,
        exact_neighbours: bool = True,
    ):
        self.table = table
        self.splits = splits
        self.exact_neighbours = exact_neighbours
        self.rows = temporal_split(table, splits)
        feature_cols = select_features(table, features)
        stats_df = materialize(
            feature_statistics(self.rows, ["winner", *feature_cols], ["split_name"])
        )
        self.sizes = dict.fromkeys(YearSplits._fields, ClassSizes())
        for label_stats in stats_df.filter(col("feature_name") == "winner").collect():
            winner_count = int(label_stats.value_sum)
            self.sizes[label_stats.split_name] = ClassSizes(
                winner_count, label_stats.train_rows - winner_count
            )
        for split_name, class_sizes in self.sizes.items():
            if not class_sizes.rows:
                warn_empty_split(splits, split_name)
        if train_row_count := self.sizes["train"].rows:
            train_stats_df = stats_df.filter(col("split_name") == "train")
            self.preprocessing = Preprocessing.from_statistics(
                train_stats_df, feature_cols, train_row_count
            )
        else:
            self.preprocessing = Preprocessing.fit(self.rows, feature_cols)
        self._matrices: dict[bool, TrainingMatrix] = {}
        self._locks = {False: Lock(), True: Lock()}
        self._fingerprints: dict[str, Fingerprint] | None = None
        self._fingerprints_lock = Lock()

    @property
    def features(self) -> list[str]:
        """The feature names, in feature vector order."""
        return self.preprocessing.features

    @property
    def fingerprints(self) -> dict[str, Fingerprint]:
        """Fingerprints of ``train`` and ``val``, the only splits that affect a model.

        They are computed once and cached, even under concurrent access.
        """
        with self._fingerprints_lock:
            if self._fingerprints is None:
                train_val_df = self.rows.filter(
                    self.splits.holds("train") | self.splits.holds("val")
                )
                self._fingerprints = fingerprints(
                    train_val_df, self.features, "split_name"
                )
        return {
            name: self._fingerprints.get(name, Fingerprint())
            for name in ("train", "val")
        }

    def split(self, split_name: str) -> DataFrame:
        """Return the raw rows of the ``train``, ``val`` or ``test`` split."""
        return self.table.filter(self.splits.holds(split_name))

    def held_out(self) -> DataFrame:
        """Return the raw ``val`` and ``test`` rows, with their ``split_name``."""
        is_held_out_year = self.splits.holds("val") | self.splits.holds("test")
        return self.rows.filter(is_held_out_year & (col("split_name") != "train"))

    def prepared(self) -> DataFrame:
        """Return the rows of all splits with their features imputed, scaled and encoded."""
        return self.preprocessing.apply(self.rows)

    def vectors(self, split_name: str) -> DataFrame:
        """Return one split with its preprocessed values in the ``features`` array column."""
        return self.preprocessing.with_vector(self.split(split_name))

    def oversampled(self) -> DataFrame:
        """Return the training rows plus the synthetic winners that balance the classes."""
        train_df = self.vectors("train")
        class_sizes = self.sizes["train"]
        return imbalance.oversample(
            train_df, class_sizes, len(self.features), exact=self.exact_neighbours
        )

    def matrix(self, oversample: bool) -> TrainingMatrix:
        """Return the training matrix, built once per ``oversample`` value and shared by models."""
        with self._locks[oversample]:
            if oversample not in self._matrices:
                self._matrices[oversample] = self._build_matrix(oversample)
            return self._matrices[oversample]

    def _build_matrix(self, oversample: bool) -> TrainingMatrix:
        class_sizes = self.sizes["train"]
        if not oversample:
            return TrainingMatrix(
                imbalance.without_oversampling(self.vectors("train")), class_sizes
            )
        with outside_scopes():
            return TrainingMatrix(self.oversampled(), class_sizes.oversampled())
