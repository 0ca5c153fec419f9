"""The training matrix and the discretization of its features into bin indices."""

from __future__ import annotations

import math
from functools import partial
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from formcast.learning.blocks import BLOCK_SCHEMA, pack, unpack
from formcast.learning.imbalance import ClassSizes
from formcast.session import add_package_to_worker_path
from formcast.sources.scratch import materialize_large_rows

# Approximate size of the sample, selected by row ID hash, used to compute quantile cut points.
BIN_SAMPLE_ROWS = 20_000

# Smaller gaps are treated as floating-point error, so no cut point is placed within them.
_MIN_GAP = 1e-9
_MAX_ROWS_PER_TASK = 4_000_000


class BinnedData(NamedTuple):
    """Binned rows packed into blocks (``stored``) and each feature's cut points (``cuts``).

    A value falls in bin *n* if it exceeds exactly *n* cut points.
    """

    stored: DataFrame
    cuts: list[np.ndarray]
    sizes: ClassSizes

    def blocks(self, rows_per_task: float, rows_per_block: int) -> RDD:
        """Return an RDD of blocks, in full task waves if each task gets ``rows_per_task`` rows."""
        num_cores = self.stored.sparkSession.sparkContext.defaultParallelism
        num_rows = self.sizes.rows
        num_tasks = min(
            math.ceil(num_rows / rows_per_task),
            num_cores * math.ceil(num_rows / num_cores / _MAX_ROWS_PER_TASK),
        )
        return self.stored.repartition(num_tasks).rdd.mapPartitions(
            partial(unpack, rows_per_block)
        )


class TrainingMatrix:
    """Reusable training data with ``is_synthetic``, ``row_id``, ``winner`` and ``features``.

    Only the binned data is materialized. Binning scans the input twice, so derive the input from
    materialized tables.
    """

    def __init__(self, rows: DataFrame, sizes: ClassSizes):
        if not sizes.rows:
            raise ValueError(
                "No model can be fitted: the training years hold no results."
            )
        self.sizes = sizes
        self.rows = rows.select("is_synthetic", "row_id", "winner", "features")
        self._binned: dict[int, BinnedData] = {}
        self._lock = Lock()

    def binned(self, max_bins: int) -> BinnedData:
        """Return the data with at most ``max_bins`` bins per feature, caching the result."""
        with self._lock:
            if max_bins not in self._binned:
                self._binned[max_bins] = self._bin(max_bins)
            return self._binned[max_bins]

    def _bin(self, max_bins: int) -> BinnedData:
        hashed_df = self.rows.withColumn("lot", xxhash64("is_synthetic", "row_id"))
        sample_df = hashed_df.filter(
            col("lot") % math.ceil(self.sizes.rows / BIN_SAMPLE_ROWS) == 0
        )
        sample = sample_df.select("features").toArrow()["features"].combine_chunks()
        values = sample.flatten().to_numpy().reshape(len(sample), -1)
        cuts = [compute_cut_points(feature, max_bins) for feature in values.T]
        add_package_to_worker_path(hashed_df.sparkSession)
        labelled_df = hashed_df.select("lot", "winner", "features")
        packed_df = labelled_df.mapInArrow(partial(pack, cuts), BLOCK_SCHEMA)
        return BinnedData(
            materialize_large_rows(packed_df, lasting=True), cuts, self.sizes
        )


def compute_cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints of adjacent values that form at most ``max_bins`` equal-frequency bins."""
    sorted_values = np.sort(values)
    cut_indices = np.flatnonzero(np.diff(sorted_values) > _MIN_GAP)
    if len(cut_indices) >= max_bins:
        quantile_positions = np.searchsorted(
            cut_indices + 1, np.arange(1, max_bins) * len(values) / max_bins
        )
        cut_indices = np.unique(
            cut_indices[quantile_positions.clip(max=len(cut_indices) - 1)]
        )
    return (sorted_values[cut_indices] + sorted_values[cut_indices + 1]) / 2
