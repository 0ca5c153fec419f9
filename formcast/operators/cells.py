"""Spatial partitioning into bounded-size cells, and nearest-neighbour search within cells.

Points are rows of ``id``, ``vector`` and ``cell``. A cell's name is its parent's name plus one
character. Cells are stored as DataFrames, so the index is fully distributed. Distances are squared.
In a search, ``seekers`` are the query points and ``hosts`` are the reference points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    ceil,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from formcast.operators.joins import lookup_join
from formcast.session import add_package_to_worker_path
from formcast.sources.scratch import materialize

# Maximum number of axes to split a cell on at once, so one hex digit identifies each child.
MAX_AXES = 4
# Small enough for a batch's distances to one cell to fit in the CPU cache.
_QUERY_BATCH_SIZE = 128
# Candidate pairs to buffer before computing exact distances; most slabs yield only a few.
_PAIR_BATCH_SIZE = 4096
# Queries share a slab if their counts of reachable reference points differ by less than this factor.
_SLAB_STEP = 1.5
# Well above the relative error of a dot product at any typical dimensionality.
_ROUNDING_TOLERANCE = 1e-11
_NEIGHBOUR_COLUMNS = ["id", "neighbour_id", "squared"]


def build_cells(points: DataFrame, max_cell_size: int) -> DataFrame:
    """Assign each point its final ``cell`` by splitting oversized cells on high-variance axes."""
    child_index = aggregate(
        "cuts",
        lit(0),
        lambda acc, split: 2 * acc
        + (get("vector", split["axis"]) > split["at"]).cast("int"),
    )
    is_oversized = col("crowded")
    pending_df, finished_dfs = points, []
    while True:
        cell_stats = materialize(_describe_cells(pending_df, max_cell_size))
        if cell_stats.filter(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        finished_dfs.append(
            lookup_join(pending_df, cell_stats.filter(~is_oversized), ["cell"], "semi")
        )
        pending_df = materialize(
            lookup_join(
                pending_df, cell_stats.filter(is_oversized), ["cell"], "inner"
            ).select("id", "vector", concat("cell", F.hex(child_index)).alias("cell"))
        )


def _describe_cells(points: DataFrame, max_cell_size: int) -> DataFrame:
    """Flag oversized cells (``crowded``) and choose splits (``cuts``) on high-variance axes."""
    metrics = {"low": "min", "high": "max", "mean": "mean", "variance": "variance"}
    summary = Summarizer.metrics(*metrics.values()).summary(
        array_to_vector(col("vector"))
    )
    cell_stats = (
        points.groupBy("cell")
        .agg(count("*").alias("size"), summary.alias("summary"))
        .withColumns(
            {name: vector_to_array(col("summary")[m]) for name, m in metrics.items()}
        )
    )

    def build_split(variance: Column, axis: Column) -> Column:
        low, high, mean = (get(name, axis) for name in ("low", "high", "mean"))
        # Splitting at a rounded mean can leave one side empty; splitting at the minimum cannot.
        threshold = when((low <= mean) & (mean < high), mean).otherwise(low)
        split = struct(
            variance.alias("variance"), axis.alias("axis"), threshold.alias("at")
        )
        return when(low < high, split)

    sorted_splits = sort_array(
        array_compact(transform("variance", build_split)), asc=False
    )
    top_splits = F.filter(
        "cuts", lambda split: split["variance"] >= get("cuts", 0)["variance"] / 4
    )
    num_splits = greatest(ceil(log2(4 * col("size") / max_cell_size)), lit(1))
    return cell_stats.withColumn("cuts", sorted_splits).select(
        "cell",
        ((col("size") > max_cell_size) & (col("low") != col("high"))).alias("crowded"),
        F.slice(top_splits, 1, least(num_splits, lit(MAX_AXES)).cast("int")).alias(
            "cuts"
        ),
    )


def search_cells(
    seekers: DataFrame,
    hosts: DataFrame,
    group_cols: list[str],
    k: int,
    num_partitions: int,
    distances: Accumulator | None = None,
    origin_col: str | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest reference points in its group and within its ``radius``.

    Queries with the same ``origin_col`` value should lie on one side of the reference points, so
    that only that side is scanned. This is an optimization and never changes the result.
    """
    add_package_to_worker_path(seekers.sparkSession)
    reference_keys = [f"host_{name}" for name in group_cols]
    hosts = hosts.select(
        *(col(name).alias(f"host_{name}") for name in (*group_cols, "id", "vector"))
    )
    origin_hash = (xxhash64(origin_col) if origin_col else lit(0)).alias("side")
    seekers = seekers.select(*group_cols, "id", "vector", "radius", origin_hash)
    return (
        seekers.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .cogroup(
            hosts.repartition(num_partitions, *reference_keys).groupBy(*reference_keys)
        )
        .applyInArrow(
            partial(_search_block, k, distances),
            "id bigint, neighbour_id bigint, squared double",
        )
    )


def _search_block(
    k: int, distances: Accumulator | None, seekers: pa.Table, hosts: pa.Table
) -> pa.Table:
    results = [[np.zeros(0, dtype) for dtype in (np.int64, np.int64, float)]]
    if not len(seekers) or not len(hosts):
        return pa.table(results[0], _NEIGHBOUR_COLUMNS)
    ref_ids = hosts["host_id"].to_numpy()
    ref_vectors = vectors_to_matrix(hosts, "host_vector")
    query_ids, radius, origin_hashes = (
        seekers[name].to_numpy() for name in ("id", "radius", "side")
    )
    query_vectors = vectors_to_matrix(seekers, "vector")
    prefilter = _CandidateFilter(ref_vectors, query_vectors, radius)
    for query_idx, ref_idx in _coalesce_batches(
        prefilter.candidates(origin_hashes, k + 1)
    ):
        sq_dists = sum(np.square(query_vectors[query_idx] - ref_vectors[ref_idx]).T)
        valid = np.flatnonzero(
            (sq_dists <= radius[query_idx]) & (query_ids[query_idx] != ref_ids[ref_idx])
        )
        ranked = valid[
            np.lexsort((ref_ids[ref_idx[valid]], sq_dists[valid], query_idx[valid]))
        ]
        ranked = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < k
        ]
        results.append(
            [query_ids[query_idx[ranked]], ref_ids[ref_idx[ranked]], sq_dists[ranked]]
        )
    if distances:
        distances.add(prefilter.products)
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)], _NEIGHBOUR_COLUMNS
    )


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Concatenate batches of (query, reference) indices until they reach ``_PAIR_BATCH_SIZE``."""
    buffer, num_pairs = [], 0
    for batch in batches:
        buffer.append(batch)
        num_pairs += len(batch[0])
        if num_pairs >= _PAIR_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def vectors_to_matrix(table: pa.Table, col_name: str) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector."""
    values = table[col_name].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))


class _CandidateFilter:
    """Prune reference points using matrix products, which are fast but too imprecise to break ties.

    ``products`` counts the dot products computed, each of which costs as much as one distance.
    """

    def __init__(self, hosts: np.ndarray, seekers: np.ndarray, radius: np.ndarray):
        centroid = hosts.mean(axis=0)
        self._hosts = hosts - centroid
        self._seekers = seekers - centroid
        self._host_norms = np.square(self._hosts).sum(axis=1)
        self._norms = np.square(self._seekers).sum(axis=1)
        self._margin = (
            _ROUNDING_TOLERANCE * (self._norms + self._host_norms.max())
            + np.finfo(float).tiny
        )
        self._radius = radius + self._margin
        self.products = 0

    def candidates(
        self, origin_hashes: np.ndarray, top_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, reference) index batches, sorted by query, that may rank in the ``top_n``."""
        for origin_group in _group_indices_by_value(origin_hashes):
            for query_idx, ref_idx in self._slabs(origin_group):
                self.products += len(query_idx) * len(ref_idx)
                # Omit the query's squared norm: it is constant per row, so the ranking is the same.
                approx_dists = (
                    -2 * self._seekers[query_idx] @ self._hosts[ref_idx].T
                    + self._host_norms[ref_idx]
                )
                threshold = self._radius[query_idx] - self._norms[query_idx]
                num_in_radius = np.count_nonzero(
                    approx_dists <= threshold[:, None], axis=1
                )
                if (has_excess := num_in_radius > top_n).any():
                    nth_dist = np.partition(approx_dists[has_excess], top_n - 1)[
                        :, top_n - 1
                    ]
                    threshold[has_excess] = (
                        nth_dist + self._margin[query_idx[has_excess]]
                    )
                if num_in_radius.any():
                    row_idx, col_idx = np.nonzero(approx_dists <= threshold[:, None])
                    yield query_idx[row_idx], ref_idx[col_idx]

    def _slabs(self, seekers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices with all reference points that may be within their radius.

        The distance between two points' projections onto any line is a lower bound on their true
        distance. Along the line between the query and reference centroids, most queries reach
        only the first few reference points.
        """
        query_centroid = self._seekers[seekers].mean(axis=0)
        direction = -query_centroid / (math.hypot(*query_centroid) or 1)
        projections = self._hosts @ direction
        ref_order = np.argsort(projections)
        max_projection = self._seekers[seekers] @ direction + np.sqrt(
            self._radius[seekers]
        )
        num_reachable = np.searchsorted(
            projections[ref_order], max_projection, side="right"
        )
        self.products += len(projections) + len(seekers)
        seekers = seekers[num_reachable > 0]
        num_reachable = num_reachable[num_reachable > 0]
        for bucket in _group_indices_by_value(
            np.log(num_reachable) // math.log(_SLAB_STEP)
        ):
            for start in range(0, len(bucket), _QUERY_BATCH_SIZE):
                batch = bucket[start : start + _QUERY_BATCH_SIZE]
                yield seekers[batch], ref_order[: num_reachable[batch].max()]


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value, in ascending order."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
