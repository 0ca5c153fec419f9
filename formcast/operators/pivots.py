"""A DataFrame-backed pivot tree for finding the cells that may contain a point's neighbours.

An oversized cell selects pivots from a sample of its points, and each point is assigned to the cell
of its nearest pivot (Brin, 1995). Unlike axis-aligned boxes, these cells adapt to the data in any
number of dimensions. Two triangle-inequality bounds prune a cell: the query point is too far from
the cell's bounding ball, or from the hyperplane separating its pivot from a nearer one.

Points are rows of ``id`` and ``vector``. Distances are squared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    left,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from formcast.operators.cells import vectors_to_matrix
from formcast.operators.joins import lookup_join
from formcast.session import add_package_to_worker_path
from formcast.sources.scratch import materialize

MAX_PIVOTS = 64
SAMPLE_POINTS = 4096
POINTS_PER_TASK = 8192

_ROOT_CELL = ""
_KMEANS_ITERATIONS = 6
# Target cell size as a fraction of the limit, so that few cells need to be split again.
_FILL_FACTOR = 0.25
# Number of a query point's nearest pivots used for hyperplane pruning.
_PLANES = 3
# Well above the relative floating-point error of a squared distance.
_ROUNDING_TOLERANCE = 1e-9
_ASSIGNMENT_SCHEMA = "id long, vector array<double>, cell string, next_cell string, squared double, radius double"


@dataclass(frozen=True)
class PivotTree:
    """A pivot tree: ``levels`` holds the cells at each depth, ``placed`` the leaf assignments.

    Each assigned point has its ``cell``, the second-nearest ``next_cell``, and a search ``radius``
    guaranteed to contain enough neighbours. If there are no levels, all points are in one cell.
    """

    levels: list[DataFrame]
    placed: DataFrame
    distances: Accumulator | None

    @classmethod
    def build(
        cls,
        points: DataFrame,
        num_points: int,
        k: int,
        max_cell_size: int,
        distances: Accumulator | None,
    ) -> PivotTree:
        """Partition the points recursively until no splittable cell exceeds ``max_cell_size``."""
        add_package_to_worker_path(points.sparkSession)
        pending = points.withColumns(
            {"cell": lit(_ROOT_CELL), "size": lit(num_points).cast("long")}
        )
        if num_points <= max_cell_size:
            return cls([], pending.withColumn("radius", lit(math.inf)), distances)
        levels, leaf_assignments = [], []
        while True:
            pivots = materialize(_choose_pivots(pending, k, max_cell_size))
            num_shards = ceil(col("size") / POINTS_PER_TASK)
            inputs = (df.withColumn("shards", num_shards) for df in (pending, pivots))
            assigned = materialize(
                _cogroup_with_pivots(
                    *inputs,
                    partial(_assign_to_child_cells, distances),
                    _ASSIGNMENT_SCHEMA,
                )
            )
            cell_stats = assigned.groupBy(col("cell").alias("child")).agg(
                count("*").alias("members"), F.max("squared").alias("reach")
            )
            needs_split = col("members").between(max_cell_size + 1, col("size") - 1)
            cells = pivots.join(cell_stats, "child").withColumn("crowded", needs_split)
            levels.append(materialize(cells))
            cells_to_split = (
                levels[-1]
                .filter("crowded")
                .select("child", "members")
                .toDF("cell", "size")
            )
            if cells_to_split.isEmpty():
                return cls(
                    levels,
                    reduce(DataFrame.unionByName, leaf_assignments, assigned),
                    distances,
                )
            leaf_assignments.append(
                lookup_join(assigned, cells_to_split, ["cell"], "anti")
            )
            pending = lookup_join(
                assigned.select("id", "vector", "cell"),
                cells_to_split,
                ["cell"],
                "inner",
            )

    def cells_within_reach(self, seekers: DataFrame) -> DataFrame:
        """Pair each assigned query point's ``id`` with every leaf ``cell`` within its ``radius``.

        Its own cell and its ``next_cell`` are excluded, since the radius comes from searching them.
        """
        # Derive the root from a column: with a literal, the joins on cell would lose their join key.
        frontier = seekers.select("id", left("cell", lit(0)).alias("cell"))
        leaf_matches = []
        for cells in self.levels:
            inputs = with_shard_counts(frontier, seekers, cells)
            find_children = partial(_find_children_within_radius, self.distances)
            candidates = materialize(
                _cogroup_with_pivots(
                    *inputs, find_children, "id long, cell string, crowded boolean"
                )
            )
            leaf_matches.append(candidates.filter(~col("crowded")).drop("crowded"))
            frontier = candidates.filter("crowded").drop("crowded")
        return reduce(DataFrame.union, leaf_matches)


def with_shard_counts(
    probes: DataFrame, seekers: DataFrame, cell_contents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probing query points and the cell contents, with each cell's ``shards`` count.

    The ``home`` column holds the cell that a query point is assigned to.
    """
    shard_counts = probes.groupBy("cell").agg(
        ceil(count("*") / POINTS_PER_TASK).alias("shards")
    )
    query_details = seekers.select(
        "id", "vector", "radius", "next_cell", col("cell").alias("home")
    )
    queries = lookup_join(probes, query_details, ["id"])
    return lookup_join(queries, shard_counts, ["cell"], "inner"), lookup_join(
        cell_contents, shard_counts, ["cell"], "inner"
    )


def distribute_to_shards(
    points: DataFrame, cell_contents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each point to one ``shard`` of its cell and replicate the cell contents to all shards."""
    hashed_shard = pmod(xxhash64("id"), "shards")
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    return points.withColumn("shard", hashed_shard), cell_contents.withColumn(
        "shard", all_shards
    )


def _cogroup_with_pivots(
    points: DataFrame, pivots: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bounded shard of a cell's points, along with all the cell's pivots."""
    points, pivots = distribute_to_shards(points, pivots)
    renamed_pivots = pivots.withColumnsRenamed(
        {"cell": "parent", "shard": "copy"}
    ).drop("shards")
    cogrouped = points.groupBy("cell", "shard").cogroup(
        renamed_pivots.groupBy("parent", "copy")
    )
    return cogrouped.applyInArrow(func, schema)


def _choose_pivots(points: DataFrame, k: int, max_cell_size: int) -> DataFrame:
    """Choose a ``pivot`` for every ``child`` of each ``cell`` by running k-means on a sample.

    ``enough`` is the squared distance from the pivot to its (``k`` + 1)-th nearest sampled point.
    """

    def fit_pivots(sample: pa.Table) -> pa.Table:
        vectors = vectors_to_matrix(sample.sort_by("id"), "vector")
        cell_size = sample["size"][0]
        num_pivots = min(
            MAX_PIVOTS, math.ceil(cell_size.as_py() / (_FILL_FACTOR * max_cell_size))
        )
        pivots = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))[
            :num_pivots
        ]
        for _ in range(_KMEANS_ITERATIONS):
            labels = _squared_distances(vectors, pivots).argmin(axis=1)
            pivots = np.stack(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        knn_sq_radius = np.sort(_squared_distances(vectors, pivots), axis=0)[k:].min(
            axis=0, initial=math.inf
        )
        return pa.table(
            {
                "cell": sample["cell"][: len(pivots)],
                "size": pa.repeat(cell_size, len(pivots)),
                "child": [f"{sample['cell'][0]}/{i}" for i in range(len(pivots))],
                "pivot": list(pivots),
                "enough": knn_sq_radius,
            }
        )

    sample = points.filter(
        pmod(xxhash64("id", "cell"), "size") < max(SAMPLE_POINTS, 4 * k)
    )
    schema = "cell string, size long, child string, pivot array<double>, enough double"
    return sample.groupBy("cell").applyInArrow(fit_pivots, schema)


def _assign_to_child_cells(
    distances: Accumulator | None, points: pa.Table, pivots: pa.Table
) -> pa.Table:
    pivots = pivots.sort_by("child")
    sq_dists = _squared_distances(
        vectors_to_matrix(points, "vector"),
        vectors_to_matrix(pivots, "pivot"),
        distances,
    )
    nearest_two = np.argsort(sq_dists, axis=1, kind="stable")[:, :2]
    radius_bound = (np.sqrt(sq_dists) + np.sqrt(pivots["enough"].to_numpy())).min(
        axis=1
    )
    return pa.table(
        {
            "id": points["id"],
            "vector": points["vector"],
            "cell": pivots["child"].take(nearest_two[:, 0]),
            "next_cell": pivots["child"].take(nearest_two[:, -1]),
            "squared": sq_dists.min(axis=1),
            "radius": radius_bound**2 * (1 + _ROUNDING_TOLERANCE),
        }
    )


def _find_children_within_radius(
    distances: Accumulator | None, seekers: pa.Table, cells: pa.Table
) -> pa.Table:
    pivots = vectors_to_matrix(cells, "pivot")
    cell_sq_radius = cells["reach"].to_numpy()
    sq_dists = _squared_distances(
        vectors_to_matrix(seekers, "vector"), pivots, distances
    )
    search_radius = np.sqrt(seekers["radius"].to_numpy())[:, None]
    sq_lower_bound = sq_dists - _ROUNDING_TOLERANCE * (sq_dists + cell_sq_radius)
    is_candidate = sq_lower_bound <= np.square(np.sqrt(cell_sq_radius) + search_radius)
    pivot_dists = np.sqrt(_squared_distances(pivots, pivots))
    for near_pivot_idx in np.argsort(sq_dists, axis=1).T[:_PLANES]:
        near_pivot_sq_dist = np.take_along_axis(
            sq_dists, near_pivot_idx[:, None], axis=1
        )
        is_candidate &= (
            sq_lower_bound - near_pivot_sq_dist
            <= 2 * pivot_dists[near_pivot_idx] * search_radius
        )
    is_internal = cells["crowded"].to_numpy()
    for searched_col in ("home", "next_cell"):
        searched_idx = (
            pc.index_in(seekers[searched_col], cells["child"]).fill_null(-1).to_numpy()
        )
        is_candidate &= is_internal | (searched_idx[:, None] != np.arange(len(cells)))
    query_idx, child_idx = np.nonzero(is_candidate)
    matches = (
        cells.select(["child", "crowded"])
        .take(child_idx)
        .rename_columns(["cell", "crowded"])
    )
    return matches.add_column(0, "id", seekers["id"].take(query_idx))


def _squared_distances(
    vectors: np.ndarray, pivots: np.ndarray, distances: Accumulator | None = None
) -> np.ndarray:
    """Compute the squared distance from every vector to every pivot.

    Uses differences, since a matrix product would lose precision on relatively small distances.
    """
    if distances:
        distances.add(len(vectors) * len(pivots))
    diffs = (vectors.reshape(-1, len(pivot)) - pivot for pivot in pivots)
    return np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
