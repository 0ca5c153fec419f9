"""Exact and approximate k-nearest-neighbour (k-NN) search without an all-pairs comparison.

Both searches take rows of ``id`` and ``vector`` and return ``id``, ``neighbour_rank``,
``neighbour_id`` and the true Euclidean ``distance``; ties are broken by the lower id. The optional
``distances`` accumulator counts distance computations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from formcast.operators.cells import build_cells, vectors_to_matrix, search_cells
from formcast.operators.joins import lookup_join
from formcast.operators.pivots import PivotTree, distribute_to_shards, with_shard_counts
from formcast.operators.ranking import leaderboard
from formcast.session import estimate_task_count
from formcast.sources.scratch import materialize, materialize_with_cleanup, release

CELL_POINTS = 2048
TREES = 4
LEAF_POINTS = 256

# The approximate search tracks this multiple of k neighbours, as farther ones help find nearer ones.
_LIST_FACTOR = 3
# Convergence threshold: stop once an iteration replaces at most this fraction of the k nearest.
_SETTLED_SHARE = 0.02
_ROOT = "/"
_PAIR = ["id", "neighbour_id"]


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int,
    cell_points: int = CELL_POINTS,
    distances: Accumulator | None = None,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each point, excluding the point itself.

    Points are partitioned into the cells of a ``PivotTree``. Searching each point's two nearest
    cells gives an approximate graph, whose ``k``-th neighbour sets the point's search radius. A
    second pass probes only the other cells that the triangle inequality cannot prune, and within
    each only the slab of points facing the query's own cell.
    """

    def search(indexed_df: DataFrame, num_points: int) -> DataFrame:
        tree = PivotTree.build(
            indexed_df, num_points, k, max(cell_points, k + 1), distances
        )
        assigned_df = tree.placed
        num_partitions = estimate_task_count(
            points.sparkSession, num_points, cell_points / 4
        )
        if not tree.levels:
            return search_cells(
                assigned_df, assigned_df, ["cell"], k, num_partitions, distances
            )
        nearest_cells = array_distinct(array("cell", "next_cell"))
        probes = assigned_df.withColumn("cell", explode(nearest_cells))
        initial_pairs = materialize(
            search_cells(probes, assigned_df, ["cell"], k, num_partitions, distances)
        )
        queries = materialize(_shrink_radius(assigned_df, initial_pairs, k))
        sharded_queries, sharded_refs = distribute_to_shards(
            *with_shard_counts(tree.cells_within_reach(queries), queries, assigned_df)
        )
        cross_cell_pairs = search_cells(
            sharded_queries,
            sharded_refs,
            ["cell", "shard"],
            k,
            num_partitions,
            distances,
            "home",
        )
        return initial_pairs.union(cross_cell_pairs)

    return _rank_neighbours(points, k, search)


def approximate_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int,
    trees: int = TREES,
    leaf_points: int = LEAF_POINTS,
    seed: int = 42,
    distances: Accumulator | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each point, in near-linear time.

    The graph is initialized by searching each point's leaf in several trees built on randomly
    rotated vectors (Silpa-Anan and Hartley, 2008), then refined with NN-Descent until convergence
    (Dong, Charikar and Li, 2011). Every step computes a bounded number of distances per point.
    """
    list_size = _LIST_FACTOR * k

    def search(indexed_df: DataFrame, num_points: int) -> DataFrame:
        num_partitions = estimate_task_count(
            points.sparkSession, num_points, per_task=leaf_points
        )

        def assign_leaves() -> DataFrame:
            rotated_df = materialize(
                _rotate_per_tree(indexed_df, dimensions, trees, seed)
            )
            return build_cells(rotated_df, leaf_points).select("id", "cell")

        leaves = materialize_with_cleanup(points.sparkSession, assign_leaves)
        primary_cells = leaves.filter(col("cell").startswith(f"0{_ROOT}"))

        def build_initial_graph() -> DataFrame:
            # Hash buckets provide k neighbours even for a point that is alone in all its leaves.
            bucket = pmod(xxhash64("id"), lit(max(1, num_points // (4 * k + 60)))).cast(
                "string"
            )
            assignments = leaves.union(indexed_df.select("id", bucket))
            assigned_df = indexed_df.join(assignments, "id").withColumn(
                "radius", lit(math.inf)
            )
            candidates = search_cells(
                assigned_df, assigned_df, ["cell"], list_size, num_partitions, distances
            )
            deduplicated = candidates.repartition("id").distinct()
            return _best(deduplicated.withColumn("is_new", lit(True)), list_size)

        def refine_graph(graph: DataFrame) -> DataFrame:
            candidates = _find_two_hop_neighbours(
                graph, indexed_df, primary_cells, list_size, num_partitions, distances
            )
            existing_edges = graph.select(*_PAIR, "squared", lit(False))
            return _best(
                candidates.withColumn("is_new", lit(True)).union(existing_edges),
                list_size,
            )

        graph = materialize(build_initial_graph())
        is_new_in_top_k = col("is_new") & (col("neighbour_rank") <= k)
        while graph.filter(is_new_in_top_k).count() > _SETTLED_SHARE * k * num_points:
            previous_graph, graph = graph, materialize(refine_graph(graph))
            release(previous_graph)
        return graph

    return _rank_neighbours(points, k, search)


def _rank_neighbours(
    points: DataFrame, k: int, search_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Rank the results of ``search_fn``, passing it only the k + 1 copies of a vector it can need."""
    points = points.select("id", "vector")

    def build_ranking() -> DataFrame:
        # With the hash as the leading key, the sort rarely has to compare whole vectors.
        hashed_df = points.withColumn("hash", xxhash64("vector"))
        capped_df = leaderboard(hashed_df, ["hash", "vector"], ["id"], k + 1, "copy")
        indexed_df = materialize(capped_df.drop("hash"))
        top_k_df = _best(search_fn(indexed_df.drop("copy"), indexed_df.count()), k)
        first_k_copies = indexed_df.filter(col("copy") <= k).withColumnRenamed(
            "id", "neighbour_id"
        )
        duplicate_pairs = lookup_join(
            points.join(indexed_df, "id", "left_anti"),
            first_k_copies,
            ["vector"],
            "inner",
        )
        return top_k_df.select(
            "id", "neighbour_rank", "neighbour_id", sqrt("squared").alias("distance")
        ).union(duplicate_pairs.select("id", "copy", "neighbour_id", lit(0.0)))

    return materialize_with_cleanup(points.sparkSession, build_ranking)


def _best(found: DataFrame, k: int) -> DataFrame:
    return leaderboard(found, ["id"], ["squared", "neighbour_id"], k, "neighbour_rank")


def _shrink_radius(placed: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Cap each point's radius at the squared distance to its k-th nearest neighbour so far."""
    kth_sq_dist = get(sort_array(collect_list("squared")), k - 1).alias("kth")
    return placed.join(found.groupBy("id").agg(kth_sq_dist), "id", "left").select(
        "id", "vector", "cell", "next_cell", least("kth", "radius").alias("radius")
    )


def _rotate_per_tree(
    points: DataFrame, dimensions: int, trees: int, seed: int
) -> DataFrame:
    """Replicate each point into every tree's root cell, applying that tree's random rotation."""
    bases = np.linalg.qr(
        np.random.RandomState(seed).normal(size=(trees, dimensions, dimensions))
    ).Q
    rotated_vector = transform(
        "axes",
        lambda axis: aggregate(
            zip_with(axis, "vector", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    rotations = from_json(lit(str(bases.tolist())), "array<array<array<double>>>")
    return points.select("*", posexplode(rotations).alias("tree", "axes")).select(
        "id", rotated_vector.alias("vector"), concat("tree", lit(_ROOT)).alias("cell")
    )


def _find_two_hop_neighbours(
    graph: DataFrame,
    points: DataFrame,
    primary_cells: DataFrame,
    list_size: int,
    num_partitions: int,
    distances: Accumulator | None,
) -> DataFrame:
    """Find two-hop pairs with at least one new edge that are close enough to enter the graph.

    Edges are followed in both directions, but each point keeps only its ``list_size`` nearest
    reverse edges, so hubs do not become hot keys. Points in the same primary cell share most of
    their neighbours, so each vector is shuffled only once per cell.
    """
    forward_edges = graph.select(*_PAIR, "squared", "is_new")
    reverse_edges = _best(
        forward_edges.toDF("neighbour_id", "id", "squared", "is_new"), list_size
    )
    adjacency_df = materialize(
        forward_edges.unionByName(reverse_edges.drop("neighbour_rank"))
        .groupBy("id")
        .agg(collect_set(struct("neighbour_id", "is_new")).alias("circle"))
        .join(primary_cells, "id")
        .select("cell", "circle")
    )
    radius = when(count("*") == list_size, F.max("squared")).otherwise(math.inf)
    current_neighbours = graph.groupBy("id").agg(
        collect_list("neighbour_id").alias("listed"), radius.alias("radius")
    )
    cell_point_ids = (
        adjacency_df.select("cell", explode("circle.neighbour_id"))
        .toDF("host", "id")
        .distinct()
    )
    cell_points_df = lookup_join(
        cell_point_ids, points.join(current_neighbours, "id"), ["id"], "inner"
    )
    return (
        adjacency_df.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(cell_points_df.repartition(num_partitions, "host").groupBy("host"))
        .applyInArrow(
            partial(_run_local_join, distances),
            "id bigint, neighbour_id bigint, squared double",
        )
        .distinct()
    )


def _run_local_join(
    distances: Accumulator | None, circles: pa.Table, guests: pa.Table
) -> pa.Table:
    """Run the NN-Descent local join for one cell, keeping pairs within the source point's radius.

    ``circles`` holds the cell's adjacency lists and ``guests`` holds the points they reference.
    """
    guests = guests.sort_by("id")
    ids = guests["id"].to_numpy()
    coords_by_axis = vectors_to_matrix(guests, "vector").T.copy()
    adjacency = circles["circle"].combine_chunks()
    neighbour_lists = guests["listed"].combine_chunks()
    point_idx = np.searchsorted(
        ids, adjacency.flatten().field("neighbour_id").to_numpy()
    )
    is_new = adjacency.flatten().field("is_new").to_numpy(zero_copy_only=False)

    degrees = adjacency.value_lengths().to_numpy()
    src, offset = np.nonzero(
        np.arange(degrees.max()) < degrees.repeat(degrees)[:, None]
    )
    dst = (degrees.cumsum() - degrees).repeat(degrees)[src] + offset
    is_candidate = (is_new[src] | is_new[dst]) & (point_idx[src] != point_idx[dst])
    pair_keys = np.sort((point_idx[src] * len(ids) + point_idx[dst])[is_candidate])
    existing_src = np.arange(len(ids)).repeat(
        neighbour_lists.value_lengths().to_numpy()
    )
    existing_keys = existing_src * len(ids) + np.searchsorted(
        ids, neighbour_lists.flatten().to_numpy()
    )
    existing_keys = existing_keys[np.isin(neighbour_lists.flatten().to_numpy(), ids)]
    pair_keys = np.setdiff1d(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], existing_keys, assume_unique=True
    )
    if distances:
        distances.add(len(pair_keys))

    src, dst = np.divmod(pair_keys, len(ids))
    sq_dists = sum(
        np.square(coords.take(src) - coords.take(dst)) for coords in coords_by_axis
    )
    in_radius = sq_dists <= guests["radius"].to_numpy()[src]
    ids = ids.astype(np.int64)
    return pa.table(
        [ids[src[in_radius]], ids[dst[in_radius]], sq_dists[in_radius]],
        [*_PAIR, "squared"],
    )
