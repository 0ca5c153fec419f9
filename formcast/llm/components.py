"""Local (NumPy) and distributed (Spark) connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize, release


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges and return the updated ``roots``, the minimum index in each node's component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = left[disconnected]
        right = right[disconnected]
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        roots = roots.copy()
        np.minimum.at(roots, max_roots, min_roots)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, given edges to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converges in a
    logarithmic number of iterations in practice. Each step is a per-node minimum with map-side
    aggregation, followed by a join whose skewed keys Spark can split. No task has to collect all
    of a node's neighbours.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous)
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"], "inner")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("has_root").alias("has_root")
    )
    return degrees.filter((col("links") > 1) & (col("has_root") == 1)).isEmpty()
