"""Tests for exact and approximate nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from formcast.operators import neighbours
from formcast.operators.neighbours import approximate_neighbours, nearest_neighbours
from tests.support import make_df, collect_sorted_tuples

K = 5


def search(spark, vectors, method=nearest_neighbours, **options):
    points_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    return collect_sorted_tuples(method(points_df, vectors.shape[1], K, **options))


def pairwise_distances(vectors):
    distances = np.sqrt(np.square(vectors[:, None] - vectors[None, :]).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return distances


def make_edge_case_vectors():
    """Generate clusters, a lattice with ties, outliers, and one vector in a third of the rows."""
    rng = np.random.default_rng(3)
    clusters = rng.normal(size=(250, 4)) + 8 * rng.integers(0, 3, size=(250, 1))
    lattice = rng.integers(0, 3, size=(140, 4))
    outliers = [[1e6, 0, 0, 0], [-500, 3, 3, 3], [0, 0, 0, 1e-300]]
    return rng.permutation(
        np.vstack([clusters, lattice, outliers, np.full((200, 4), 0.1)])
    )


def brute_force_neighbours(vectors):
    distances = pairwise_distances(vectors)
    return [
        (point, rank, neighbour, pytest.approx(distances[point, neighbour]))
        for point in range(len(vectors))
        for rank, neighbour in enumerate(
            np.argsort(distances[point], kind="stable")[:K], start=1
        )
    ]


def test_exact_search_matches_brute_force(spark):
    vectors = make_edge_case_vectors()
    assert search(spark, vectors, cell_points=24) == brute_force_neighbours(vectors)


def test_exact_search_finds_ties_on_pruning_boundary(spark):
    # For collinear points, the projected distance equals the true distance exactly.
    steps = np.random.default_rng(7).permutation(300)[:, None]
    vectors = 1e6 + steps * np.array([3.0, 4.0, 12.0])
    assert search(spark, vectors, cell_points=16) == brute_force_neighbours(vectors)


def test_exact_search_prunes_most_pairs_in_high_dimensions(spark):
    vectors = np.random.default_rng(9).normal(size=(2000, 12)) * 0.8 ** np.arange(12)
    counter = spark.sparkContext.accumulator(0)
    assert search(
        spark, vectors, cell_points=512, distances=counter
    ) == brute_force_neighbours(vectors)
    assert counter.value < len(vectors) ** 2 / 3


@pytest.mark.parametrize(
    "vectors",
    [np.random.default_rng(5).normal(size=(1200, 17)), make_edge_case_vectors()],
)
def test_approximate_search_has_high_recall(spark, vectors):
    distances = pairwise_distances(vectors)
    exact_distances = np.sort(distances, axis=1)[:, :K]
    results = search(spark, vectors, approximate_neighbours, leaf_points=64)
    approx_distances = np.array([distance for *_, distance in results]).reshape(
        exact_distances.shape
    )
    assert (
        len({(point, neighbour) for point, _, neighbour, _ in results})
        == exact_distances.size
    )
    assert np.allclose(
        approx_distances.ravel(),
        [distances[point, neighbour] for point, _, neighbour, _ in results],
    )
    assert (approx_distances <= exact_distances[:, -1:] + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("method", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_pairs_for_fewer_than_k_points(spark, count, method):
    results = search(spark, np.arange(2.0 * count).reshape(count, 2), method)
    pairs = {(point, neighbour) for point, _, neighbour, _ in results}
    assert len(results) == len(pairs) == count * (count - 1)


def test_candidate_pairs_are_pruned_before_top_k_ranking(spark, monkeypatch):
    candidate_counts = []
    original_best = neighbours._best

    def spy_best(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_best(candidates_df, k)

    monkeypatch.setattr(neighbours, "_best", spy_best)
    vectors = np.random.default_rng(1).normal(size=(400, 17))
    search(spark, vectors, approximate_neighbours, trees=1, leaf_points=400)
    assert max(candidate_counts) <= 8 * K * len(vectors)


def test_cells_searched_for_initial_radius_are_not_revisited(spark, monkeypatch):
    revisit_counts = []
    original_within_reach = neighbours.PivotTree.cells_within_reach

    def spy_within_reach(tree, query_points_df):
        visits_df = original_within_reach(tree, query_points_df)
        searched_df = tree.placed.selectExpr(
            "id", "explode(array(cell, next_cell)) AS cell"
        )
        revisit_counts.append(visits_df.join(searched_df, ["id", "cell"]).count())
        return visits_df

    monkeypatch.setattr(neighbours.PivotTree, "cells_within_reach", spy_within_reach)
    vectors = np.random.default_rng(4).normal(size=(300, 4))
    assert search(spark, vectors, cell_points=64) == brute_force_neighbours(vectors)
    assert revisit_counts == [0]
