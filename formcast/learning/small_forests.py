"""Random forest training for leagues that fit in a single task, with no further shuffles.

Sampling, splits and tie-breaking match ``league_forests``, so a league gets the same model
whichever implementation its size selects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from formcast.functions.hashes import INITIAL_HASH, extend_hash, uniform
from formcast.learning.imbalance import SEED

# Nodes use binary heap numbering: the root is 1, and node n has children 2n and 2n + 1.
ROOT = 1
# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))
TREE_SCHEMA = (
    "league_id bigint, winners bigint, losers bigint, tree int, "
    "splits map<int, struct<feature: int, bin: int>>, chances map<int, double>"
)

_SPLITS_TYPE = pa.map_(
    pa.int32(), pa.struct({"feature": pa.int32(), "bin": pa.int32()})
)


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for each league's forest. ``leaf_rows`` is the minimum row count per leaf."""

    trees: int = 20
    depth: int = 6
    leaf_rows: int = 5
    seed: int = SEED


def grow_league_forest(params: ForestParams, table: pa.Table) -> pa.Table:
    """Fit a forest on all of a league's ``result_id``, ``winner`` and ``bins`` values.

    Returns one row per tree, matching ``TREE_SCHEMA``.
    """
    splits = [[] for _ in range(params.trees)]
    node_probs = [[(ROOT, 0.5)] for _ in range(params.trees)]
    for tree, node, feature, split_bin, left_prob, right_prob in _generate_splits(
        params, table
    ):
        splits[tree].append((node, {"feature": feature, "bin": split_bin}))
        node_probs[tree] += [(2 * node, left_prob), (2 * node + 1, right_prob)]
    league_cols = {
        x: [table[x][0].as_py()] * params.trees
        for x in ("league_id", "winners", "losers")
    }
    return pa.table(
        {
            **league_cols,
            "tree": pa.array(range(1, params.trees + 1), pa.int32()),
            "splits": pa.array(splits, _SPLITS_TYPE),
            "chances": pa.array(node_probs, pa.map_(pa.int32(), pa.float64())),
        }
    )


def _generate_splits(params: ForestParams, table: pa.Table) -> Iterator[tuple]:
    """Yield (zero-based tree, node, feature, bin, left and right probability) level by level."""
    bins = table["bins"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    min_bins = bins.min(axis=0)
    is_winner = table["winner"].to_numpy() == 1
    bins = bins - min_bins
    num_bins = int(bins.max()) + 1
    tree_numbers = np.arange(1, params.trees + 1, dtype=np.int32)
    league_id = table["league_id"][:1].to_numpy()
    tree_hashes = extend_hash(
        INITIAL_HASH, f"feature:{params.seed}", league_id, tree_numbers
    )

    counts = _bootstrap_counts(params.seed, tree_numbers, table["result_id"])
    # ``node_idx`` maps each sampled ``row`` to an active node, as listed in ``trees``/``nodes``.
    node_idx, row = np.nonzero(counts)
    counts = counts[node_idx, row]
    trees = tree_numbers - 1
    nodes = np.full(params.trees, ROOT, np.int32)
    for _ in range(params.depth):
        if not len(nodes):
            return
        candidates = _sample_candidate_features(
            extend_hash(tree_hashes[trees], nodes), bins.shape[1]
        )
        offsets = np.arange(candidates.size).reshape(candidates.shape) * num_bins
        hist_idx = (
            offsets[node_idx] + bins[row[:, None], candidates[node_idx]]
        ).ravel()
        weights = np.ones(len(row)), counts * is_winner[row], counts * ~is_winner[row]
        sums = [
            np.bincount(
                hist_idx, x.repeat(candidates.shape[1]), candidates.size * num_bins
            )
            for x in weights
        ]
        hist = np.stack(sums) / [
            [1],
            [table["winners"][0].as_py()],
            [table["losers"][0].as_py()],
        ]
        is_split, candidate_idx, split_bin, probs = _best(
            hist.reshape(3, *candidates.shape, -1), params.leaf_rows
        )
        feature = candidates[np.arange(len(nodes)), candidate_idx]
        split_cols = (trees, nodes, feature, split_bin + min_bins[feature], *probs.T)
        yield from zip(*(column[is_split].tolist() for column in split_cols))

        is_active = (is_split[:, None] & (probs > 0) & (probs < 1)).ravel()
        child_idx = 2 * node_idx + (bins[row, feature[node_idx]] > split_bin[node_idx])
        row_mask = is_active[child_idx]
        node_idx = (is_active.cumsum() - 1)[child_idx[row_mask]]
        row = row[row_mask]
        counts = counts[row_mask]
        children = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
        trees = trees.repeat(2)[is_active]
        nodes = children[is_active]


def _bootstrap_counts(
    seed: int, tree_numbers: np.ndarray, ids: pa.ChunkedArray
) -> np.ndarray:
    """Return each row's count in each tree's bootstrap sample. Null IDs are skipped in the hash."""
    hashes = extend_hash(INITIAL_HASH, f"bootstrap:{seed}", tree_numbers)[:, None]
    hashes = np.where(
        ids.is_valid().to_numpy(),
        extend_hash(hashes, ids.fill_null(0).to_numpy()),
        hashes,
    )
    return np.searchsorted(POISSON_CDF, uniform(hashes), side="right")


def _sample_candidate_features(
    node_hashes: np.ndarray, num_features: int
) -> np.ndarray:
    draws = uniform(
        extend_hash(node_hashes[:, None], np.arange(num_features, dtype=np.int32))
    )
    return np.sort(
        np.argsort(draws, kind="stable")[:, : math.ceil(math.sqrt(num_features))]
    )


def _best(hist: np.ndarray, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Return whether each node splits, its best candidate and bin, and the child probabilities.

    ``hist`` holds row counts, wins and losses by node, candidate feature and bin. Ties go to the
    last split.
    """
    left = hist.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    with np.errstate(invalid="ignore"):
        parent_prob, *child_probs = (
            stats[1] / (stats[1] + stats[2]) for stats in (total, left, right)
        )
    gains = np.rint(
        1e12
        * (
            parent_prob * total[2]
            - child_probs[0] * left[2]
            - child_probs[1] * right[2]
        )
    )
    is_valid = (
        (hist[0] > 0) & (np.minimum(left[0], right[0]) >= min_leaf_rows) & (gains > 0)
    )
    gains = np.where(is_valid, gains, 0).reshape(len(gains), -1)
    candidate_idx, split_bin = np.divmod(
        gains.shape[1] - 1 - gains[:, ::-1].argmax(axis=1), hist.shape[-1]
    )
    best_idx = np.arange(len(gains)), candidate_idx, split_bin
    return (
        is_valid[best_idx],
        candidate_idx,
        split_bin,
        np.column_stack([probs[best_idx] for probs in child_probs]),
    )
