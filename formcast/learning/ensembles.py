"""Histogram-based random forests and gradient-boosted trees for the winner label.

Rows are sampled by hashing their ids, so a retried task produces the same sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from formcast.learning.bootstrap import MAX_SAMPLE_COUNT, Bootstrap
from formcast.learning.gradients import BoostingRound, Tree, after_trees, at_base_score
from formcast.learning.histograms import TreeGrower, SplitConstraints
from formcast.learning.imbalance import ClassWeights
from formcast.learning.matrix import BinnedData
from formcast.learning.trees import Trees

# Trees are grown in batches whose deepest histograms have at most this many cells in total.
MAX_CELLS = 1 << 20
# Margins are re-cached after this many rounds. In between, tasks apply pending trees on the fly.
ROUNDS_PER_CACHE = 6
# After this many caches, margins are recomputed from the stored rows to keep the lineage short.
CACHES_PER_LINEAGE = 9

_DRAWS_PER_TASK = 1 << 21
_BOOSTED_ROWS_PER_TASK = 1 << 16
_FOREST_BLOCK_ROWS = 1 << 17
# Cached blocks are sent to a worker for every level, which is far slower for megabyte-sized blocks.
_BOOSTED_BLOCK_ROWS = 1 << 14


def grow_forest(
    binned: BinnedData,
    weights: ClassWeights,
    constraints: SplitConstraints,
    trees: int,
    max_features: int,
    seed: int,
) -> Trees:
    """Grow each tree on a bootstrap sample, trying ``max_features`` random features per node."""
    grower = _create_grower(binned, weights, constraints)
    cells_per_tree = 2 ** (constraints.depth - 1) * max_features * max(grower.bins)
    batch_size = min(trees, max(1, MAX_CELLS // cells_per_tree))
    # Each row is aggregated for many trees, so even a few rows keep all cores busy.
    blocks = binned.blocks(_DRAWS_PER_TASK / batch_size, _FOREST_BLOCK_ROWS)
    tree_batches = []
    for start in range(0, trees, batch_size):
        tree_ids = range(start, min(start + batch_size, trees))
        bootstrap = Bootstrap(
            tree_ids, seed, max(grower.bins), tuple(_quantize_weights(weights, grower))
        )
        sampler = partial(_sample_features, grower.bins, max_features, seed, tree_ids)
        tree_batches.append(
            grower.grow(partial(bootstrap.count, blocks), len(tree_ids), sampler)
        )
    return Trees.of(tree_batches, binned.cuts)


def fit_boosted_trees(
    binned: BinnedData,
    weights: ClassWeights,
    constraints: SplitConstraints,
    num_rounds: int,
    learning_rate: float,
    subsample: float,
    seed: int,
) -> Trees:
    """Minimize weighted log loss with one Newton step per round, starting at the prior log odds."""
    grower = _create_grower(binned, weights, constraints)
    winner_total, loser_total = (
        weight * max(n, 0.5) for weight, n in zip(weights, binned.sizes)
    )
    base_score = math.log(winner_total / loser_total)
    blocks = binned.blocks(_BOOSTED_ROWS_PER_TASK, _BOOSTED_BLOCK_ROWS)

    def init_margins(round_numbers: range) -> RDD:
        round_names = [f"{seed:d} {number}" for number in round_numbers]
        return blocks.map(partial(at_base_score, base_score, subsample, round_names))

    def grow_tree(scored: RDD, pending: Sequence[Tree]) -> Tree:
        boosting_round = BoostingRound(
            pending, max(grower.bins), *_quantize_weights(weights, grower)
        )
        levels = grower.grow(partial(boosting_round.count, scored))
        return [level._replace(value=learning_rate * level.value) for level in levels]

    return Trees.of(
        _run_boosting_rounds(init_margins, num_rounds, grow_tree),
        binned.cuts,
        base_score,
    )


def _run_boosting_rounds(
    init_margins: Callable[[range], RDD],
    num_rounds: int,
    grow_tree: Callable[[RDD, Sequence[Tree]], Tree],
) -> list[Tree]:
    """Call ``grow_tree`` each round with the cached margins and the trees not yet applied to them.

    ``init_margins`` returns the rows at the base score, with sample masks for the given rounds.
    """
    trees, pending, cached = [], [], []
    rounds_per_lineage = ROUNDS_PER_CACHE * CACHES_PER_LINEAGE
    try:
        while len(trees) < num_rounds:
            if len(trees) % ROUNDS_PER_CACHE == 0:
                if len(trees) % rounds_per_lineage:
                    scored = cached[-1].map(
                        partial(after_trees, tuple(pending), len(pending))
                    )
                else:
                    next_rounds = range(len(trees) + 1, num_rounds + 1)[
                        :rounds_per_lineage
                    ]
                    scored = init_margins(next_rounds).map(
                        partial(after_trees, tuple(trees), 0)
                    )
                # The blocks are already pickled; serializing them again would copy them per read.
                cached.append(scored.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                pending = []
            trees.append(grow_tree(cached[-1], tuple(pending)))
            pending.append(trees[-1])
            while len(cached) > 1:
                cached.pop(0).unpersist()
        return trees
    finally:
        for scored in cached:
            scored.unpersist()


def _create_grower(
    binned: BinnedData, weights: ClassWeights, constraints: SplitConstraints
) -> TreeGrower:
    """Create a grower with the finest fixed-point unit at which totals cannot overflow."""
    max_total = max(weights) * binned.sizes.rows * MAX_SAMPLE_COUNT
    unit = 2.0 ** max(-36, math.ceil(math.log2(max_total)) - 62)
    return TreeGrower(constraints, [len(cuts) + 1 for cuts in binned.cuts], unit)


def _quantize_weights(weights: ClassWeights, grower: TreeGrower) -> ClassWeights:
    return ClassWeights(*(round(weight / grower.unit) for weight in weights))


def _sample_features(
    bins: Sequence[int], count: int, seed: int, trees: range, depth: int
) -> np.ndarray:
    """Sample ``count`` distinct features per node at ``depth``, choosing constant features last."""
    shape = (2**depth, len(bins))
    draws = [
        np.random.default_rng([seed, tree_id, depth]).random(shape) for tree_id in trees
    ]
    return np.argsort(np.vstack(draws) + np.equal(bins, 1), axis=1)[:, :count]
