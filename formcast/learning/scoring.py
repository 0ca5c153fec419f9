"""Vectorized batch scoring for tree ensembles.

MLlib traverses every tree one row at a time. Here each split condition is evaluated once for
thousands of rows, and the result is reused by every tree that contains that split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from formcast.learning.blocks import descend, group_by_row_count, pick, runs
from formcast.learning.histograms import LEAF, Level
from formcast.learning.trees import Trees
from formcast.session import add_package_to_worker_path

_BLOCK_ROWS = 1 << 17
# Trees per batch. A row slice's sums stay in the CPU cache while the batch's votes are added.
_TREES_AT_ONCE = 32

# A tree's levels, with split values as cuts, and the leaf value of each node below the last level.
_DenseTree = tuple[list[Level], np.ndarray]


def score_in_blocks(
    trees: Trees, vectors_df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Replace the ``features`` array column with the predicted win probability.

    Only the features leave the JVM, so Spark can still prune and filter the other columns.
    """
    add_package_to_worker_path(vectors_df.sparkSession)

    @arrow_udf("double")
    def win_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predict_probabilities(trees, batches)

    return vectors_df.withColumn(output_col, win_probability("features")).drop(
        "features"
    )


def loss_by_round(trees: Trees, vectors_df: DataFrame) -> list[float]:
    """Return the mean log loss after each boosting round, given ``winner`` and ``features``."""
    add_package_to_worker_path(vectors_df.sparkSession)
    schema = "number long, loss double, row_count long"
    loss_sums_df = vectors_df.select("winner", "features").mapInArrow(
        partial(_compute_losses, trees), schema
    )
    mean_loss_df = loss_sums_df.groupBy("number").agg(
        F.sum("loss") / F.sum("row_count")
    )
    return [loss for _, loss in sorted(mean_loss_df.collect())]


def _compute_losses(
    trees: Trees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spread = list(_to_dense_trees(trees))
    losses = np.zeros(len(spread))
    counts = np.zeros(len(spread), np.int64)
    for rows in map(pa.concat_batches, group_by_row_count(batches, _BLOCK_ROWS)):
        margins = np.full(len(rows), trees.base_score)
        signs = 1.0 - 2 * rows["winner"].to_numpy()
        for round_idx, leaf_values in enumerate(
            _predict_leaf_values(spread, rows["features"])
        ):
            margins += leaf_values
            loss_if_correct = np.log1p(np.exp(-np.abs(margins)))
            losses[round_idx] += (
                loss_if_correct.sum() + np.maximum(signs * margins, 0).sum()
            )
        counts += len(rows)
    if counts.any():
        round_indices = np.arange(len(spread))
        yield pa.record_batch(
            {"number": round_indices, "loss": losses, "row_count": counts}
        )


def _predict_probabilities(
    trees: Trees, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    spread = list(_to_dense_trees(trees))
    for rows in map(pa.concat_arrays, group_by_row_count(batches, _BLOCK_ROWS)):
        if trees.base_score is None:
            pos_votes, neg_votes = _sum_votes(spread, rows)
            probs = pos_votes / (neg_votes + pos_votes)
        else:
            with np.errstate(over="ignore"):
                probs = 1 - 1 / (
                    1
                    + np.exp(sum(_predict_leaf_values(spread, rows), trees.base_score))
                )
        yield pa.array(probs)


def _sum_votes(spread: Sequence[_DenseTree], rows: pa.Array) -> np.ndarray:
    """Return each row's positive and negative votes, summed separately to match MLlib rounding."""
    votes = np.zeros((2, len(rows)))
    trees_with_leaves = zip(spread, _find_leaves(spread, rows))
    while tree_batch := list(islice(trees_with_leaves, _TREES_AT_ONCE)):
        for row_slice in runs(len(rows)):
            pos_votes, neg_votes = votes[:, row_slice]
            for (_, leaf_probs), leaf_idx in tree_batch:
                probs = pick(leaf_probs, leaf_idx[row_slice])
                pos_votes += probs
                neg_votes += np.subtract(1, probs, out=probs)
    return votes


def _predict_leaf_values(
    spread: Sequence[_DenseTree], rows: pa.Array
) -> Iterator[np.ndarray]:
    return (
        pick(values, leaf_idx)
        for (_, values), leaf_idx in zip(spread, _find_leaves(spread, rows))
    )


def _find_leaves(spread: Sequence[_DenseTree], rows: pa.Array) -> Iterator[np.ndarray]:
    values = rows.flatten().to_numpy().reshape(len(rows), -1).T.copy()
    split_cache = {}
    # MLlib routes NaN to the right child.
    values[np.isnan(values)] = np.inf
    return (descend(values, levels, split_cache) for levels, _ in spread)


def _to_dense_trees(trees: Trees) -> Iterator[_DenseTree]:
    col_names = ("tree_number", "node_id", "feature", "split_value", "leaf_value")
    tree_number, *fields = (
        trees.nodes[name].fill_null(LEAF).to_numpy() for name in col_names
    )
    tree_offsets = np.flatnonzero(np.diff(tree_number)) + 1
    for node_id, feature, split_value, leaf_value in zip(
        *(np.split(x, tree_offsets) for x in fields)
    ):
        node_idx, levels = np.zeros(1, int), []
        while (is_split := feature[node_idx] != LEAF).any():
            levels.append(Level(feature[node_idx], split_value[node_idx], 0, 0))
            child_idx = np.searchsorted(node_id, 2 * node_id[node_idx, None] + [0, 1])
            node_idx = np.where(is_split[:, None], child_idx, node_idx[:, None]).ravel()
        yield levels, leaf_value[node_idx]
