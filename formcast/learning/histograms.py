"""Level-wise decision tree growth from histograms aggregated by Spark.

Every row has a ``residual`` and a ``hessian``. One aggregation per level sums them, and counts the
rows, by node, feature and bin. Only those totals leave the executors, so their size depends on the
trees and not on the data. They are fixed-point integers, which makes the sums exact: the trees are
identical regardless of partitioning or task retries.

A node's value is ``residual / hessian``, a Newton step, and a split's gain is the increase in
``residual**2 / hessian`` (Chen and Guestrin, 2016). With a row's weight as its hessian and its
weighted label as its residual, these are the fraction of winners and the decrease in Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF = -1
MAX_DEPTH = 14

_HISTOGRAM_STATS = ("residual", "hessian", "rows")
_RESIDUAL, _HESSIAN, _ROWS = range(len(_HISTOGRAM_STATS))


@dataclass(frozen=True)
class SplitConstraints:
    """Split minimums: ``split_rows`` per parent, ``leaf_rows`` and ``child_hessian`` per child.

    Each row counts once, however often it is sampled. ``l2`` is added to every hessian total.
    Without ``newton_gain``, splits are least-squares fits of the residuals (Friedman, 2001).
    """

    depth: int
    leaf_rows: int = 1
    split_rows: int = 2
    child_hessian: float = 0.0
    l2: float = 0.0
    newton_gain: bool = True


class Level(NamedTuple):
    """The concatenated nodes at one depth of a batch of trees; node *n* has children 2n and 2n + 1.

    Rows whose ``feature`` bin is greater than ``cut`` go right. A ``LEAF`` sends all rows left.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray


# Takes the levels so far, the next level's candidate features and a mask of its requested nodes.
# Returns residual, hessian and row totals, indexed by node, candidate feature position and bin.
HistogramFn = Callable[[Sequence[Level], np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees given the number of ``bins`` per feature and the totals' fixed-point ``unit``."""

    rules: SplitConstraints
    bins: Sequence[int]
    unit: float

    def grow(
        self,
        histogram_fn: HistogramFn,
        num_trees: int = 1,
        feature_sampler: Callable[[int], np.ndarray] | None = None,
    ) -> list[Level]:
        """Grow a batch of trees and return their levels, calling ``histogram_fn`` once per depth.

        ``feature_sampler`` returns each node's candidate features for a depth. Without it, all are
        candidates, so only the smaller sibling is aggregated and the other is derived by
        subtracting it from the parent's histogram.
        """
        levels, parent_hists, totals = [], None, None
        is_open = np.ones(num_trees, bool)
        while len(levels) < self.rules.depth and is_open.any():
            all_features = np.tile(np.arange(len(self.bins)), (len(is_open), 1))
            features = feature_sampler(len(levels)) if feature_sampler else all_features
            if feature_sampler or not levels:
                parent_hists = histogram_fn(levels, features, is_open)
            else:
                parent_ids = np.flatnonzero(is_open.reshape(-1, 2).any(axis=1))
                smaller_ids = (
                    2 * parent_ids
                    + totals[:, _ROWS].reshape(-1, 2).argmin(axis=1)[parent_ids]
                )
                child_hists = histogram_fn(
                    levels, features, np.isin(np.arange(len(is_open)), smaller_ids)
                )
                child_hists[smaller_ids ^ 1] = (
                    parent_hists[parent_ids] - child_hists[smaller_ids]
                )
                parent_hists = child_hists
            level, totals = self._split(parent_hists, features, totals)
            levels.append(level)
            is_open = totals[:, _ROWS] >= max(
                self.rules.split_rows, 2 * self.rules.leaf_rows
            )
            is_open &= np.repeat(level.feature != LEAF, 2)
        zeros = np.zeros(len(totals), int)
        return [*levels, Level(zeros + LEAF, zeros, zeros, self._value(totals))]

    def _split(
        self, histograms: np.ndarray, features: np.ndarray, totals: np.ndarray | None
    ) -> tuple[Level, np.ndarray]:
        """Return each node's best split (the first in case of a tie) and its children's totals."""
        constraints = self.rules
        node_ids = np.arange(len(features))
        parent = histograms[:, :1].sum(axis=2)
        totals = parent[:, 0] if totals is None else totals
        left = histograms.cumsum(axis=2).reshape(
            len(node_ids), -1, len(_HISTOGRAM_STATS)
        )
        child_min = np.minimum(left, parent - left)
        gains = self._worth(left) + self._worth(parent - left) - self._worth(parent)
        is_valid = (
            (parent[..., _ROWS] >= constraints.split_rows)
            & (child_min[..., _ROWS] >= constraints.leaf_rows)
            & (child_min[..., _HESSIAN] * self.unit >= constraints.child_hessian)
            # Smaller gains are rounding errors, e.g. when all rows of a node are winners.
            & (gains > 1e-12 * self._worth(parent))
        )
        best = np.where(is_valid, gains, 0).argmax(axis=1)
        has_split = is_valid[node_ids, best]
        candidate_index, cut = np.divmod(best, histograms.shape[2])
        feature = np.where(has_split, features[node_ids, candidate_index], LEAF)
        left_totals = np.where(has_split[:, None], left[node_ids, best], totals)
        child_totals = np.stack([left_totals, totals - left_totals], axis=1).reshape(
            -1, len(_HISTOGRAM_STATS)
        )
        return (
            Level(feature, cut, gains[node_ids, best] * has_split, self._value(totals)),
            child_totals,
        )

    def _value(self, totals: np.ndarray) -> np.ndarray:
        hessian = totals[..., _HESSIAN] + self.rules.l2 / self.unit
        return totals[..., _RESIDUAL] * (hessian > 0) / np.maximum(hessian, 1)

    def _worth(self, totals: np.ndarray) -> np.ndarray:
        residual = totals[..., _RESIDUAL] * self.unit
        if self.rules.newton_gain:
            return residual * self._value(totals)
        return residual**2 / np.maximum(totals[..., _ROWS], 1)
