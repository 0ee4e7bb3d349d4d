"""Gradient-boosted trees for yes-or-no labels, kept as flat node arrays.

Trees are fitted to a bounded sample with histogram splits and second-order gains (Chen and Guestrin, "XGBoost",
KDD 2016). They score a matrix inside a task, or become a column expression that needs no Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """Row ``x`` goes from a node to ``right`` if ``x[feature] > threshold``, else to ``left``. Leaves loop."""

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, prior: float, depth: int, roots: Sequence[int], nodes: Sequence[tuple]
    ) -> "Forest":
        feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
        feature, left, right = (
            column.astype(np.intp) for column in (feature, left, right)
        )
        return cls(
            prior,
            depth,
            np.array(roots, np.intp),
            feature,
            threshold,
            left,
            right,
            value,
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Walk all rows down all trees at once, a level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            above = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(above, self.right[nodes], self.left[nodes])
        return self.prior + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(features))

    def probability_column(self, features: Sequence[Column]) -> Column:
        def subtree(node: int) -> Column:
            if self.left[node] == node:
                return F.lit(float(self.value[node]))
            above = features[self.feature[node]] > float(self.threshold[node])
            return F.when(above, subtree(self.right[node])).otherwise(
                subtree(self.left[node])
            )

        leaves = F.array(F.lit(self.prior), *map(subtree, self.roots))
        return 1 / (
            1
            + F.exp(-F.aggregate(leaves, F.lit(0.0), lambda total, leaf: total + leaf))
        )


@dataclass(frozen=True)
class BoostingConfig:
    """How to fit a ``Forest``."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    ridge: float = 1.0
    min_gain: float = 0.5

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int] | None = None,
    ) -> Forest:
        """Fit to a matrix of examples. Without any, every row scores one half.

        The score never falls as a feature with direction 1 grows, and never rises with one of direction -1.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return Forest.of(prior, self.depth, [], [])
        grower = _TreeBuilder(
            self, features, np.array(directions or [0] * features.shape[1])
        )
        roots, log_odds = [], np.full(len(labels), prior)
        for _ in range(self.trees):
            predicted = _logistic(log_odds)
            moments = np.stack(
                [predicted - labels, predicted * (1 - predicted), np.ones(len(labels))]
            )
            roots.append(
                grower.grow(
                    np.arange(len(labels)), moments, self.depth, -np.inf, np.inf
                )
            )
            log_odds += Forest.of(0.0, self.depth, roots[-1:], grower.nodes).log_odds(
                features
            )
        return Forest.of(prior, self.depth, roots, grower.nodes)


class _TreeBuilder:
    """Appends trees over one binned sample to a common list of nodes."""

    def __init__(
        self, settings: BoostingConfig, features: np.ndarray, directions: np.ndarray
    ):
        self.settings = settings
        self.directions = directions
        self.edges = [
            _compute_bin_edges(column, settings.bins) for column in features.T
        ]
        self.binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )
        self.nodes: list[tuple] = []

    def grow(
        self, rows: np.ndarray, moments: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        """Add a subtree whose leaves lie between ``low`` and ``high``. ``moments``: gradient, curvature and 1."""
        own, node = moments[:, rows], len(self.nodes)
        total = own.sum(axis=1)
        weight, unsplit = self._best_leaf(total, low, high)
        self.nodes.append((0, 0.0, node, node, self.settings.learning_rate * weight))
        if depth == 0:
            return node

        columns = self.binned[rows].T
        bins = self.settings.bins
        below = np.array(
            [
                [np.bincount(column, moment, bins) for column in columns]
                for moment in own
            ]
        ).cumsum(axis=2)
        above = total[:, None, None] - below
        (left_weight, left_gain), (right_weight, right_gain) = (
            self._best_leaf(s, low, high) for s in (below, above)
        )
        allowed = np.minimum(below[2], above[2]) >= self.settings.min_leaf_rows
        allowed &= self.directions[:, None] * (right_weight - left_weight) >= 0
        gains = np.where(allowed, left_gain + right_gain - unsplit, -np.inf)
        feature, cut = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, cut] < self.settings.min_gain:
            return node

        # Deeper splits must not undo the order of the two sides, so each keeps to its side of their middle.
        middle = (left_weight[feature, cut] + right_weight[feature, cut]) / 2
        lower = (low, middle)
        upper = (middle, high)
        free = (low, high)
        left_range, right_range = {
            1: (lower, upper),
            -1: (upper, lower),
            0: (free, free),
        }[self.directions[feature]]
        goes_right = columns[feature] > cut
        left = self.grow(rows[~goes_right], moments, depth - 1, *left_range)
        right = self.grow(rows[goes_right], moments, depth - 1, *right_range)
        self.nodes[node] = (feature, self.edges[feature][cut], left, right, 0.0)
        return node

    def _best_leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best weight within the range, and twice the loss that it saves."""
        gradient = sums[0]
        curvature = sums[1] + self.settings.ridge
        weight = np.clip(-gradient / curvature, low, high)
        return weight, -weight * (2 * gradient + curvature * weight)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Fewer than ``bins`` cuts, each halfway between two values: at quantiles, and in the widest gaps."""
    distinct = np.unique(values)
    cuts = (distinct[:-1] + distinct[1:]) / 2
    if len(cuts) < bins:
        return cuts
    widest = np.argsort(np.diff(distinct), kind="stable")[-(bins // 4) :]
    quantiles = np.quantile(
        values, np.linspace(0, 1, bins - len(widest))[1:-1], method="lower"
    )
    return cuts[
        np.union1d(
            widest, np.minimum(np.searchsorted(distinct, quantiles), len(cuts) - 1)
        )
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
