"""Gradient-boosted decision trees with monotonic constraints, for a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.learning import sigmoid

NUM_BINS = 128
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored as flat arrays, one row per tree. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over rows and trees, one level at a time."""
        tree_ids = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        nodes = np.zeros((len(features), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[tree_ids, nodes])
        return sigmoid(
            self.base
            + self.leaf_value[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 48,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees on log loss. Per-feature `constraints` are 1 for non-decreasing and -1 for non-increasing."""
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (num_trees, 2**depth - 1)
    forest = Forest(
        np.zeros(split_shape, np.int64),
        np.full(split_shape, np.inf),
        np.zeros((num_trees, 2**depth)),
        base_margin,
    )
    edges = [_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    margins = np.full(len(labels), base_margin)

    for tree in range(num_trees):
        predicted = sigmoid(margins)
        grad_stats = np.stack(
            [predicted - labels, predicted * (1 - predicted), np.ones(len(labels))]
        )
        stack = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while stack:
            node, rows, lower, upper = stack.pop()
            if node >= split_shape[1]:
                value = learning_rate * _optimal_leaf_value(
                    grad_stats[:, rows].sum(axis=1), lower, upper
                )
                forest.leaf_value[tree, node - split_shape[1]] = value
                margins[rows] += value
                continue
            right_mask = np.zeros(len(rows), bool)
            bounds = [(lower, upper), (lower, upper)]
            if split := _find_best_split(
                bins[rows], grad_stats[:, rows], constraints, lower, upper
            ):
                feature, last_left_bin, midpoint = split
                forest.feature[tree, node], forest.threshold[tree, node] = (
                    feature,
                    edges[feature][last_left_bin],
                )
                right_mask = bins[rows, feature] > last_left_bin
                if constraints[feature]:
                    # Bound both subtrees so that later splits on other features cannot violate monotonicity.
                    bounds = [(lower, midpoint), (midpoint, upper)][
                        :: constraints[feature]
                    ]
            stack += [
                (2 * node + 1, rows[~right_mask], *bounds[0]),
                (2 * node + 2, rows[right_mask], *bounds[1]),
            ]
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, limited to quantiles and the widest gaps if there are many."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, NUM_BINS // 2).astype(int)
    return midpoints[
        np.union1d(quantile_indices, np.argsort(np.diff(values))[1 - NUM_BINS // 2 :])
    ]


def _optimal_leaf_value(
    grad_stats: np.ndarray, lower: float, upper: float
) -> np.ndarray:
    return np.clip(-grad_stats[0] / (grad_stats[1] + L2_PENALTY), lower, upper)


def _gain(grad_stats: np.ndarray, value: np.ndarray) -> np.ndarray:
    return -(2 * grad_stats[0] + (grad_stats[1] + L2_PENALTY) * value) * value


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    lower: float,
    upper: float,
) -> tuple[int, int, float] | None:
    """Return the best valid split's feature, bin and midpoint of child values, or None if no split reduces the loss."""
    num_features = bins.shape[1]
    flat_bins = (bins + NUM_BINS * np.arange(num_features)).ravel()
    histograms = np.stack(
        [
            np.bincount(
                flat_bins, np.repeat(stat, num_features), num_features * NUM_BINS
            )
            for stat in grad_stats
        ]
    )
    left = histograms.reshape(3, num_features, NUM_BINS).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_value = _optimal_leaf_value(left, lower, upper)
    right_value = _optimal_leaf_value(right, lower, upper)
    gains = (
        _gain(left, left_value)
        + _gain(right, right_value)
        - _gain(parent, _optimal_leaf_value(parent, lower, upper))
    )
    is_valid = (np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS) & (
        constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(is_valid, gains, 0)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )
