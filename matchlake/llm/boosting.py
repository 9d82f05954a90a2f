"""Gradient-boosted trees with a logistic loss (Friedman, 2001) and isotonic calibration, for a small feature matrix.

MLlib provides both, but it runs several Spark jobs per tree, which is nearly all overhead on a few megabytes of data.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 128
LEARNING_RATE = 0.2
# Added to each leaf's Hessian sum, which shrinks the weights of small leaves.
L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Each level stores a split feature and threshold per node; higher values go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            node_ids = 2 * node_ids + (
                features[np.arange(len(features)), split_features[node_ids]]
                > thresholds[node_ids]
            )
        return self.leaves[node_ids]


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """``BINS`` cuts, halfway between distinct values and spread evenly over them. The last one cuts nothing off."""
    distinct = np.append(np.unique(values), np.inf)
    lower_indices = np.linspace(0, len(distinct) - 2, NUM_BINS).astype(np.int64)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    min_leaf_size: int,
) -> Tree:
    """Fit one Newton boosting tree, choosing splits level by level from histograms of the binned features."""
    (num_rows, num_features), levels = bins.shape, []
    node_ids = np.zeros(num_rows, np.int64)
    for level in range(depth):
        flat_indices = (
            (node_ids[:, None] * num_features + np.arange(num_features)) * NUM_BINS
            + bins
        ).ravel()
        histograms = [
            np.bincount(
                flat_indices,
                weights.repeat(num_features),
                2**level * num_features * NUM_BINS,
            )
            for weights in (residuals, hessians)
        ]
        left = (
            np.stack(
                [*histograms, np.bincount(flat_indices, minlength=len(histograms[0]))]
            )
            .reshape(3, -1, num_features, NUM_BINS)
            .cumsum(axis=3)
        )
        right = left[..., -1:] - left
        gains = sum(side[0] ** 2 / (side[1] + L2_PENALTY) for side in (left, right))
        is_valid_split = (np.minimum(left[2], right[2]) >= min_leaf_size) | (
            np.arange(NUM_BINS) == NUM_BINS - 1
        )
        split_features, split_bins = np.divmod(
            np.where(is_valid_split, gains, -1).reshape(2**level, -1).argmax(axis=1),
            NUM_BINS,
        )
        levels.append((split_features, thresholds[split_features, split_bins]))
        node_ids = 2 * node_ids + (
            bins[np.arange(num_rows), split_features[node_ids]] > split_bins[node_ids]
        )
    leaf_weights = np.bincount(node_ids, residuals, 2**depth) / (
        np.bincount(node_ids, hessians, 2**depth) + L2_PENALTY
    )
    return Tree(levels, LEARNING_RATE * leaf_weights)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int, least_leaf: int
) -> list[Tree]:
    """Fit trees that sum to the log-odds of label 1. Both labels must occur; ``least_leaf`` is the minimum leaf size."""
    thresholds = np.stack([_compute_bin_thresholds(column) for column in features.T])
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, features.T)
        ]
    )
    trees = [Tree([], np.log([labels.mean() / (1 - labels.mean())]))]
    margins = trees[0].predict(features)
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _fit_tree(
                bins, thresholds, labels - probs, probs * (1 - probs), depth, least_leaf
            )
        )
        margins += trees[-1].predict(features)
    return trees


def probabilities(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sigmoid(sum(tree.predict(features) for tree in trees))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing calibration curve from score to positive rate, using the pool adjacent violators algorithm.

    Returns one point per pool, at its mean score, so interpolating between the points gives a continuous curve.
    """
    group_ids = np.unique(scores, return_inverse=True)[1]
    pools = []
    for size, positives, score_sum in zip(
        np.bincount(group_ids),
        np.bincount(group_ids, labels),
        np.bincount(group_ids, scores),
    ):
        while pools and pools[-1][1] * size >= positives * pools[-1][0]:
            size, positives, score_sum = np.add(
                pools.pop(), (size, positives, score_sum)
            )
        pools.append((size, positives, score_sum))
    sizes, positives, score_sums = np.array(pools).T
    return score_sums / sizes, positives / sizes
