"""Gradient-boosted trees with logistic loss, fitted on a dense, in-memory feature matrix."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in 1-based heap order: node n has children 2n and 2n + 1."""

    base: float
    split_features: np.ndarray
    split_values: np.ndarray
    leaf_values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log odds of label 1 for each row."""
        n_leaves = self.leaf_values.shape[1]
        row_indices = np.arange(len(rows))
        margins = np.full(len(rows), self.base)
        for features, thresholds, leaf_values in zip(*self[1:]):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaf_values[nodes - n_leaves]
        return margins


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
    feature_share: float = 0.4,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting. Each tree splits on quantiles of a random feature subset."""
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    shape = (n_trees, 2**depth)
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(rows):
        return model
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    rng = np.random.default_rng(seed)
    margins = np.full(len(rows), base_margin)
    for features, thresholds, leaf_values in zip(*model[1:]):
        sampled = rng.permutation(len(bins))[: max(round(feature_share * len(bins)), 1)]
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.ones(len(rows), np.int64)
        for width in 2 ** np.arange(depth):
            best_features, best_bins = _find_best_splits(
                bins[sampled], nodes - width, width, residuals, hessians
            )
            features[width : 2 * width] = sampled[best_features]
            thresholds[width : 2 * width] = bin_edges[sampled[best_features], best_bins]
            nodes = 2 * nodes + (
                rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes]
            )
        leaves = nodes - 2**depth
        residual_sums, hessian_sums = (
            np.bincount(leaves, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaf_values[:] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaf_values[leaves]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between distinct values. The last is infinite, meaning no split."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a tree level."""
    histogram_indices = nodes * _BINS + bins

    def compute_split_sums(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, width * _BINS)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(len(bins), width, _BINS).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    gains = (
        compute_split_sums(residuals) ** 2
        / (compute_split_sums(hessians) + _L2_PENALTY)
    ).sum(0)
    return np.divmod(gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _BINS)
