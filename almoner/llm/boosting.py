"""Gradient-boosted decision trees for binary classification, small enough to ship to every task.

The trees are oblivious: all nodes at a level share the same split. A row's leaf index is therefore
a few comparisons read as a binary number, which numpy can vectorize across rows.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as each tree's per-level features and thresholds and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample in a matrix of shape (n_features, n_samples)."""
        scores = np.zeros(matrix.shape[1], np.float32)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_idx = np.zeros(matrix.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_idx += leaf_idx + (matrix[feature] > threshold)
            scores += leaves.take(leaf_idx)
        return scores


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.25,
    rows_per_split: int = 2500,
    l2: float = 2.0,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees to minimize logistic loss using Newton boosting. ``depth`` must be at most 8.

    Splits are chosen on rows sampled in proportion to their gradient magnitude, so later trees
    focus on the few rows that are still misclassified. Leaf values are computed from all rows.
    """
    quantiles = np.linspace(0, 1, N_BINS + 1)[1:-1]
    bin_edges = np.array(
        [np.quantile(np.unique(row), quantiles**2, method="lower") for row in matrix]
    )
    bins = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, matrix)], np.uint8
    )
    rng = np.random.default_rng(seed)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-scores))
        gradient, hessian = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            1, np.abs(gradient) * rows_per_split / np.abs(gradient).sum()
        )
        idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sample = (
            bins[:, idx],
            gradient[idx] / sample_probs[idx],
            hessian[idx] / sample_probs[idx],
        )
        leaf_idx, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            feature, split_bin = _find_best_split(
                *sample, leaf_idx[idx], 1 << level, l2
            )
            leaf_idx += leaf_idx + (bins[feature] > split_bin)
            splits.append((feature, bin_edges[feature, split_bin]))
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, stat, 1 << depth) for stat in (gradient, hessian)
        )
        leaf_values = learning_rate * grad_sum / (hess_sum + l2)
        scores += leaf_values[leaf_idx]
        trees.append((*zip(*splits), leaf_values.astype(np.float32)))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    leaf_idx: np.ndarray,
    n_leaves: int,
    l2: float,
) -> tuple[int, int]:
    """Return the (feature, bin) split with the highest total gain across all leaves."""
    shape = N_BINS, len(bins), n_leaves
    hist_idx = np.ravel_multi_index(
        (bins, np.arange(len(bins))[:, None], leaf_idx), shape
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(hist_idx, np.tile(stat, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=0)
        for stat in (gradient, hessian)
    )
    gain = cum_grad**2 / (cum_hess + l2) + (cum_grad[-1] - cum_grad) ** 2 / (
        cum_hess[-1] - cum_hess + l2
    )
    split_bin, feature = np.unravel_index(
        gain[:-1].sum(axis=2).argmax(), (N_BINS - 1, len(bins))
    )
    return int(feature), int(split_bin)
