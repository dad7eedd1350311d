"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Chen and Guestrin, 2016)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2_PENALTY = 1.0
_ROW_SHARE, _FEATURE_SHARE = 0.3, 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``x`` has shape ``(n_features, n_samples)``."""
        total = np.zeros(x.shape[1])
        for tree in zip(self.features, self.thresholds, self.leaves, strict=True):
            total += _predict_tree(x, *tree)
        return total


def _predict_tree(
    x: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    n = x.shape[1]
    values = x.ravel()
    sample_idx = np.arange(n)
    nodes = np.ones(n, np.int64)
    feature_offsets = features * n
    for _ in range(len(leaves).bit_length() - 1):
        nodes = 2 * nodes + (
            values[feature_offsets[nodes] + sample_idx] > thresholds[nodes]
        )
    return leaves[nodes - len(leaves)]


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature, its split bin (the last bin that goes left) and each leaf's Newton step.
    """
    n_features, n = bins.shape
    features, split_bins = np.zeros((2, 1 << depth), np.int64)
    nodes = np.zeros(n, np.int64)
    for width in (1 << level for level in range(depth)):
        cells = (
            (nodes * n_features + np.arange(n_features)[:, None]) * _N_BINS + bins
        ).ravel()
        n_cells = width * n_features * _N_BINS
        histograms = [
            np.bincount(cells, np.tile(values, n_features), n_cells)
            for values in (gradients, hessians)
        ]
        left_g, left_h = np.reshape(histograms, (2, width, n_features, _N_BINS)).cumsum(
            axis=3
        )
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        gains = left_g**2 / (left_h + _L2_PENALTY) + right_g**2 / (
            right_h + _L2_PENALTY
        )
        best_features, best_bins = np.divmod(
            gains.reshape(width, -1).argmax(axis=1), _N_BINS
        )
        features[width : 2 * width], split_bins[width : 2 * width] = (
            best_features,
            best_bins,
        )
        nodes = 2 * nodes + (
            bins[best_features[nodes], np.arange(n)] > best_bins[nodes]
        )
    leaf_g, leaf_h = (
        np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
    )
    return features, split_bins, -leaf_g / (leaf_h + _L2_PENALTY)


def fit_boosted_trees(
    x: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Fit boosted trees by minimising the logistic loss, subsampling the rows and features for each tree."""
    x, rng = np.ascontiguousarray(x), np.random.default_rng(seed)
    edges = np.quantile(
        x, np.arange(1, _N_BINS + 1) / _N_BINS, axis=1, method="lower"
    ).T
    edges[:, -1] = np.inf
    bins = np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, x, strict=True)
        ],
        np.uint8,
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        sample_idx = np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE)
        feature_idx = rng.permutation(len(x))[: int(len(x) * _FEATURE_SHARE) + 1]
        probs = 0.5 + 0.5 * np.tanh(log_odds[sample_idx] / 2)
        split_features, split_bins, leaf_values = _grow_tree(
            bins[feature_idx][:, sample_idx],
            probs - labels[sample_idx],
            probs * (1 - probs),
            depth,
        )
        trees.append(
            (
                feature_idx[split_features],
                edges[feature_idx[split_features], split_bins],
                learning_rate * leaf_values,
            )
        )
        log_odds += _predict_tree(x, *trees[-1])
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)))
