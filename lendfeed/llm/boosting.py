"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendfeed.llm.arrays import sigmoid

NUM_BINS = 64
L2_PENALTY = 1.0
MIN_FEATURES = 8


class Forest(NamedTuple):
    """Complete trees of equal depth, one per row. Node n has children 2n + 1 (value <= threshold) and 2n + 2."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> Forest:
        """Fit the ensemble with Newton steps on the log loss. A node with no positive gain sends all samples left.

        Each tree uses a random half of the features (column subsampling), so the ensemble does not depend on the first
        few that happen to separate the training data.
        """
        edges = _bin_edges(samples)
        bins = np.column_stack(
            [
                np.searchsorted(edge, column)
                for edge, column in zip(edges, samples.T, strict=True)
            ]
        )
        splits = 2**depth - 1
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        forest = cls(
            bias,
            np.zeros((trees, splits), int),
            np.zeros((trees, splits)),
            np.zeros((trees, splits + 1)),
        )

        margins = np.full(len(samples), bias)
        rng = np.random.default_rng(0)
        for tree in range(trees):
            feature_subset = rng.permutation(samples.shape[1])[
                : max(MIN_FEATURES, samples.shape[1] // 2)
            ]
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(samples), int)
            for num_nodes in 2 ** np.arange(depth):
                subset_index, split_bin = _best_splits(
                    bins[:, feature_subset], node, num_nodes, residuals, hessians
                )
                feature = feature_subset[subset_index]
                forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    bins[np.arange(len(samples)), feature[node]] > split_bin[node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node, values, splits + 1)
                for values in (residuals, hessians)
            )
            forest.leaves[tree] = rate * residual_sums / (hessian_sums + L2_PENALTY)
            margins += forest.leaves[tree, node]
        return forest

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), int)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.bias + self.leaves[tree, node - num_splits].sum(axis=1))


def _bin_edges(samples: np.ndarray) -> np.ndarray:
    """Return each feature's upper bin edges, midway between quantiles so splits fall in the gap between classes."""
    edges = np.full((samples.shape[1], NUM_BINS), np.inf)
    if len(samples):
        quantiles = np.quantile(samples, np.linspace(0, 1, NUM_BINS), axis=0).T
        edges[:, :-1] = (quantiles[:, :-1] + quantiles[:, 1:]) / 2
    return edges


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level, as a feature index and the last bin of the left child."""
    num_features = bins.shape[1]
    flat_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        return histogram.reshape(num_nodes, num_features, NUM_BINS).cumsum(axis=2)

    def score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + L2_PENALTY)

    left_res = build_cumulative_histogram(residuals)
    left_hess = build_cumulative_histogram(hessians)
    node_res = left_res[:, :, -1:]
    node_hess = left_hess[:, :, -1:]
    gains = (
        score(left_res, left_hess)
        + score(node_res - left_res, node_hess - left_hess)
        - score(node_res, node_hess)
    )
    gains = gains.reshape(num_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), NUM_BINS - 1), NUM_BINS
    )
