"""Histogram-based gradient-boosted trees for binary classification, stored as arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 2.0
    min_leaf_weight: float = 0.2
    min_gain: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array.

    Samples at node ``n`` go to child ``2n + 2`` if the split feature exceeds the threshold, and to
    ``2n + 1`` otherwise. Nodes with too little gain to split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample, vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.base + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit trees with logistic loss on labels in [0, 1]. With no samples, the model predicts 0.5."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    n_internal = 2**config.depth - 1
    model = BoostedTrees(
        base=float(np.log(prior / (1 - prior))),
        features=np.zeros((config.trees, n_internal), np.int64),
        thresholds=np.full((config.trees, n_internal), np.inf),
        leaves=np.zeros((config.trees, n_internal + 1)),
    )
    if not len(labels):
        return model
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(labels), model.base)
    sample_indices = np.arange(len(labels))
    for tree in range(config.trees):
        probs = _sigmoid(margins)
        gradients, hessians = labels - probs, probs * (1 - probs)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(config.depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, gradients, hessians, config
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, x, n_internal + 1) for x in (gradients, hessians)
        )
        model.leaves[tree] = config.learning_rate * grad_sum / (hess_sum + config.ridge)
        margins += model.leaves[tree, node]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each halfway to the next value. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    histogram_indices = binned + node * config.bins

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(idx, values, n_nodes * config.bins) for idx in histogram_indices
        ]
        left = (
            np.reshape(histograms, (-1, n_nodes, config.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return left, left[..., -1:] - left

    grad_sums = compute_split_sums(gradients)
    hess_sums = compute_split_sums(hessians)
    scores = sum(
        grad**2 / (hess + config.ridge) for grad, hess in zip(grad_sums, hess_sums)
    )
    gains = np.where(
        np.minimum(*hess_sums) >= config.min_leaf_weight, scores - scores[..., -1:], 0
    )
    gains = gains.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(
        gains.max(axis=1) > config.min_gain, split_bin, config.bins - 1
    )
