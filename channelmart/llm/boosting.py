"""Gradient-boosted trees trained on a small table and evaluated as a Spark expression.

As an expression, the model can score array elements directly. A ``pyspark.ml`` model would require
exploding them into rows and then shuffling the texts to regroup them.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.llm.columns import nested_literal
from channelmart.llm.label_model import sigmoid

_BINS = 48
_SHRINKAGE = 0.3
_L2 = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n branches to 2n + 2 above its threshold, else to 2n + 1."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        log_odds = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                feature_values = features[row_indices, np.take(tree.features, node)]
                node = 2 * node + 1 + (feature_values > np.take(tree.cuts, node))
            log_odds += np.take(tree.leaves, node - len(tree.cuts))
        return log_odds

    def margin(self, features: Column) -> Column:
        """Predict the log odds for an array column. ``features`` should be cheap to evaluate."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_right = features[tree["features"][node]] > tree["cuts"][node]
                return 2 * node + 1 + goes_right.cast("int")

            leaf = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(0), select_child
            )
            return tree["leaves"][leaf - (2**self.depth - 1)]

        trees = nested_literal(
            [asdict(tree) for tree in self.trees],
            "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>",
        )
        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> BoostedTrees:
    """Fit trees by histogram-based Newton boosting on logistic loss (Chen and Guestrin, 2016)."""
    quantiles = np.linspace(0, 1, _BINS)
    thresholds = np.array(
        [np.quantile(np.unique(c), quantiles, method="lower") for c in features.T]
    )
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
    row_indices = np.arange(len(labels))
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        probs = sigmoid(margins)
        gradient, hessian = labels - probs, probs * (1 - probs)
        node, splits = np.zeros(len(labels), int), []
        for level in range(depth):
            split_feature, split_bin = _find_best_splits(
                binned, node, 2**level, gradient, hessian
            )
            splits.append((split_feature, thresholds[split_feature, split_bin]))
            node = 2 * node + (
                binned[row_indices, split_feature[node]] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, values, 2**depth) for values in (gradient, hessian)
        )
        leaf_values = _SHRINKAGE * grad_sum / (hess_sum + _L2)
        margins += leaf_values[node]
        trees.append(
            Tree(
                *(np.concatenate(arrays).tolist() for arrays in zip(*splits)),
                leaf_values.tolist(),
            )
        )
    return BoostedTrees(trees, depth)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    num_pos = labels.sum()
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-child bin for each node in a tree level."""
    num_features = binned.shape[1]
    hist_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * _BINS + binned
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(
            hist_indices, values.repeat(num_features), num_nodes * num_features * _BINS
        )
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    left_gain = cum_grad**2 / (cum_hess + _L2)
    right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )
