"""Gradient-boosted trees over binary features, trained on aggregated counts and scored by built-in Spark functions."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal

_LEARNING_RATE = 0.3
_L2_REGULARISATION = 1.0
_CALIBRATION_STEPS = 25


class AggregatedExamples(NamedTuple):
    """Distinct feature vectors encoded as integer bitmasks, with total and positive row counts for each."""

    features: np.ndarray
    rows: np.ndarray
    positives: np.ndarray


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees. Node n branches to 2n + 2 if bit `splits[n]` is set, otherwise to 2n + 1."""

    splits: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.splits.shape[1].bit_length()

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds for a local array of feature vectors."""
        tree = np.arange(len(self.splits))[:, None]
        node = np.zeros((len(self.splits), len(features)), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (features >> self.splits[tree, node] & 1)
        return self.leaves[tree, node - self.splits.shape[1]].sum(axis=0)

    def probability(self, features: Column) -> Column:
        """Return a Spark expression for the predicted probability, the logistic function of `margins`."""
        trees = [
            {"splits": splits.tolist(), "leaves": leaves.tolist()}
            for splits, leaves in zip(*self)
        ]

        def add_tree_score(margin: Column, tree: Column) -> Column:
            levels = F.lit(list(range(self.depth)))
            leaf = F.aggregate(
                levels,
                F.lit(0),
                lambda node, _: 2 * node + 1 + F.getbit(features, tree.splits[node]),
            )
            return margin + tree.leaves[leaf - self.splits.shape[1]]

        ensemble = collection_literal(
            trees, "array<struct<splits: array<int>, leaves: array<double>>>"
        )
        return 1 / (1 + F.exp(-F.aggregate(ensemble, F.lit(0.0), add_tree_score)))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_boosted_trees(
    examples: AggregatedExamples, feature_count: int, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the logistic loss."""
    bits = examples.features[:, None] >> np.arange(feature_count) & 1
    margins, fitted_trees = np.zeros(len(bits)), []
    for _ in range(n_trees):
        residuals, hessians = _derivatives(examples, margins)
        splits, leaf = _grow_tree(bits, residuals, hessians, depth)
        leaf_values = np.bincount(leaf, residuals, 2**depth) / (
            np.bincount(leaf, hessians, 2**depth) + _L2_REGULARISATION
        )
        fitted_trees.append((splits, _LEARNING_RATE * leaf_values))
        margins += _LEARNING_RATE * leaf_values[leaf]
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def calibrate(model: BoostedTrees, held_out: AggregatedExamples) -> BoostedTrees:
    """Apply Platt scaling, fitting a scale and intercept for the log-odds on held-out examples."""
    inputs = np.column_stack(
        [model.margins(held_out.features), np.ones(len(held_out.rows))]
    )
    identity_coefs = coefs = np.array([1.0, 0.0])
    for _ in range(_CALIBRATION_STEPS):
        residuals, hessians = _derivatives(held_out, inputs @ coefs)
        step = np.linalg.solve(
            (inputs.T * hessians) @ inputs + np.eye(2),
            inputs.T @ residuals - (coefs - identity_coefs),
        )
        coefs = coefs + step.clip(-0.25, 0.25)
    return model._replace(leaves=model.leaves * coefs[0] + coefs[1] / len(model.leaves))


def _derivatives(
    examples: AggregatedExamples, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = logistic(margins)
    return (
        examples.positives - examples.rows * probabilities,
        examples.rows * probabilities * (1 - probabilities),
    )


def _grow_tree(
    bits: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[int], np.ndarray]:
    """Grow a tree level by level, returning the highest-gain splits and each example's leaf index."""
    splits, node = [], np.zeros(len(bits), int)
    for level in range(depth):
        node_mask = node == np.arange(2**level)[:, None]
        node_residuals, node_hessians = node_mask * residuals, node_mask * hessians
        gains = sum(
            (node_residuals @ side) ** 2 / (node_hessians @ side + _L2_REGULARISATION)
            for side in (bits, 1 - bits)
        )
        best_splits = gains.round(9).argmax(axis=1)
        splits += best_splits.tolist()
        node = 2 * node + bits[np.arange(len(bits)), best_splits[node]]
    return splits, node
