"""Logistic regression on probabilistic labels, used to train the weakly supervised models on bounded samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ITERATIONS = 600
BIAS_PENALTY = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


class LinearClassifier(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.bias)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    n_features: int,
    ridge: float,
    sparsity: float | None = None,
) -> LinearClassifier:
    """Minimize cross-entropy against targets in [0, 1] by accelerated gradient descent. Features must be non-negative.

    Setting ``sparsity`` adds an L1 penalty of that strength and constrains the weights to be non-negative, so features
    that merely co-occur with stronger predictors get zero weight. With no training rows, every probability is 0.5.
    """
    row_sums = features.times(np.ones(n_features)) + 1
    penalties = np.append(np.full(n_features, ridge), BIAS_PENALTY)
    curvature = (
        np.append(features.column_sums(row_sums, n_features), row_sums.sum()) / 4
        + penalties
    )
    params = lookahead = np.zeros(n_features + 1)
    for step in range(ITERATIONS):
        errors = sigmoid(features.times(lookahead) + lookahead[-1]) - targets
        gradient = (
            np.append(features.column_sums(errors, n_features), errors.sum())
            + penalties * lookahead
        )
        next_params = lookahead - gradient / curvature
        if sparsity is not None:
            next_params[:-1] = np.maximum(
                next_params[:-1] - sparsity / curvature[:-1], 0
            )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return LinearClassifier(params[:-1], float(params[-1]))
