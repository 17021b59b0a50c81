"""A factorization machine for binary classification (Rendle, 2010).

Each pairwise feature interaction is the dot product of two latent factor vectors. The sum over all pairs
is computed in linear time as half the difference between the square of the sum and the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from salesmill.llm.arrays import (
    expand_group_indices,
    group_sums,
    counts_to_offsets,
    sigmoid,
)

BATCH_ROWS = 32
LEARNING_RATE = 0.1
L2_PENALTY = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: the entries of row ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        counts = self.offsets[indices + 1] - self.offsets[indices]
        row_idx, position = expand_group_indices(counts)
        entry_idx = self.offsets[indices[row_idx]] + position
        return SparseRows(
            counts_to_offsets(counts), self.features[entry_idx], self.values[entry_idx]
        )


@dataclass
class FactorizationMachine:
    """A factorization machine. ``weights`` has one row per feature: its linear weight, then its latent factors."""

    bias: float
    weights: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias and each entry's feature weights."""
        margins, terms, sums = self._forward(rows)
        errors = sigmoid(margins) - labels
        counts = np.diff(rows.offsets)
        grads = np.repeat(sums, counts, axis=0) - terms
        grads[:, 0] = 1.0
        return (
            float(errors.sum()),
            grads * (np.repeat(errors, counts) * rows.values)[:, None],
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=0) * rows.values[:, None]
        sums = group_sums(terms, rows.offsets)
        sum_of_squares = group_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        interactions = 0.5 * (np.square(sums[:, 1:]).sum(1) - sum_of_squares)
        return self.bias + sums[:, 0].astype(np.float64) + interactions, terms, sums


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    feature_count: int,
    rank: int = 8,
    num_steps: int = 800,
    seed: int = 0,
) -> FactorizationMachine:
    """Train with AdaGrad on ``num_steps`` seeded mini-batches. With no training rows, every margin is zero."""
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(0.0, np.zeros((feature_count, 1 + rank), np.float32))
    observed_features = np.flatnonzero(np.bincount(rows.features))
    model.weights[observed_features, 1:] = rng.normal(
        0.0, 0.01, (len(observed_features), rank)
    )
    bias_grad_sq_sum = 1.0
    grad_sq_sums = np.ones_like(model.weights)
    for _ in range(num_steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        batch = rows.take(batch_indices)
        bias_grad, entry_grads = model.gradients(batch, labels[batch_indices])
        active_features, inverse_indices = np.unique(
            batch.features, return_inverse=True
        )
        grads = np.column_stack(
            [np.bincount(inverse_indices, column) for column in entry_grads.T]
        )
        grads += L2_PENALTY * model.weights[active_features]
        grad_sq_sums[active_features] += grads**2
        model.weights[active_features] -= (
            LEARNING_RATE * grads / np.sqrt(grad_sq_sums[active_features])
        )
        bias_grad_sq_sum += bias_grad**2
        model.bias -= LEARNING_RATE * bias_grad / bias_grad_sq_sum**0.5
    return model
