"""Logistic regression on a bounded sample of training rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_ENTRY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: the `rows`, `columns` and `values` of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        for rows, columns, values in self._stretches():
            product += np.bincount(rows, values * vector[columns], len(product))
        return product

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def column_counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the entries in each column, over the rows selected by `row_mask`."""
        counts = np.zeros(self.shape[1], np.int32)
        for rows, columns, _ in self._stretches():
            np.add.at(counts, columns[row_mask[rows]], np.int32(1))
        return counts

    def only_columns(self, column_indices: np.ndarray) -> SparseMatrix:
        """Return the submatrix for `column_indices`, which must be sorted."""
        column_mask = np.zeros(self.shape[1], bool)
        column_mask[column_indices] = True
        entry_indices = np.flatnonzero(column_mask[self.columns])
        new_columns = np.searchsorted(column_indices, self.columns[entry_indices])
        shape = (self.shape[0], len(column_indices))
        return SparseMatrix(
            self.rows[entry_indices], new_columns, self.values[entry_indices], shape
        )

    def _stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the entries in batches to limit the size of intermediate arrays."""
        for start in range(0, len(self.values), _ENTRY_BATCH_SIZE):
            batch = slice(start, start + _ENTRY_BATCH_SIZE)
            yield self.rows[batch], self.columns[batch], self.values[batch]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    l2_penalty: float | np.ndarray,
    prior: float | np.ndarray = 0.0,
) -> np.ndarray:
    """Return the weights that minimize log loss plus `l2_penalty` / 2 * ||weights - `prior`||^2."""
    transposed = features.transpose()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + (
            l2_penalty * delta
        ) @ delta / 2
        return loss, transposed @ (sigmoid(logits) - labels) + l2_penalty * delta

    return _minimize_lbfgs(loss_and_gradient, np.zeros(features.shape[1]) + prior)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        if history:
            s, y = history[-1]
            step = step * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s
        if -gradient @ step <= 1e-8 * (1 + loss):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
