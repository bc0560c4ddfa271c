"""Sparse feature matrices and in-memory logistic regression on a bounded number of rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from ratingflow.llm.batches import run_starts

_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, shape: tuple[int, int], rows: np.ndarray, hashes: np.ndarray
    ) -> "SparseRows":
        """Build a feature count matrix, where a feature's column is its hash modulo the number of columns."""
        flat_indices = np.sort(
            rows * shape[1] + (hashes % np.uint64(shape[1])).view(np.int64)
        )
        starts = run_starts(flat_indices)
        return cls(
            shape,
            *np.divmod(flat_indices[starts], shape[1]),
            np.diff(starts, append=len(flat_indices)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row (the matrix-vector product)."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and new values."""
        return replace(self, values=values)

    def only_columns(self, column_indices: np.ndarray) -> "SparseRows":
        """Select the given columns, whose indices must be in ascending order."""
        is_selected = np.isin(self.columns, column_indices, kind="table")
        columns = np.searchsorted(column_indices, self.columns[is_selected])
        return SparseRows(
            (self.shape[0], len(column_indices)),
            self.rows[is_selected],
            columns,
            self.values[is_selected],
        )

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return this matrix with the columns of a dense matrix appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            (self.shape[0], self.shape[1] + dense.shape[1]),
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, self.shape[1] + columns]),
            np.concatenate([self.values, dense.ravel()]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows, targets: np.ndarray, row_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and intercept. Targets may be probabilities.

    A pseudocount of 0.5 per class keeps the intercept finite if one class is absent.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        logits = features.times(weights) + intercept
        errors = row_weights * (sigmoid(logits) - targets)
        loss = np.sum(row_weights * (np.logaddexp(0, logits) - targets * logits))
        loss += (
            penalty / 2 * np.sum(weights**2)
            + np.logaddexp(0, intercept)
            - intercept / 2
        )
        gradient = features.column_sums(errors) + penalty * weights
        return loss, np.append(gradient, errors.sum() + sigmoid(intercept) - 0.5)

    solution = _minimize(compute_loss_and_gradient, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        params = params + step
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    gradient = gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient
            + (alpha - gradient_delta @ gradient / (step @ gradient_delta)) * step
        )
    return gradient
