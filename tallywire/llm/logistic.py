"""Ridge-regularised logistic regression on a sparse matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallywire.llm.arrays import sigmoid


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only_columns(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return a matrix of the same shape with columns zeroed where ``column_mask`` is false."""
        entry_mask = column_mask[self.columns]
        return SparseMatrix(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def with_column(self, column: np.ndarray) -> SparseMatrix:
        """Return a new matrix with ``column`` appended."""
        n_rows, n_cols = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_cols))
        return SparseMatrix(
            rows, columns, np.append(self.values, column), (n_rows, n_cols + 1)
        )


def fit_logistic(
    matrix: SparseMatrix, labels: np.ndarray, sample_weights: np.ndarray, l2: float
) -> np.ndarray:
    """Return the coefficients that minimize weighted log loss plus an L2 penalty, using damped Newton steps."""

    def loss(coefficients: np.ndarray) -> float:
        logits = matrix.times(coefficients)
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2 / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(matrix.times(coefficients))
        gradient = (
            matrix.transposed_times(sample_weights * (probs - labels))
            + l2 * coefficients
        )
        step = _newton_step(matrix, sample_weights * probs * (1 - probs), l2, gradient)
        if step @ gradient < 1e-3:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients


def _newton_step(
    matrix: SparseMatrix, curvature: np.ndarray, l2: float, gradient: np.ndarray
) -> np.ndarray:
    diagonal = (
        np.bincount(
            matrix.columns, matrix.values**2 * curvature[matrix.rows], matrix.shape[1]
        )
        + l2
    )
    return _solve_conjugate_gradient(
        lambda x: matrix.transposed_times(curvature * matrix.times(x)) + l2 * x,
        diagonal,
        gradient,
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(100):
        if error <= 0.01 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
