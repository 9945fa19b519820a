"""NumPy utilities for fitting linear models to bounded samples of sparse features."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, self.value * gradients[self.row], self.n_columns
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - rate * (1 - step / steps) * direction
    return weights
