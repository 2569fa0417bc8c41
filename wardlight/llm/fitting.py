"""Numerical helpers for fitting models in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Minimize a loss with Adam and a decaying learning rate, updating ``weights`` in place."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate * min(1, 2 * (steps + 1 - step) / steps) / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
