"""Numerical helpers for fitting small models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Objective, start: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `objective` returns a value and its gradient."""
    point, history = start, deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        while True:
            next_value, next_gradient = objective(point + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return point
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        converged = value - next_value <= 1e-8 * abs(value)
        point = point + step
        value = next_value
        gradient = next_gradient
        if converged:
            break
    return point


def _inverse_hessian_times(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
