"""Minimising the smooth convex losses of small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search, stopping once the relative loss decrease is within ``tolerance``."""
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(direction), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_and_gradient(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
            if np.linalg.norm(direction) < 1e-12:
                return params
        loss_decrease = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if loss_decrease <= tolerance * abs(loss):
            break
        if direction @ grad_diff > 0:
            history.append((direction, grad_diff))
    return params


def logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    weights: np.ndarray | float = 1.0,
    penalty: float = 0,
) -> np.ndarray:
    """Fit logistic regression coefficients to weighted targets in [0, 1], with an L2 ``penalty`` towards ``prior``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        penalty_gradient = penalty * (params - prior)
        loss = np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        residuals = weights * (np.exp(-np.logaddexp(0, -log_odds)) - targets)
        return (
            loss + penalty_gradient @ (params - prior) / 2,
            residuals @ features + penalty_gradient,
        )

    return minimize(objective, prior, tolerance=1e-9)
