"""Minimise a smooth loss in few evaluations, since each may require a full pass over the data."""

from collections.abc import Callable

import numpy as np


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    scale: np.ndarray,
    max_evals: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search, scaling steps for weight i by ``scale[i]``.

    ``loss_fn`` returns the loss and its gradient. Stops after ``max_evals`` evaluations, or once
    a step's relative decrease in loss falls below ``tolerance``.
    """
    loss, gradient = loss_fn(weights)
    history, step_size = [], 1.0
    for _ in range(max_evals - 1):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        direction = direction * scale**2
        if history:
            s, y = history[-1]
            direction *= s @ y / np.sum((y * scale) ** 2)
        for s, y in history:
            direction += (alphas.pop() - y @ direction / (s @ y)) * s

        step = step_size * direction
        new_loss, new_gradient = loss_fn(weights + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step_size /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= tolerance * new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
        if converged:
            break
    return weights
