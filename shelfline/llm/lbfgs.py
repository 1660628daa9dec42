"""Limited-memory BFGS (L-BFGS) optimizer for losses that run a Spark job per evaluation."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_evaluations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize ``objective``, which returns the loss and its gradient, starting from ``params``.

    Stops after ``max_evaluations``, or when a full step gives a relative loss decrease of at most
    ``tolerance``. A backtracking line search halves the step until the Armijo condition holds.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    step_size = 1.0
    for _ in range(max_evaluations - 1):
        step = -step_size * _compute_search_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = step_size == 1 and loss - new_loss <= tolerance * loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
        if converged:
            break
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
