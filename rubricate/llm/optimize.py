"""L-BFGS optimizer for the small classifiers that are trained on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    x0: np.ndarray,
    tolerance: float = 1e-7,
    max_steps: int = 10_000,
) -> np.ndarray:
    """Minimize a smooth ``objective`` that returns its value and gradient, using L-BFGS.

    Stops when the relative improvement over the last five steps is within ``tolerance``, or when
    the line search fails. Raises ``ArithmeticError`` if it does not converge within ``max_steps``.
    """
    x, history = x0, deque(maxlen=10)
    value, gradient = objective(x)
    recent_values = deque([np.inf] * 5, maxlen=5)
    for _ in range(max_steps):
        step = -_times_inverse_hessian(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * dot(gradient, step):
                break
            step /= 2
        else:
            return x
        if dot(step, new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        recent_values.append(value)
        x = x + step
        value = new_value
        gradient = new_gradient
        if recent_values[0] - value <= tolerance * abs(value):
            return x
    raise ArithmeticError(f"the fit did not settle within {max_steps} steps")


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; ``@`` would busy-wait on all the other cores."""
    return np.einsum("i,i", left, right)


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction
