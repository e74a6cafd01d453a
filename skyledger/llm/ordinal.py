"""Cumulative-link ordinal regression (McCullagh, 1980) on a bounded sparse sample.

A single weight vector scores each example, and P(grade > k) = logistic(score - thresholds[k]), where the
thresholds are increasing.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 12
# The L1 penalty is smoothed within this distance of 0.
_L1_SMOOTHING = 0.05
# Keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    examples: SparseRows, grades: np.ndarray, num_grades: int, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ``num_grades - 1`` thresholds by maximum likelihood with a per-weight lasso penalty."""
    num_features = examples.shape[1]

    def compute_thresholds(raw: np.ndarray) -> np.ndarray:
        # Softplus makes the gaps positive for any parameter values, which keeps the thresholds ordered.
        return np.cumsum([raw[0], *np.logaddexp(0, raw[1:])])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:num_features]
        raw = parameters[num_features:]
        cutpoints = np.array([-np.inf, *compute_thresholds(raw), np.inf])
        scores = examples.times(weights)
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        width = np.maximum(-np.expm1(lower - upper), 1e-12)
        smoothed_abs = np.hypot(weights, _L1_SMOOTHING)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)).sum()

        grad_lower = logistic(lower) + (1 / width - 1)
        grad_upper = -logistic(-upper) - (1 / width - 1)
        grad_cutpoints = (
            np.bincount(grades, grad_lower, num_grades + 1)
            + np.bincount(grades + 1, grad_upper, num_grades + 1)
        )[1:-1]
        grad_raw = (
            np.cumsum(grad_cutpoints[::-1])[::-1] * np.array([1, *logistic(raw[1:])])
            + 2 * _THRESHOLD_PENALTY * raw
        )
        grad_weights = penalties * weights / smoothed_abs - examples.transposed_times(
            grad_lower + grad_upper
        )
        return (
            loss + penalties @ smoothed_abs + _THRESHOLD_PENALTY * raw @ raw,
            np.concatenate([grad_weights, grad_raw]),
        )

    # Precondition each parameter by its data support and penalty so rare and common features converge at similar rates.
    support = [
        *np.bincount(examples.column, examples.value**2, num_features),
        *[len(grades)] * (num_grades - 1),
    ]
    penalty_curvature = np.append(penalties / _L1_SMOOTHING, np.zeros(num_grades - 1))
    fitted = _minimize(
        loss_and_gradient, 1 / (np.sqrt(1 + np.array(support)) + penalty_curvature)
    )
    return fitted[:num_features], compute_thresholds(fitted[num_features:])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], scales: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS from the origin, using ``scales`` as the initial inverse Hessian diagonal."""
    point = np.zeros(len(scales))
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = direction * scales
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ (scales * grad_delta))
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        point, improvement, (loss, gradient) = point + direction, loss - trial[0], trial
        if improvement < 1e-7 * max(loss, 1):
            break
    return point
