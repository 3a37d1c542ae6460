"""Logistic regression on a sparse block of examples that fits in one task."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MOST_STEPS = 200
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-7
# The intercept is a constant feature with this value, so it is barely regularised but finite on single-class data.
_INTERCEPT_SCALE = 10.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strongly convex ``objective`` that returns its value and gradient."""
    (value, gradient), history = objective(x), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MOST_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        if -gradient @ step <= _TOLERANCE * value:
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the weights, with the intercept last.

    Minimises the log loss plus ``penalty / 2`` times the sum of squared weights.
    Example ``rows[i]`` has the feature ``features[i]``, with value ``scales[features[i]]``.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(rows, (weights[:-1] * scales)[features], len(labels))
            + _INTERCEPT_SCALE * weights[-1]
        )
        errors = sigmoid(log_odds) - labels
        loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds
        gradient = np.append(
            np.bincount(features, errors[rows], len(scales)) * scales,
            _INTERCEPT_SCALE * errors.sum(),
        )
        return loss + penalty / 2 * weights @ weights, gradient + penalty * weights

    return _minimize(objective, np.zeros(len(scales) + 1)) * np.append(
        np.ones(len(scales)), _INTERCEPT_SCALE
    )
