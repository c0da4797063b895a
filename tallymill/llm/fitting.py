"""Numerical routines for fitting small models on bounded samples."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

_STEP_GROWTH = 1.2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Shrink each value towards zero by at most ``threshold``: the proximal operator of the L1 (lasso) penalty."""
    return values - np.clip(values, -threshold, threshold)


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prox: Callable[[np.ndarray, float], np.ndarray],
    initial_point: np.ndarray,
    max_iterations: int = 400,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run accelerated proximal gradient descent (FISTA) with backtracking and restarts (Beck and Teboulle, 2009).

    ``loss_and_gradient`` returns the value and gradient of the smooth term. ``prox`` is the proximal operator:
    it takes a point and a step size, and applies the non-smooth penalties and bounds.
    """
    point = initial_point
    lookahead = initial_point
    momentum = 1.0
    step_size = 1.0
    for _ in range(max_iterations):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            next_point = prox(lookahead - step_size * gradient, step_size)
            delta = next_point - lookahead
            if (
                loss_and_gradient(next_point)[0]
                <= loss + gradient @ delta + delta @ delta / (2 * step_size) + 1e-12
            ):
                break
            step_size /= 2
        if np.abs(delta).max() <= tolerance * step_size:
            return next_point
        if delta @ (next_point - point) < 0:
            momentum = 1.0
        next_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        lookahead = prox(
            next_point + (momentum - 1) / next_momentum * (next_point - point), 0.0
        )
        point = next_point
        momentum = next_momentum
        step_size = step_size * _STEP_GROWTH
    return point
