"""Numerical optimization helpers for fitting classifiers on datasets of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    num_steps: int = 300,
) -> np.ndarray:
    """Minimize a convex function using resilient propagation (Rprop), starting from zero weights.

    Each weight has its own step size, which grows while its gradient keeps the same sign. Rare and frequent
    features therefore converge at similar rates, with no learning rate to tune.
    """
    weights = np.zeros(num_weights)
    step_sizes = np.full(num_weights, 0.1)
    prev_signs = np.zeros(num_weights)
    for _ in range(num_steps):
        signs = np.sign(gradient_fn(weights))
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        weights -= step_sizes * prev_signs
    return weights
