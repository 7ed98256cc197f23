"""In-memory logistic regression for a small number of features and a bounded number of rows."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return the coefficients and intercept.

    ``n_pos`` and ``n_neg`` are the counts of labels 1 and 0 for each row of ``features``. The ``ridge`` penalty keeps
    the weights finite when the classes are separable or one is absent. Empty input yields all-zero weights.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            n_pos @ np.logaddexp(0, -logits)
            + n_neg @ np.logaddexp(0, logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ ((n_pos + n_neg) * probs - n_pos) + ridge * weights
        hessian = (
            design.T * ((n_pos + n_neg) * probs * (1 - probs))
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
