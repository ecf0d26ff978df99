"""Logistic regression on a small, pre-aggregated table."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge-penalised coefficients to targets between 0 and 1, using ``counts`` as sample weights."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - targets)) + ridge * coefficients
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        # A full Newton step can overshoot when the classes are nearly separable.
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
