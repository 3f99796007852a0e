"""Logistic regression on a small matrix, such as a bounded sample or aggregated corpus counts."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | None = None,
    ridge: float = 1.0,
) -> np.ndarray:
    """Return the coefficients that minimise the weighted logistic loss plus ``ridge / 2`` times their squared L2 norm.

    Targets must be between 0 and 1. Uses Newton's method, halving each step until the loss does not increase. The
    loss is strictly convex, so this converges to the global minimum.
    """
    weights = np.ones(len(features)) if weights is None else weights

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0.0, logits) - targets * logits)
            + ridge / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ coefficients)
        prev_loss = compute_loss(coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) > prev_loss:
            step /= 2
        coefficients = coefficients - step
        if not prev_loss - compute_loss(coefficients) > 1e-12 * (1 + prev_loss):
            return coefficients
