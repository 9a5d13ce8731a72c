"""Logistic regression on a table of bounded size, such as a sample or aggregated pattern counts."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method. Empty input gives all-zero weights.

    Labels may be probabilities, and ``counts`` is the number of examples each row represents.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        prev_loss = loss(weights)
        gradient = features.T @ (counts * (predicted - labels)) + ridge * weights
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - loss(weights) > 1e-10 * (1 + prev_loss):
            return weights
