"""A small logistic regression model, fitted on a bounded sample, that maps features to log-odds."""

import numpy as np

_MAX_NEWTON_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression weights to targets in [0, 1], L2-regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - targets * logits
        return log_loss.sum() + l2_penalty / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
