"""Logistic regression on a design matrix of bounded size."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method.

    Minimises the weighted log loss plus ``l2_penalty / 2`` times the squared norm of the weights.
    ``targets`` are probabilities. Returns all-zero weights for empty input.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - targets))
            + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
