"""Logistic regression on data that Spark has already reduced to a bounded size."""

import numpy as np

from fundtrail.llm import arrays


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.5,
) -> np.ndarray:
    """Fit weights for a few dense features using Newton's method. `counts` gives the number of examples per row."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights


def fit_sparse_logistic(
    indices: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    n_steps: int = 150,
) -> np.ndarray:
    """Fit weights for sparse hashed features (CSR layout) and soft targets using Nesterov accelerated gradient descent.

    Early stopping after `n_steps` is the only regularization.
    """
    active_features, indices = np.unique(indices, return_inverse=True)
    row_indices = arrays.offsets_to_row_indices(offsets)
    # Use the largest step size that is safe for the logistic loss, given the maximum row norm.
    learning_rate = (
        4 / np.bincount(row_indices, values**2).max(initial=1) / max(len(targets), 1)
    )
    weights = lookahead = np.zeros(len(active_features))
    for step in range(n_steps):
        errors = (
            sigmoid(np.bincount(row_indices, lookahead[indices] * values, len(targets)))
            - targets
        )
        new_weights = lookahead - learning_rate * np.bincount(
            indices, errors[row_indices] * values, len(active_features)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return np.bincount(active_features, weights, n_features)
