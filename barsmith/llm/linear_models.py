"""Linear classifiers for small dense samples, fitted by Newton's method."""

import numpy as np

SVM_COST = 1.0
LOGISTIC_PENALTY = 0.1

_MAX_STEPS = 30
# Copy the support vectors in chunks to limit memory use, since initially every row is inside the margin.
_SUPPORT_PARTS = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float = SVM_COST
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias.

    Each iteration solves a ridge regression on the rows inside the margin, then runs a line search towards its solution
    (Keerthi and DeCoste, "A modified finite Newton method for fast solution of large scale linear SVMs", 2005).
    """
    signed_x = np.ones((len(features), features.shape[1] + 1))
    signed_x[:, :-1] = features
    signed_x *= np.where(is_positive, 1, -1)[:, None]
    weights = np.zeros(signed_x.shape[1])
    ridge = np.eye(signed_x.shape[1]) / (2 * cost)
    step_sizes = 0.5 ** np.arange(12)
    for _ in range(_MAX_STEPS):
        margins = signed_x @ weights
        support = (
            signed_x[rows]
            for rows in np.array_split(np.flatnonzero(margins < 1), _SUPPORT_PARTS)
        )
        step = (
            np.linalg.solve(
                sum(chunk.T @ chunk for chunk in support) + ridge,
                (margins < 1) @ signed_x,
            )
            - weights
        )
        if np.abs(step).max() < 1e-4:
            break
        slack = np.maximum(1 - margins - np.outer(step_sizes, signed_x @ step), 0)
        losses = ((weights + np.outer(step_sizes, step)) ** 2).sum(
            axis=1
        ) / 2 + cost * (slack**2).sum(axis=1)
        weights += step_sizes[losses.argmin()] * step
    return weights[:-1], float(weights[-1])


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, penalty: float = LOGISTIC_PENALTY
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_positive) + penalty * weights
        )
    return weights
