"""Weak supervision from noisy labeling functions, without ground truth (Ratner et al., 2016).

Both estimators take distinct vote or feature patterns weighted by their occurrence counts. Spark
computes the counts over the full corpus; the number of possible patterns is independent of its size.
"""

from __future__ import annotations

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Priors: most candidates are negative, and labeling functions are mostly accurate, with
# PRIOR_VOTES as the pseudo-count. Accuracies are clipped so that none is worse than chance.
PRIOR_TRUE = 0.3
PRIOR_ACCURACY, PRIOR_VOTES = 0.9, 50
ACCURACY_RANGE = (0.55, 0.995)
MAX_STEPS, TOLERANCE = 200, 1e-7
RIDGE = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each vote pattern, assuming independent errors."""
    return sigmoid(_log_odds(PRIOR_TRUE) + votes @ _log_odds(accuracies))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeling function by expectation-maximisation.

    ``votes`` has one column per labeling function. Only patterns with two or more votes are used:
    a single vote carries no agreement signal and would bias the estimate towards the class prior.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_STEPS):
        p_true = posterior(votes, accuracies)
        n_correct = (counts * p_true) @ (votes == FOR) + (counts * (1 - p_true)) @ (
            votes == AGAINST
        )
        n_votes = counts @ (votes != ABSTAIN)
        estimate = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)
        accuracies, prev_accuracies = np.clip(estimate, *ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic ``targets`` using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + RIDGE * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
