"""Logistic regression with probability calibration for small, in-memory datasets."""

from typing import NamedTuple

import numpy as np

NUM_FOLDS = 3
MAX_NEWTON_STEPS = 50


class LinearModel(NamedTuple):
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise the log loss plus an L2 term (``penalty / 2`` times the squared weights) with Newton's method."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - targets) + penalties * weights
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], weights[-1])


def fit_calibrated(
    features: np.ndarray, targets: np.ndarray, n_trusted: int, penalty: float
) -> LinearModel:
    """Fit on all rows, then apply Platt scaling so that the log-odds are calibrated on unseen rows.

    Calibration uses only the out-of-fold predictions for the first ``n_trusted`` rows.
    """
    trusted_targets = targets[:n_trusted]
    folds = np.full(len(targets), -1)
    folds[np.argsort(trusted_targets, kind="stable")] = np.arange(n_trusted) % NUM_FOLDS
    held_out_log_odds = np.zeros(len(targets))
    for fold in range(NUM_FOLDS):
        fold_model = fit_logistic(
            features[folds != fold], targets[folds != fold], penalty
        )
        held_out_log_odds[folds == fold] = fold_model.log_odds(features[folds == fold])

    n_positive = trusted_targets.sum()
    smoothed_targets = np.where(
        trusted_targets,
        (n_positive + 1) / (n_positive + 2),
        1 / (n_trusted - n_positive + 2),
    )
    calibrator = fit_logistic(
        held_out_log_odds[:n_trusted, None], smoothed_targets, 1e-2
    )
    if calibrator.weights[0] <= 0:
        return LinearModel(np.zeros(features.shape[1]), logit(smoothed_targets.mean()))
    model = fit_logistic(features, targets, penalty)
    return LinearModel(
        model.weights * calibrator.weights[0],
        model.bias * calibrator.weights[0] + calibrator.bias,
    )


def logit(probability: float) -> float:
    """Return the log-odds of a probability strictly between 0 and 1."""
    return float(np.log(probability / (1 - probability)))
