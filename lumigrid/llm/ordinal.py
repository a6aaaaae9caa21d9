"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

One weight vector is shared by ordered thresholds: P(grade > k) = sigmoid(x . w - threshold[k]).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_SPACING = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted feature weights and the ascending thresholds between consecutive ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def exceedance(
        self, row_ids: np.ndarray, feature_ids: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return the probability that each row's grade exceeds each threshold."""
        scores = np.bincount(row_ids, self.weights[feature_ids], row_count)
        return sigmoid(scores[:, None] - self.thresholds)

    def expected_grade(self, exceedance: np.ndarray) -> np.ndarray:
        """Return the mean of each row's predicted grade distribution."""
        return self.grades[0] + exceedance @ np.diff(self.grades)

    def median_grade(self, exceedance: np.ndarray) -> np.ndarray:
        """Return the highest grade that each row reaches with probability above 0.5."""
        return self.grades[(exceedance > 0.5).sum(axis=1)]


def fit_ordinal(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    l1_penalty: float = 0.5,
    l2_penalty: float = 0.02,
    steps: int = 400,
) -> OrdinalModel:
    """Fit the model by maximising the elastic-net penalised log-likelihood with proximal Adam.

    ``row_ids`` and ``feature_ids`` are the coordinates of the non-zero entries in the binary design
    matrix. The grades are the distinct ``labels``. With fewer than two grades, the model predicts a
    constant: the only grade, or 0 if there are no labels.
    """
    grades, ranks = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            np.zeros(feature_count), np.zeros(0), np.append(grades, 0)[:1]
        )

    label_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    parameters = np.append(np.zeros(feature_count), np.log(label_cdf / (1 - label_cdf)))
    weights = parameters[:feature_count]
    thresholds = parameters[feature_count:]

    def compute_gradient() -> np.ndarray:
        scores = np.bincount(row_ids, weights[feature_ids], len(ranks))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = edges[ranks], edges[ranks + 1]
        # The likelihood is sigmoid(high - score) * sigmoid(score - low) * (1 - exp(low - high)).
        p_above = sigmoid(scores - high)
        p_below = sigmoid(low - scores)
        width_term = 1 / np.expm1(high - low)
        weight_grad = np.bincount(
            feature_ids, (p_above - p_below)[row_ids], feature_count
        )
        low_grad = np.bincount(ranks, p_below + width_term)
        high_grad = np.bincount(ranks, p_above + width_term)
        return np.append(
            weight_grad + l2_penalty * weights, low_grad[1:] - high_grad[:-1]
        )

    avg_grad = np.zeros_like(parameters)
    avg_sq_grad = np.zeros_like(parameters)
    spacing = _MIN_SPACING * np.arange(len(thresholds))
    for step in range(1, steps + 1):
        grad = compute_gradient()
        avg_grad += 0.1 * (grad - avg_grad)
        avg_sq_grad += 0.05 * (grad**2 - avg_sq_grad)
        lr = (
            0.2
            * (1 - (step - 1) / steps)
            / (np.sqrt(avg_sq_grad / (1 - 0.95**step)) + l1_penalty)
        )
        parameters -= lr * avg_grad / (1 - 0.9**step)
        soft_thresholded = np.maximum(
            np.abs(weights) - l1_penalty * lr[:feature_count], 0
        )
        weights[:] = np.sign(weights) * soft_thresholded
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return OrdinalModel(weights, thresholds, grades)
