"""Platt scaling: map raw scores to probabilities with a fitted logistic curve (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100
_RIDGE = 1e-3


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "Calibration":
        """Fit the curve to held-out scores and labels, using ``counts`` as sample weights.

        Targets are Laplace-smoothed, so the coefficients stay finite when the classes are
        perfectly separable. A non-positive slope falls back to the base rate, and empty
        input gives a constant probability of 0.5.
        """
        if not len(scores):
            return cls(0.0, 0.0)
        positives = counts[labels].sum()
        negatives = counts[~labels].sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        base_rate = np.average(targets, weights=counts)
        prior = np.array([0.0, np.log(base_rate / (1 - base_rate))])
        features = np.column_stack([scores, np.ones(len(scores))])

        def compute_loss(weights: np.ndarray) -> float:
            logits = features @ weights
            penalty = _RIDGE / 2 * np.sum((weights - prior) ** 2)
            return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

        weights = prior
        for _ in range(_NEWTON_STEPS):
            probs = _logistic(features @ weights)
            gradient = features.T @ (counts * (probs - targets)) + _RIDGE * (
                weights - prior
            )
            hessian = features.T * (
                counts * probs * (1 - probs)
            ) @ features + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*(weights if weights[0] > 0 else prior).tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * scores + self.intercept)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
