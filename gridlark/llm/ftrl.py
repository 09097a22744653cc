"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and elastic-net penalties.

    The state is an array of shape ``(features, 2, classes)`` holding each weight's adjusted
    gradient sum and sum of squared gradients. A weight is exactly zero while the absolute value
    of its adjusted gradient sum is at most ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss, indexed by feature and class."""
        grad_sums = state[:, 0]
        squared_grad_sums = state[:, 1]
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> None:
        """Update ``state`` in place from examples of (distinct feature indices, feature values, class index)."""
        for features, values, label in examples:
            active_state = state[features]
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_grad_sums = active_state[:, 1] + gradient**2
            active_state[:, 0] += (
                gradient
                - (np.sqrt(squared_grad_sums) - np.sqrt(active_state[:, 1]))
                / self.alpha
                * weights
            )
            active_state[:, 1] = squared_grad_sums
            state[features] = active_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises the likelihood of held-out labels (Guo et al., 2017).

    Labels are smoothed with one pseudo-example, as in Platt scaling. Otherwise a perfectly
    classified set would drive the temperature to zero. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    target_logits = (
        len(labels) * logits[np.arange(len(labels)), labels] + logits.mean(axis=1)
    ) / (len(labels) + 1)
    low, high = 0.01, 100.0
    # The loss is convex in the inverse temperature, so bisect on the sign of its derivative.
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        is_overconfident = (
            softmax(logits / middle) * logits
        ).sum() > target_logits.sum()
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
