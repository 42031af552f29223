"""Binary regression on a few features of a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps linear predictors to probabilities and their derivatives.
LinkFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
_EPSILON = 1e-12


def logistic(linear: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prob = 0.5 * (1 + np.tanh(linear / 2))
    return prob, prob * (1 - prob)


def gumbel(linear: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the CDF of the Gumbel (maximum) distribution and its derivative."""
    rate = np.exp(-np.maximum(linear, -6))
    prob = np.exp(-rate)
    return prob, prob * rate


def fit_binary(
    features: np.ndarray,
    labels: np.ndarray,
    link: LinkFunction,
    prior: np.ndarray,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit MAP weights by Fisher scoring, using a Gaussian prior centred on ``prior``.

    The prior keeps the weights finite when the classes are separable, and is returned for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        prob, _ = link(features @ weights)
        likelihood = np.where(labels == 1, prob, 1 - prob) + _EPSILON
        return ridge / 2 * np.sum((weights - prior) ** 2) - np.log(likelihood).sum()

    weights = prior.astype(float)
    for _ in range(100):
        prob, derivative = link(features @ weights)
        residual_scale = derivative / (prob * (1 - prob) + _EPSILON)
        gradient = features.T @ ((labels - prob) * residual_scale) - ridge * (
            weights - prior
        )
        fisher_info = (
            features.T * (derivative * residual_scale)
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(fisher_info, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-7 and loss(weights + step) > current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        weights = weights + step
    return weights
