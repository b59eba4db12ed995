"""Train a linear classifier on positive and unlabelled examples (PU learning).

Unlabelled examples are a mixture of both classes with a known class prior. Their loss when treated
as negatives, minus the positives' contribution, estimates the loss on true negatives. Overfitting
drives that estimate below zero, which is impossible for the true loss. The non-negative estimator
clamps it at zero (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).
"""

from typing import NamedTuple

import numpy as np

_STEPS = 400
_STEP_SIZE = 0.05

# Adam's exponential decay rates for the first and second moments (beta1 and beta2).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999


class Risk(NamedTuple):
    """The estimated sigmoid loss on each class, weighted by its prior, with the gradients."""

    positive: float
    negative: float
    positive_gradient: np.ndarray
    negative_gradient: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def estimate_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> Risk:
    """Estimate a linear model's risk; ``prior`` is the positive fraction of the unlabelled data."""

    def compute_mean_and_gradient(examples: np.ndarray) -> tuple[float, np.ndarray]:
        probs = sigmoid(examples @ weights.astype(examples.dtype))
        return probs.mean(), (probs * (1 - probs)) @ examples / len(examples)

    (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
        compute_mean_and_gradient(positives),
        compute_mean_and_gradient(unlabelled),
    )
    return Risk(
        positive=prior * (1 - positive_mean),
        negative=unlabelled_mean - prior * positive_mean,
        positive_gradient=-prior * positive_grad,
        negative_gradient=unlabelled_grad - prior * positive_grad,
    )


def fit(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the non-negative risk with Adam.

    Features can thus only add evidence for the positive class, and other content cannot offset it.
    """
    positives, unlabelled = (
        np.insert(rows, 0, 1, axis=1) for rows in (positives, unlabelled)
    )
    weights = np.zeros(positives.shape[1])
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        risk = estimate_risk(weights, positives, unlabelled, prior)
        if risk.negative < 0:
            gradient = -risk.negative_gradient
        else:
            gradient = risk.positive_gradient + risk.negative_gradient
        gradient[1:] += decay * prior * weights[1:]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-12
        weights -= _STEP_SIZE * first_moment / (1 - _MOMENTUM**step) / denominator
        weights[1:] = weights[1:].clip(min=0)
    return weights[1:], float(weights[0])
