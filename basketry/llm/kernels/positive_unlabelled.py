"""A linear classifier trained with positive-unlabelled (PU) learning.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017.
"""

import numpy as np

from basketry.llm.kernels.stems import SparseMatrix

_TRAINING_STEPS = 1000
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.001
_DROPOUT = 0.5
_PRIOR_BIAS_OFFSET = 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with respect to each logit, using the sigmoid loss.

    Unlabelled examples are positive with probability ``prior``, so the negative-class risk is estimated as the loss
    of classifying all unlabelled examples as negative, minus ``prior`` times the same loss on the positives. An
    estimate below zero means the model is overfitting the positives, so the update increases the estimate instead.
    """
    scores = sigmoid(logits)
    positive_weights = prior * is_positive / max(1, is_positive.sum())
    negative_weights = ~is_positive / max(1, (~is_positive).sum()) - positive_weights
    score_gradient = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return score_gradient * scores * (1 - scores)


def train(
    features: SparseMatrix, n_features: int, is_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the classifier with full-batch Adam and return its weights and bias.

    Weights are constrained to be non-negative so that benign words cannot lower a text's score. The risk treats
    unlabelled positives as errors, which fits the decision boundary tightly around the labelled ones.
    Dropout and a lower bound on the bias preserve a margin around them.
    """
    parameters = np.zeros(n_features + 1)
    rng = np.random.default_rng(0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    lower_bounds = np.append(np.zeros(n_features), np.log(prior) - _PRIOR_BIAS_OFFSET)
    decay = _WEIGHT_DECAY * prior / np.sqrt(is_positive.sum())
    for step in range(1, _TRAINING_STEPS + 1):
        values = (
            features.values
            * (rng.random(len(features.values)) >= _DROPOUT)
            / (1 - _DROPOUT)
        )
        logit_gradient = risk_gradient(
            features._replace(values=values).times(parameters) + parameters[-1],
            is_positive,
            prior,
        )
        weight_gradient = np.bincount(
            features.columns, values * logit_gradient[features.rows], n_features
        )
        gradient = np.append(
            weight_gradient + decay * parameters[:-1], logit_gradient.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        )
        parameters = np.maximum(
            parameters - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update,
            lower_bounds,
        )
    return parameters[:-1], float(parameters[-1])
