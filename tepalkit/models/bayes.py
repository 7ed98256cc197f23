"""Naive Bayes learners. Both variants are fitted from per-class moments without scanning any rows."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import numpy as np

from tepalkit.models.learner import Learner, Predictor, Settings, number, make_predictor
from tepalkit.models.softmax import MIN_LOGIT, Gaussians, Network
from tepalkit.operators.examples import Examples
from tepalkit.operators.moments import Moments
from tepalkit.operators.scaling import MINMAX, UNSCALED, Scaler


def multinomial_model(
    class_moments: Mapping[int, Moments],
    class_count: int,
    scaler: Scaler,
    smoothing: float,
) -> Network:
    """Build a linear model with log priors as biases and log feature probabilities as weights, both additively smoothed.

    Scaling is linear, so a class's sum of scaled values is its count times its scaled mean.
    """
    counts = np.array(
        [moments.count for moments in class_moments.values()], dtype=float
    )
    means = scaler.apply(np.array([moments.mean for moments in class_moments.values()]))
    sums = np.maximum(counts[:, None] * means + smoothing, sys.float_info.min)
    log_weights = np.log(sums) - np.log(sums.sum(axis=1, keepdims=True))
    log_priors = np.log(counts + smoothing) - np.log((counts + smoothing).sum())
    return Network.linear(class_count, list(class_moments), log_weights, log_priors)


class _MomentBasedLearner(Learner):
    def prepared(self, examples: Examples) -> AbstractContextManager[Examples]:
        return nullcontext(examples)

    def family(self, settings: Settings) -> dict[str, Any]:
        return {}

    def fit_family(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> Predictor:
        return make_predictor(
            [self.fit(examples, **settings) for settings in candidates]
        )


class MultinomialBayes(_MomentBasedLearner):
    """Multinomial naive Bayes on features scaled to the range 0 to 1."""

    name = "bayes"
    scaling = MINMAX
    settings = {"smoothing": number(1.0, 0)}
    # Default hyperparameter grid for tuning.
    grid = {"smoothing": (0.1, 1.0, 5.0)}

    def fit_model(self, examples: Examples, settings: Settings) -> Network:
        scaler = examples.scaler(self.scaling)
        return multinomial_model(
            examples.by_label(), len(examples.classes), scaler, settings["smoothing"]
        )


class GaussianBayes(_MomentBasedLearner):
    """Gaussian naive Bayes for continuous features, with an independent normal density per class and feature.

    ``variance_floor`` times the largest overall variance is added to every variance, so the density stays defined
    when a feature is constant within a class. If all features are constant, predictions use only the priors.
    """

    name = "gaussian_bayes"
    scaling = UNSCALED
    settings = {"variance_floor": number(1e-9, sys.float_info.min)}
    grid = {"variance_floor": (1e-9,)}

    def fit_model(self, examples: Examples, settings: Settings) -> Gaussians:
        class_moments = examples.by_label()
        epsilon = (
            settings["variance_floor"]
            * Moments.pooled(class_moments.values()).variance.max()
        )
        offsets = np.full(len(examples.classes), MIN_LOGIT)
        means, weights = np.zeros(
            (2, len(examples.classes), len(examples.task.features))
        )
        for label, moments in class_moments.items():
            offsets[label] = np.log(moments.count / examples.count)
            if epsilon > 0:
                variance = moments.variance + epsilon
                offsets[label] -= np.log(variance).sum() / 2
                means[label], weights[label] = moments.mean, 1 / (2 * variance)
        return Gaussians(offsets.tolist(), means.tolist(), weights.tolist())
