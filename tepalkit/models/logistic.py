"""Multinomial logistic regression with an elastic-net penalty."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.models import newton
from tepalkit.models.classifier import Classifier
from tepalkit.models.learner import Learner, Settings, number, one_of
from tepalkit.models.softmax import Network
from tepalkit.operators.examples import Examples
from tepalkit.operators.scaling import STANDARD

# Settings that run a fit to convergence instead of stopping early.
CONVERGED = {"solver": "newton", "max_iterations": 1000, "tolerance": 1e-12}
# Recommended settings for deployment.
RECOMMENDED = {"reg_param": 0.001, **CONVERGED}


class Logistic(Learner):
    """Minimises the mean log loss plus ``reg_param`` times a penalty on the weights.

    The penalty is ``elastic_net`` times the L1 norm plus ``1 - elastic_net`` times half the squared
    L2 norm. Weights apply to standardised features; intercepts are unpenalised and sum to 0.

    Only ``solver`` determines the optimisation method. 'l-bfgs' uses MLlib. 'newton' needs far fewer passes, but the
    cost of each is quadratic in the number of classes and features.
    """

    name = "logreg"
    scaling = STANDARD
    settings = {
        "reg_param": number(0.001, 0),
        "elastic_net": number(0.0, 0, 1),
        "solver": one_of("l-bfgs", "newton"),
        "max_iterations": number(20, 1),
        "tolerance": number(1e-6, 0),
    }
    # Default hyperparameter grid.
    grid = {"reg_param": (0.001, 0.002), "elastic_net": (0.0001, 0.00001)}

    def prepared(self, examples: Examples) -> AbstractContextManager[Examples]:
        return examples.cached(merge_copies=True)

    def fit_model(self, examples: Examples, settings: Settings) -> Network:
        classifier, _ = self.path(examples)(**settings)
        return classifier.model

    def path(self, examples: Examples) -> Callable[..., tuple[Classifier, float]]:
        """Build a function that fits ``examples`` with the given settings and returns the classifier and objective.

        With the Newton solver, each call warm-starts from the previous solution.
        """
        examples.require_rows("usable training")
        # A class with no rows has no finite optimal intercept, so fit only the observed classes.
        class_sizes = {
            label: moments.count for label, moments in examples.by_label().items()
        }
        class_index = F.expr(
            f"array_position(array({', '.join(map(str, class_sizes))}), int(label)) - 1"
        )
        scaled_cols = (
            examples.scaler(self.scaling).columns(examples.task.features).values()
        )
        train_df = examples.rows.select(
            class_index, examples.copies.cast("double"), *scaled_cols
        )
        newton_solver = newton.NewtonSolver(
            train_df, list(class_sizes.values()), examples.partitions
        )

        def fit(**overrides: Any) -> tuple[Classifier, float]:
            settings = self.complete(overrides)
            args = [
                settings[name]
                for name in ("reg_param", "elastic_net", "max_iterations", "tolerance")
            ]
            if len(class_sizes) == 1:
                coef = np.zeros((1, 1 + len(scaled_cols)))
                objective = 0.0
            elif settings["solver"] == "newton":
                coef, objective = newton_solver.minimise(*args)
            else:
                coef, objective = _fit_with_mllib(
                    self.mllib_input(examples, len(class_sizes), class_index), *args
                )
            model = Network.linear(
                len(examples.classes),
                list(class_sizes),
                coef[:, 1:],
                coef[:, 0] - coef[:, 0].mean(),
            )
            return self.classifier(examples, settings, model), objective

        return fit


def _fit_with_mllib(
    train_df: DataFrame,
    reg_param: float,
    elastic_net: float,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Fit with MLlib and return the coefficients (a row of intercept and weights per class) and final objective."""
    model = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        family="multinomial",
        standardization=False,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iterations,
        tol=tolerance,
    ).fit(train_df)
    coef = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    return coef, model.summary.objectiveHistory[-1]
