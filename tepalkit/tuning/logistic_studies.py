"""Compare logistic regression models, each trained to convergence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tepalkit.models import LOGREG
from tepalkit.models.learner import make_predictor
from tepalkit.models.logistic import CONVERGED, RECOMMENDED
from tepalkit.operators.examples import Examples
from tepalkit.runtime import map_concurrently, local_frame
from tepalkit.tuning.held_out import evaluate_candidates


def regularisation_path(examples: Examples, reg_params: Sequence[float]) -> DataFrame:
    """Return the TRAIN ``objective`` and TEST ``accuracy`` for each L2 regularisation strength."""
    with LOGREG.prepared(examples.train) as train:
        fit = LOGREG.path(train)
        fits = [fit(reg_param=value, **CONVERGED) for value in reg_params]
    metrics = evaluate_candidates(
        examples.test, make_predictor([classifier for classifier, _ in fits])
    )
    rows = [
        (
            step,
            reg_params[step],
            objective,
            metrics[step]["accuracy"] if metrics else None,
        )
        for step, (_, objective) in enumerate(fits)
    ]
    return local_frame(
        examples.spark,
        rows,
        "step int, reg_param double, objective double, accuracy double",
    )


def compare_feature_sets(
    examples: Examples,
    feature_sets: Mapping[str, Sequence[str]],
    reg_param: float = 0.001,
) -> DataFrame:
    """Return the TRAIN ``objective`` and TEST scores for each named feature set, using the same rows."""

    def evaluate_feature_set(name: str) -> tuple:
        projected = prepared.with_features(feature_sets[name])
        classifier, objective = LOGREG.path(projected.train)(
            reg_param=reg_param, **CONVERGED
        )
        metrics = evaluate_candidates(projected.test, make_predictor([classifier]))
        scores = (metrics[0]["accuracy"], metrics[0]["f1"]) if metrics else (None, None)
        return name, objective, examples.test.count, *scores

    with LOGREG.prepared(examples) as prepared:
        rows = map_concurrently(examples.spark, evaluate_feature_set, feature_sets)
    schema = "feature_set string, objective double, test_rows bigint, accuracy double, f1 double"
    return local_frame(examples.spark, rows, schema)


def growing_fits(examples: Examples, fold_counts: Sequence[int]) -> DataFrame:
    """Compute a learning curve: the objective, training accuracy and TEST accuracy per number of training ``folds``.

    All three are null if the folds contain fewer than two classes; an accuracy is also null if its split is empty.
    """

    def evaluate_fold_count(fold_count: int) -> tuple:
        train = prepared.first_folds(fold_count)
        scores = [None] * 3
        if len(train.by_label()) > 1:
            classifier, objective = LOGREG.path(train)(**RECOMMENDED)
            split_metrics = (
                evaluate_candidates(split, make_predictor([classifier]))
                for split in (train, test)
            )
            scores = [
                objective,
                *(
                    metrics[0]["accuracy"] if metrics else None
                    for metrics in split_metrics
                ),
            ]
        return fold_count, train.count, test.count, *scores

    with LOGREG.prepared(examples.train) as prepared, LOGREG.prepared(
        examples.test
    ) as test:
        rows = map_concurrently(examples.spark, evaluate_fold_count, fold_counts)
    scores_schema = "objective double, train_accuracy double, test_accuracy double"
    return local_frame(
        examples.spark,
        rows,
        f"folds int, train_rows bigint, test_rows bigint, {scores_schema}",
    )
