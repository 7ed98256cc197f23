"""Test that perceptron grid search prepares each fold once and matches the scores of individually fitted models."""

from __future__ import annotations

from unittest.mock import patch

from tepalkit import Task
from tepalkit.models import PERCEPTRON, network_loss
from tepalkit.models.learner import make_predictor
from tepalkit.operators.examples import Examples
from tepalkit.tuning.cross_validation import cross_validate
from tepalkit.tuning.held_out import evaluate_candidates


def test_candidates_share_data_passes_within_each_fold(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 11 AS x", "(id % 11 + id % 3) div 5 AS y"
    )
    with PERCEPTRON.prepared(Examples.of(df, Task(("x",), "y", "id")).train) as train:
        with patch.object(
            network_loss, "weighted_examples", wraps=network_loss.weighted_examples
        ) as weighting_spy:
            search = cross_validate(
                PERCEPTRON, train, {**PERCEPTRON.grid, "max_iterations": (3,)}
            )
        individual_models = [
            PERCEPTRON.fit(train.other_folds(1), **params)
            for params in search.candidates
        ]
        assert [fold_scores[1] for fold_scores in search.scores] == evaluate_candidates(
            train.in_fold(1), make_predictor(individual_models)
        )
    assert weighting_spy.call_count == 3
