"""Test that sensitivity trials share data passes and match the scores of individually fitted models."""

from __future__ import annotations

import json
from unittest.mock import patch

from tepalkit import Task
from tepalkit.models import LEARNERS, PERCEPTRON
from tepalkit.operators.examples import Examples
from tepalkit.plans import sensitivity
from tepalkit.plans.preparation import TuningConfig
from tepalkit.tuning.held_out import evaluate_candidates


def test_trials_share_data_passes_and_match_individual_fits(spark, tmp_path):
    task = Task(("x", "z"), "y", "id")
    path = str(tmp_path / "rows")
    df = spark.range(900).selectExpr(
        "id", "id % 11 AS x", "id % 2 AS z", "(id % 11 + id % 3) div 5 AS y"
    )
    df.write.parquet(path)
    grids = {
        "tree": {"min_leaf_rows": (1, 200)},
        "perceptron": {"max_iterations": (1, 6)},
    }
    with patch.object(
        sensitivity, "judge_parts", wraps=sensitivity.judge_parts
    ) as evaluation_spy:
        trials = sensitivity.sensitivity_job(
            spark, path, str(tmp_path / "out"), TuningConfig(task, "parquet"), grids
        )
    assert (
        evaluation_spy.call_count == 1
        and evaluation_spy.call_args.args[0].rows.count() < 200
    )

    assert trials.count() == 4
    with Examples.of(spark.read.parquet(path), task).train.cached() as train:
        splits = train.other_folds(0), train.in_fold(0)
        for trial in trials.collect():
            predictor = LEARNERS[trial.model].fit_family(
                splits[0], [json.loads(trial.settings)]
            )
            assert [
                evaluate_candidates(split, predictor)[0]["f1"] for split in splits
            ] == [trial.fit_f1, trial.validation_f1]


def test_batch_fitted_networks_match_individual_fits(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 11 AS x", "(id % 11 + id % 3) div 5 AS y"
    )
    overrides = [
        {"block_size": 1},
        {"hidden_layers": (5, 4), "max_iterations": 2},
        {"solver": "gd", "block_size": 32},
    ]
    candidates = [
        PERCEPTRON.complete({"max_iterations": 4, **params}) for params in overrides
    ]
    with PERCEPTRON.prepared(Examples.of(df, Task(("x",), "y", "id"))) as examples:
        individual_models = [
            PERCEPTRON.fit(examples, **params).model for params in candidates
        ]
        assert PERCEPTRON.fit_networks(examples, candidates) == individual_models
