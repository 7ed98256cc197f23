"""Sweep normally fixed hyperparameters one at a time to check whether they are worth tuning."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.models import LEARNERS
from tepalkit.models.learner import Learner, Predictor, Settings
from tepalkit.operators.examples import Examples
from tepalkit.plans.preparation import FROM_CSV, TuningConfig
from tepalkit.plans.step_search import VALIDATION_FOLD
from tepalkit.runtime import map_concurrently, local_frame
from tepalkit.sources.tables import replace_table
from tepalkit.tuning.cross_validation import Grid
from tepalkit.tuning.held_out import judge_parts

# Per learner: the settings shared by all its trials, and the values swept by default.
FIXED_PARAMS = {
    "logreg": {"reg_param": 0.001, "elastic_net": 0.0001},
    "tree": {"max_depth": 10},
    "forest": {"num_trees": 10, "max_depth": 9},
}
SWEPT_PARAMS = {
    "logreg": {"max_iterations": (10, 20, 100)},
    "tree": {"min_leaf_rows": (1, 5, 25)},
    "forest": {"min_leaf_rows": (1, 5, 25)},
    "perceptron": {"block_size": (1, 32, 128)},
}


def sensitivity_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    setup: TuningConfig = FROM_CSV,
    varied: Mapping[str, Grid] = SWEPT_PARAMS,
) -> DataFrame:
    """Fit a model from scratch for every value in ``varied``, and return its training and validation weighted F1.

    Writes ``<output_path>/trials``, including each fit's full ``settings`` as JSON. TEST rows are not used.
    """
    if unknown := sorted(set(varied) - set(LEARNERS)):
        raise InputError(
            f"unknown learner {', '.join(unknown)}; choose from {', '.join(LEARNERS)}"
        )
    trials = [
        (
            model,
            name,
            LEARNERS[model].complete({**FIXED_PARAMS.get(model, {}), name: value}),
        )
        for model, grid in varied.items()
        for name, values in grid.items()
        for value in values
    ]
    examples, _ = setup.load(spark, input_path, output_path)
    with examples.train.cached() as train:
        train_folds = train.other_folds(VALIDATION_FOLD)
        validation = train.in_fold(VALIDATION_FOLD)
        train_folds.require_rows("usable training")
        validation.require_rows("usable validation")
        scores = _f1_scores(
            train, [(LEARNERS[model], settings) for model, _, settings in trials]
        )

    all_integers = all(isinstance(settings[name], int) for _, name, settings in trials)
    format_value, value_type = (int, "int") if all_integers else (json.dumps, "string")
    rows = [
        (
            model,
            name,
            format_value(settings[name]),
            train_folds.count,
            validation.count,
            *f1,
            json.dumps(settings),
        )
        for (model, name, settings), f1 in zip(trials, scores)
    ]
    schema = (
        f"model string, setting string, setting_value {value_type}, fit_rows bigint, validation_rows bigint, "
        "fit_f1 double, validation_f1 double, settings string"
    )
    return replace_table(local_frame(spark, rows, schema), f"{output_path}/trials")


def _f1_scores(
    train: Examples, trials: Sequence[tuple[Learner, Settings]]
) -> list[list[float]]:
    """Return each trial's training and validation F1, evaluating all in one pass over the deduplicated examples."""
    if not trials:
        return []
    indices_by_group = defaultdict(list)
    for index, (learner, _) in enumerate(trials):
        indices_by_group[learner.name if learner.shares_passes else index].append(index)
    # Schedule the largest group first, since it takes longest.
    groups = sorted(indices_by_group.values(), key=len, reverse=True)

    def fit_group(group: list[int]) -> Predictor:
        learner, _ = trials[group[0]]
        with learner.prepared_for_search(train) as prepared:
            return learner.fit_family(
                prepared.other_folds(VALIDATION_FOLD),
                [trials[index][1] for index in group],
            )

    predictors = map_concurrently(train.spark, fit_group, groups, train.fits_at_once)

    def predict_all(features: np.ndarray) -> list[np.ndarray]:
        return [labels for predict in predictors for labels in predict(features)]

    with train.cached(merge_copies=True) as deduped:
        split_metrics = judge_parts(
            deduped,
            (F.col("fold") == VALIDATION_FOLD).cast("int"),
            [predict_all, predict_all],
        )
    scores = dict(
        zip(
            (index for group in groups for index in group),
            zip(*split_metrics),
            strict=True,
        )
    )
    return [
        [metrics["f1"] for metrics in scores[index]] for index in range(len(trials))
    ]
