"""Step-search jobs: step through a learner's hyperparameter values until held-out accuracy drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.models import LOGREG
from tepalkit.operators.examples import Examples
from tepalkit.plans.preparation import FROM_CSV, TuningConfig
from tepalkit.plans.reports import write_report
from tepalkit.runtime import local_frame
from tepalkit.sources.tables import replace_table
from tepalkit.tuning.held_out import evaluate_candidates
from tepalkit.tuning.step_search import (
    DEFAULT_L1_STEPS,
    DEFAULT_SOLVER,
    TRIAL_SETTINGS,
    Trial,
    last_accepted,
    search_bayes,
    search_logistic,
    stop_reason,
    trial_table,
)

VALIDATION_FOLD = 0


def logistic_search_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    l1_steps: int = DEFAULT_L1_STEPS,
    setup: TuningConfig = FROM_CSV,
    solver: str = DEFAULT_SOLVER,
) -> DataFrame:
    """Search on TEST accuracy, save the last accepted model, and return every step of both phases.

    The TEST rows drive model selection, so the final accuracy is optimistically biased;
    use ``validated_logistic_search`` for an unbiased estimate.
    """
    examples, counts = setup.load(spark, input_path, output_path)
    with LOGREG.prepared(examples.train) as train, LOGREG.prepared(
        examples.test
    ) as test:
        trials, classifier = search_logistic(train, test, l1_steps, solver)
    classifier.save(spark, f"{output_path}/model")
    return record_search(
        spark, trials, output_path, {**counts, "settings": classifier.settings}
    ).select(
        "phase",
        "step",
        "reg_param",
        "elastic_net",
        F.lit(examples.test.count).cast("bigint").alias("test_rows"),
        "accuracy",
        "outcome",
    )


def validated_logistic_search(
    examples: Examples, output_path: str, l1_steps: int = DEFAULT_L1_STEPS
) -> DataFrame:
    """Tune on a held-out TRAIN fold, refit on all of TRAIN, then evaluate on TEST and return one summary row."""
    with LOGREG.prepared(examples.train) as train:
        validation = train.in_fold(VALIDATION_FOLD)
        trials, _ = search_logistic(
            train.other_folds(VALIDATION_FOLD), validation, l1_steps
        )
        selected_trial = last_accepted(trials)
        predict = LOGREG.fit_family(
            train, [{**selected_trial.settings, **TRIAL_SETTINGS[DEFAULT_SOLVER]}]
        )
    metrics = evaluate_candidates(examples.test, predict)
    summary = {
        **selected_trial.settings,
        "validation_rows": validation.count,
        "validation_accuracy": selected_trial.accuracy,
        "test_rows": examples.test.count,
        "test_accuracy": metrics[0]["accuracy"] if metrics else None,
    }
    record_search(examples.spark, trials, output_path, summary)
    schema = ", ".join(
        f"{name} {'bigint' if name.endswith('_rows') else 'double'}" for name in summary
    )
    return local_frame(examples.spark, [tuple(summary.values())], schema)


def validated_bayes_search(examples: Examples, output_path: str) -> DataFrame:
    """Tune naive Bayes smoothing on a held-out TRAIN fold and return every step."""
    trials = search_bayes(
        examples.other_folds(VALIDATION_FOLD), examples.in_fold(VALIDATION_FOLD)
    )
    return record_search(examples.spark, trials, output_path, {})


def record_search(
    spark: SparkSession, trials: Sequence[Trial], output_path: str, summary: dict
) -> DataFrame:
    """Write and return the ``trials``, and report ``summary``, the last accepted trial and each phase's stop reason."""
    trials_df = replace_table(trial_table(spark, trials), f"{output_path}/trials")
    selected_trial = last_accepted(trials)
    phases = sorted({trial.phase for trial in trials})
    report = {
        **summary,
        "last_accepted": {
            **selected_trial.settings,
            "accuracy": selected_trial.accuracy,
        },
        "stopped_because": {
            f"phase {phase}": stop_reason(trials, phase) for phase in phases
        },
    }
    write_report(spark, output_path, report)
    return trials_df
