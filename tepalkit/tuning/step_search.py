"""Greedy step search: adjust one hyperparameter in small increments until accuracy drops."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tepalkit.errors import InputError
from tepalkit.models import BAYES, LOGREG, Classifier
from tepalkit.models.learner import make_predictor
from tepalkit.models.logistic import CONVERGED
from tepalkit.operators.examples import Examples
from tepalkit.runtime import local_frame
from tepalkit.tuning.held_out import evaluate_candidates

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Logistic regression search schedule: decrease regularisation from 0.02 in steps of 0.001 while it
# is positive, then increase the L1 ratio from 0 in steps of 0.00002, up to a maximum of 1.
REG_START, REG_STEP, REG_STEPS = 0.02, -0.001, 20
L1_STEP, MAX_L1_STEPS = 0.00002, 50_001
DEFAULT_L1_STEPS = 20

# Trial settings per solver. Newton's method warm-starts from the previous trial and rarely needs
# more than two iterations; L-BFGS fits a new MLlib model from scratch.
TRIAL_SETTINGS = {
    "newton": {**CONVERGED, "max_iterations": 20},
    "l-bfgs": {"solver": "l-bfgs", "max_iterations": 20},
}
DEFAULT_SOLVER = "newton"


@dataclass(frozen=True)
class Trial:
    phase: int
    step: int
    settings: dict[str, float]
    accuracy: float | None
    outcome: str


def steps(start: float, step_size: float, count: int) -> list[float]:
    """Return evenly spaced values, each computed from its index to avoid accumulating floating-point error."""
    return [round(start + step_size * step, 12) for step in range(count)]


def walk(
    phase: int,
    candidates: Sequence[dict],
    accuracies: Iterable[float],
    best_accuracy: float = 0.0,
) -> list[Trial]:
    """Accept candidates while their accuracy matches or exceeds the best so far.

    The first candidate with lower accuracy is rejected and ends the phase. ``accuracies`` is not
    consumed beyond that point, and the remaining candidates are returned as skipped.
    """
    trials = []
    for step, (settings, accuracy) in enumerate(zip(candidates, accuracies)):
        trials.append(
            Trial(
                phase,
                step,
                settings,
                accuracy,
                ACCEPTED if accuracy >= best_accuracy else REJECTED,
            )
        )
        log.info(
            "phase %d, step %d: %s has accuracy %.4f, %s",
            phase,
            step,
            settings,
            accuracy,
            trials[-1].outcome,
        )
        if accuracy < best_accuracy:
            break
        best_accuracy = accuracy
    log.info("phase %d stopped: %s", phase, stop_reason(trials, phase))
    skipped_steps = range(len(trials), len(candidates))
    return trials + [
        Trial(phase, step, candidates[step], None, SKIPPED) for step in skipped_steps
    ]


def last_accepted(trials: Sequence[Trial]) -> Trial:
    return next(trial for trial in reversed(trials) if trial.outcome == ACCEPTED)


def stop_reason(trials: Sequence[Trial], phase: int) -> str:
    rejected_steps = [
        trial.step
        for trial in trials
        if trial.phase == phase and trial.outcome == REJECTED
    ]
    return (
        f"accuracy dropped at step {rejected_steps[0]}"
        if rejected_steps
        else "its last step was reached"
    )


def search_logistic(
    train: Examples,
    held_out: Examples,
    l1_steps: int = DEFAULT_L1_STEPS,
    solver: str = DEFAULT_SOLVER,
) -> tuple[list[Trial], Classifier]:
    """Decrease regularisation in phase 1, then increase the L1 ratio at the last accepted strength in phase 2.

    Return all trials and the classifier from the last accepted trial.
    """
    if not 1 <= l1_steps <= MAX_L1_STEPS:
        raise InputError(
            f"phase 2 takes 1 to {MAX_L1_STEPS} steps, the last of which is L1 share 1"
        )
    if solver not in TRIAL_SETTINGS:
        raise InputError(
            f"unknown solver {solver!r}; choose from {', '.join(TRIAL_SETTINGS)}"
        )
    train.require_rows("usable training")
    held_out.require_rows("usable held-out")
    fit = LOGREG.path(train)
    classifiers = {}
    accuracies = {}

    def evaluate_accuracy(settings: dict[str, float]) -> float:
        if (cache_key := tuple(settings.values())) not in accuracies:
            classifiers[cache_key], _ = fit(**settings, **TRIAL_SETTINGS[solver])
            accuracies[cache_key] = evaluate_candidates(
                held_out, make_predictor([classifiers[cache_key]])
            )[0]["accuracy"]
        return accuracies[cache_key]

    ridge_candidates = [
        {"reg_param": value, "elastic_net": 0.0}
        for value in steps(REG_START, REG_STEP, REG_STEPS)
    ]
    ridge_trials = walk(1, ridge_candidates, map(evaluate_accuracy, ridge_candidates))
    best_ridge = last_accepted(ridge_trials)
    elastic_net_candidates = [
        {**best_ridge.settings, "elastic_net": value}
        for value in steps(0.0, L1_STEP, l1_steps)
    ]
    trials = ridge_trials + walk(
        2,
        elastic_net_candidates,
        map(evaluate_accuracy, elastic_net_candidates),
        best_ridge.accuracy,
    )
    return trials, classifiers[tuple(last_accepted(trials).settings.values())]


def search_bayes(
    train: Examples, held_out: Examples, step_size: float = 0.1, max_steps: int = 50
) -> list[Trial]:
    """Search increasing smoothing values. Fitting cost is negligible, so all steps are evaluated in one pass."""
    train.require_rows("usable training")
    held_out.require_rows("usable held-out")
    candidates = [
        {"smoothing": value} for value in steps(step_size, step_size, max_steps)
    ]
    metrics = evaluate_candidates(held_out, BAYES.fit_family(train, candidates))
    return walk(1, candidates, [scores["accuracy"] for scores in metrics])


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    rows = [
        (
            trial.phase,
            trial.step,
            *trial.settings.values(),
            trial.accuracy,
            trial.outcome,
        )
        for trial in trials
    ]
    settings_schema = ", ".join(f"{name} double" for name in trials[0].settings)
    return local_frame(
        spark,
        rows,
        f"phase int, step int, {settings_schema}, accuracy double, outcome string",
    )
