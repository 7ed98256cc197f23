"""Tune one or more learners by cross-validation, evaluate them, and save every scored row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import LEARNERS, Learner
from tepalkit.models.tree_model import Forest, MllibTrees
from tepalkit.operators.examples import Examples
from tepalkit.operators.metrics import (
    METRICS,
    METRICS_SCHEMA,
    TIE_DECIMALS,
    evaluate,
    filter_test_rows,
)
from tepalkit.operators.validation import fingerprint
from tepalkit.plans.preparation import FROM_CSV, TuningConfig
from tepalkit.plans.reports import read_report, invalidate_report, write_report
from tepalkit.runtime import map_concurrently, digest, local_frame, run_concurrently
from tepalkit.sources.tables import replace_table
from tepalkit.tuning.cross_validation import Grid, cross_validate

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def tuned_job(
    spark: SparkSession,
    learner: Learner,
    input_path: str,
    output_path: str,
    setup: TuningConfig = FROM_CSV,
    grid: Grid | None = None,
    metric: str = "f1",
) -> DataFrame:
    """Read, split, tune on TRAIN, refit with the best settings, evaluate on TEST, and score every usable row.

    Overwrites ``results``, ``model`` and ``report.json`` under ``<output_path>/<learner>``,
    prints a preview, and returns the results read back from storage.
    """
    run_dir = f"{output_path}/{learner.name}"
    examples, counts = setup.load(spark, input_path, run_dir)
    results, report = _tune_and_score(
        learner, examples.train, examples, run_dir, grid, metric
    )
    write_report(spark, run_dir, {**counts, **report})
    results.show(PREVIEW_ROWS)
    return results


def cross_validation_job(
    spark: SparkSession,
    learner: Learner,
    input_path: str,
    output_path: str,
    setup: TuningConfig = FROM_CSV,
    grid: Grid | None = None,
    metric: str = "f1",
) -> DataFrame:
    """Score every candidate on every fold of TRAIN, and write the table to ``<output_path>/scores``.

    Scores are checkpointed as they complete. A rerun on the same input, whether after an interruption
    or with a larger grid, computes only the missing scores.
    """
    examples, _ = setup.load(spark, input_path, output_path)
    with learner.prepared_for_search(examples.train) as train:
        search = cross_validate(learner, train, grid, metric, f"{output_path}/finished")
    return replace_table(search.table(spark), f"{output_path}/scores")


def comparison_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    setup: TuningConfig = FROM_CSV,
    learners: Sequence[Learner] = tuple(LEARNERS.values()),
) -> DataFrame:
    """Tune several learners concurrently on the same labels, split and folds, and rank them on TEST.

    Each learner's directory uses the ``tuned_job`` layout, and the ranking is written to ``comparison``.
    Each report records a fingerprint of its input and settings. Learners whose fingerprint still
    matches are skipped, so an interrupted study resumes where it stopped.
    """
    examples, counts = setup.load(spark, input_path, output_path)
    input_key = [fingerprint(examples.rows), asdict(setup)]
    fingerprints = {
        learner.name: digest([input_key, learner.grid, learner.complete({})])
        for learner in learners
    }

    def load_report(learner: Learner) -> dict:
        return read_report(spark, f"{output_path}/{learner.name}")

    def tune_learner(learner: Learner) -> None:
        run_dir = f"{output_path}/{learner.name}"
        _, report = _tune_and_score(learner, train, examples, run_dir)
        write_report(
            spark,
            run_dir,
            {**counts, **report, "made_from": fingerprints[learner.name]},
        )

    def ranking_key(report: dict) -> tuple:
        return (
            *(-round(report[name] or 0, TIE_DECIMALS) for name in ("accuracy", "f1")),
            report["model"],
        )

    pending = [
        learner
        for learner in learners
        if load_report(learner).get("made_from") != fingerprints[learner.name]
    ]
    log.info("%d of %d learners are still to be tuned", len(pending), len(learners))
    if pending:
        with examples.train.cached() as train:
            map_concurrently(spark, tune_learner, pending, train.fits_at_once)

    reports = sorted(map(load_report, learners), key=ranking_key)
    rows = [
        (
            report["model"],
            rank,
            report["test_rows"],
            *(report[name] for name in METRICS),
        )
        for rank, report in enumerate(reports, start=1)
    ]
    schema = f"model string, place int, test_rows bigint, {METRICS_SCHEMA}"
    return replace_table(local_frame(spark, rows, schema), f"{output_path}/comparison")


def _tune_and_score(
    learner: Learner,
    train: Examples,
    examples: Examples,
    run_dir: str,
    grid: Grid | None = None,
    metric: str = "f1",
) -> tuple[DataFrame, dict]:
    """Tune and refit on ``train``, save the model and the scored ``examples``, and return the results and report."""
    spark, task = examples.spark, examples.task
    train.require_folds()
    with learner.prepared_for_search(train) as prepared:
        search = cross_validate(learner, prepared, grid, metric)
        classifier = learner.fit(prepared, **search.best_settings)

    invalidate_report(spark, run_dir)
    columns = [
        *task.keys,
        *task.features,
        "label",
        "prediction",
        "probability",
        "dataset_type",
    ]
    results, _ = run_concurrently(
        spark,
        lambda: replace_table(
            classifier.score(examples.rows).select(*columns), f"{run_dir}/results"
        ),
        lambda: classifier.save(spark, f"{run_dir}/model"),
    )
    metrics = evaluate(filter_test_rows(results)).first()

    report = {
        "model": learner.name,
        "finished_at": datetime.now(timezone.utc).isoformat(),
        "key": task.key,
        "classes": examples.classes,
        "settings": classifier.settings,
        f"cross_validated_{metric}": search.mean(search.best),
        **{name: metrics[name] for name in METRICS},
    }
    if isinstance(classifier.model, (MllibTrees, Forest)):
        report["importances"] = dict(zip(task.features, classifier.model.importances))
    return results, report
