"""Retrain with new expert labels, and deploy the new model only if its accuracy does not regress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.errors import InputError
from tepalkit.models import LOGREG
from tepalkit.models.logistic import RECOMMENDED
from tepalkit.operators.examples import Examples
from tepalkit.operators.field_data import merge_feedback
from tepalkit.plans.preparation import TuningConfig
from tepalkit.plans.reports import write_report
from tepalkit.runtime import map_concurrently, local_frame
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.tables import replace_table
from tepalkit.task import FLOWERS

SCHEMA = "version string, train_rows bigint, objective double, test_rows bigint, accuracy double, deployed boolean"


def feedback_job(
    spark: SparkSession,
    flowers_path: str,
    readings_path: str,
    determinations_path: str,
    output_path: str,
) -> DataFrame:
    """Fit the recommended model with and without feedback, and deploy the more accurate on the updated TEST split.

    Overwrites the ``updated`` flowers table and quarantines its unusable rows in ``input``. Both models are saved to a
    new directory under ``models``. Deployment takes effect only when ``decision`` is published, so an interrupted job
    leaves the previous model deployed; see ``deployed_model_path``. Ties go to the retrained model.
    """
    flowers, readings, determinations = map(
        spark.read.parquet, (flowers_path, readings_path, determinations_path)
    )
    replace_table(
        merge_feedback(flowers, readings, determinations, FLOWERS.features),
        f"{output_path}/updated",
    )
    setup = TuningConfig(input_format="parquet", scale_on_train=True)
    updated, counts = setup.load(spark, f"{output_path}/updated", output_path)
    train_sets = {
        "current": Examples.of(flowers, FLOWERS).scaled_on_train().train,
        "retrained": updated.train,
    }
    for train in train_sets.values():
        train.require_rows("usable training")
    updated.test.require_rows("usable test")

    decisions = _open_decision_table(spark, output_path)
    decision_id = latest.number + 1 if (latest := decisions.latest()) else 0

    def fit_and_evaluate(version: str) -> tuple[float, float]:
        with LOGREG.prepared(train_sets[version]) as prepared:
            classifier, objective = LOGREG.path(prepared)(**RECOMMENDED)
        classifier.save(spark, f"{output_path}/models/{decision_id}/{version}")
        # Label indices may differ between the two versions, so compare species names.
        correct_count = (
            classifier.classify(updated.test.rows)
            .filter("predicted_species = species")
            .count()
        )
        return objective, correct_count / updated.test.count

    metrics = dict(
        zip(train_sets, map_concurrently(spark, fit_and_evaluate, train_sets))
    )
    best_version = max(reversed(train_sets), key=lambda version: metrics[version][1])
    rows = [
        (
            version,
            train_sets[version].count,
            objective,
            updated.test.count,
            accuracy,
            version == best_version,
        )
        for version, (objective, accuracy) in metrics.items()
    ]
    decisions.publish(
        local_frame(spark, rows, SCHEMA),
        decision_id,
        model=f"models/{decision_id}/{best_version}",
    )
    write_report(
        spark,
        output_path,
        {**counts, "deployed": deployed_model_path(spark, output_path)},
    )
    return decisions.read()


def deployed_model_path(spark: SparkSession, output_path: str) -> str:
    """Return the path of the model deployed by the last completed ``feedback_job``."""
    if (decision := _open_decision_table(spark, output_path).latest()) is None:
        raise InputError(f"no model has been deployed in {output_path}")
    return f"{output_path}/{decision.notes['model']}"


def _open_decision_table(spark: SparkSession, output_path: str) -> PublishedTable:
    return PublishedTable(spark, f"{output_path}/decision", SCHEMA)
