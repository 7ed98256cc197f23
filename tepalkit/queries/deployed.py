"""Deployed model queries: batch scoring of ``readings`` and evaluation against ``determinations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import BAYES, LOGREG
from tepalkit.models.explanations import EXPLANATION_SCHEMA, explain
from tepalkit.models.logistic import RECOMMENDED
from tepalkit.operators.field_data import (
    accuracy_by,
    get_latest_readings,
    deduplicate_readings,
)
from tepalkit.operators.splitting import ALL_TRAIN
from tepalkit.plans.current_predictions import upsert_job, write_monthly_loads
from tepalkit.plans.deployment import retraining_job, scoring_job, training_job
from tepalkit.plans.feedback import feedback_job
from tepalkit.queries.inputs import flower_examples, train_and_save_bayes
from tepalkit.runtime import local_frame, new_work_dir
from tepalkit.sources.tables import read_table, table_path


def logreg_deploy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a logistic regression model, then score the readings using only the saved model."""
    work_dir = new_work_dir(spark, "logreg-deployment")
    training_job(
        spark, LOGREG, table_path(tables, "flowers"), f"{work_dir}/model", RECOMMENDED
    )
    return scoring_job(
        spark, f"{work_dir}/model", table_path(tables, "readings"), work_dir
    )


def retrain_with_tuned_params_job(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain all five learners with their latest tuned hyperparameters and score the readings."""
    input_paths = (table_path(tables, name) for name in ("runs", "flowers", "readings"))
    return retraining_job(spark, *input_paths, new_work_dir(spark, "retrained"))


def batch_score_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score every reading with a saved naive Bayes model; incomplete readings get null predictions."""
    model_path = train_and_save_bayes(spark, tables)
    readings_path = table_path(tables, "readings")
    return scoring_job(
        spark,
        model_path,
        readings_path,
        new_work_dir(spark, "scored"),
        keep_unscorable=True,
    )


def predictions_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert predictions from monthly batches of readings and return each flower's current prediction."""
    work_dir = new_work_dir(spark, "current-predictions")
    write_monthly_loads(read_table(spark, tables, "readings"), f"{work_dir}/loads")
    return upsert_job(
        spark,
        train_and_save_bayes(spark, tables),
        f"{work_dir}/loads",
        f"{work_dir}/table",
    ).drop("received_at")


def deployed_accuracy_by_site(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-site naive Bayes accuracy against expert determinations, using each flower's latest reading."""
    classifier = BAYES.train(flower_examples(spark, tables, ALL_TRAIN))
    readings = get_latest_readings(
        read_table(spark, tables, "readings"), classifier.features, "site_id"
    )
    return accuracy_by(
        classifier.classify(readings),
        read_table(spark, tables, "determinations"),
        "site_id",
    )


def prediction_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-reading feature contributions to the recommended model's predicted class versus the runner-up."""
    examples = flower_examples(spark, tables, ALL_TRAIN)
    if not examples.classes:
        return local_frame(
            spark,
            [],
            f"reading_id bigint, predicted_species string, {EXPLANATION_SCHEMA}",
        )
    classifier = LOGREG.train(examples, **RECOMMENDED)
    readings = deduplicate_readings(
        read_table(spark, tables, "readings"), classifier.features, ["reading_id"]
    )
    return explain(classifier, readings, ["reading_id"])


def feedback_retrain_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the recommended model trained with and without expert determinations, and report which is deployed."""
    input_paths = (
        table_path(tables, name) for name in ("flowers", "readings", "determinations")
    )
    return feedback_job(spark, *input_paths, new_work_dir(spark, "feedback"))
