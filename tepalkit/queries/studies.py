"""End-to-end training jobs on ``flowers``, most of which read a CSV export of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import (
    BAYES,
    FOREST,
    GAUSSIAN_BAYES,
    LOGREG,
    PERCEPTRON,
    TREE,
    Learner,
)
from tepalkit.operators.run_reports import confusion_matrices
from tepalkit.plans.preparation import FROM_EXPORT, FROM_PARQUET
from tepalkit.plans.registry import registration_job
from tepalkit.plans.step_search import logistic_search_job
from tepalkit.plans.training import comparison_job, tuned_job
from tepalkit.plans.upload_training import upload_training_job
from tepalkit.queries.inputs import export_flowers_csv, restore_uploads
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import read_table, table_path
from tepalkit.sources.uploads import LINE_END, upload_id


def _run_tuned_job(spark: SparkSession, tables: str, learner: Learner) -> DataFrame:
    return tuned_job(
        spark,
        learner,
        export_flowers_csv(spark, tables),
        new_work_dir(spark, "tuned"),
        FROM_EXPORT,
    )


def logreg_tuned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune logistic regression with 3-fold cross-validation and score all valid flowers."""
    return _run_tuned_job(spark, tables, LOGREG)


def tree_tuned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune a decision tree with 3-fold cross-validation and score all valid flowers."""
    return _run_tuned_job(spark, tables, TREE)


def forest_tuned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune a random forest with 3-fold cross-validation and score all valid flowers."""
    return _run_tuned_job(spark, tables, FOREST)


def bayes_tuned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune multinomial naive Bayes with 3-fold cross-validation and score all valid flowers."""
    return _run_tuned_job(spark, tables, BAYES)


def perceptron_tuned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune a multilayer perceptron with 3-fold cross-validation and score all valid flowers."""
    return _run_tuned_job(spark, tables, PERCEPTRON)


def five_model_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune all five learners on the same split and rank them by TEST accuracy and F1."""
    return comparison_job(
        spark,
        export_flowers_csv(spark, tables),
        new_work_dir(spark, "study"),
        FROM_EXPORT,
    )


def logreg_line_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reduce regularization, then increase the L1 ratio, until TEST accuracy drops; return every search step."""
    work_dir = new_work_dir(spark, "logreg-search")
    return logistic_search_job(
        spark, export_flowers_csv(spark, tables), work_dir, setup=FROM_EXPORT
    )


def uploads_to_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune logistic regression on 70% of the valid uploaded rows, then score all valid rows."""
    uploads_path = restore_uploads(spark, tables)
    work_dir = new_work_dir(spark, "upload-model")
    results_df = upload_training_job(spark, uploads_path, work_dir, line_end=LINE_END)
    return results_df.select(upload_id("file").alias("file_id"), "*").drop("file")


def bayes_variants_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Tune and register multinomial and Gaussian naive Bayes, and return their TEST confusion matrices."""
    work_dir = new_work_dir(spark, "bayes-variants")
    comparison_job(
        spark,
        table_path(tables, "flowers"),
        f"{work_dir}/study",
        FROM_PARQUET,
        (BAYES, GAUSSIAN_BAYES),
    )
    runs_df = registration_job(spark, f"{work_dir}/study", f"{work_dir}/tables")
    confusion_df = confusion_matrices(
        runs_df, read_table(spark, f"{work_dir}/tables", "run_results")
    )
    return runs_df.join(confusion_df, "run_id").select(
        "model", "species", "predicted_species", "row_count", "label_share"
    )
