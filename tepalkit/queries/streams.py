"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.queries.inputs import restore_uploads, train_and_save_bayes
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import table_path
from tepalkit.sources.uploads import LINE_END
from tepalkit.streaming.ingest import ingest_uploads
from tepalkit.streaming.late_labels import track_confusion
from tepalkit.streaming.learning import update_bayes
from tepalkit.streaming.monitoring import check_daily_ranges, track_run_metrics
from tepalkit.streaming.scoring import score_readings


def stream_score_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Score each streamed reading exactly once with a saved naive Bayes model."""
    model_path = train_and_save_bayes(spark, tables)
    readings_path = table_path(tables, "readings")
    return score_readings(
        spark, model_path, readings_path, new_work_dir(spark, "scores")
    )


def stream_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest uploads from a watched directory and return row counts per species."""
    return ingest_uploads(
        spark,
        restore_uploads(spark, tables),
        new_work_dir(spark, "ingest"),
        line_end=LINE_END,
    )


def stream_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Update accuracy and weighted metrics per run and dataset split as scored rows arrive."""
    return track_run_metrics(
        spark, table_path(tables, "run_results"), new_work_dir(spark, "run-metrics")
    )


def stream_bayes_update(spark: SparkSession, tables: str) -> DataFrame:
    """Train naive Bayes incrementally on streamed flowers and return its labels, priors and weights."""
    params_df = update_bayes(
        spark, table_path(tables, "flowers"), new_work_dir(spark, "bayes-updates")
    )
    return params_df.withColumnRenamed("row_count", "flower_count")


def stream_daily_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count streamed readings outside the training range, per day and measurement."""
    flowers_path = table_path(tables, "flowers")
    readings_path = table_path(tables, "readings")
    return check_daily_ranges(
        spark, flowers_path, readings_path, new_work_dir(spark, "ranges")
    )


def stream_confusion_late_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the deployed model's confusion matrix from streamed readings and late or revised determinations."""
    readings_path = table_path(tables, "readings")
    determinations_path = table_path(tables, "determinations")
    return track_confusion(
        spark,
        train_and_save_bayes(spark, tables),
        readings_path,
        determinations_path,
        new_work_dir(spark, "confusion"),
    )
