"""Reports on the predictions saved by training runs.

``results_df`` has one row per run and sample (``run_id``, ``sample_id``, ``label``, ``prediction``,
``probability``, ``dataset_type``) and may contain duplicates. ``runs_df`` holds run metadata (``run_id``,
``study_id``, ``model``, ``finished_at``, ``classes``). Where possible, results are aggregated before
joining to ``runs_df``, so the join size does not depend on the size of a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import element_or_null, all_finite, finite_or_null
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.metrics import (
    TIE_DECIMALS,
    confusion_counts,
    evaluate,
    is_evaluable,
    filter_test_rows,
)
from tepalkit.operators.ordering import top_n_per_group, latest_per_key
from tepalkit.operators.splitting import TEST, TRAIN


def get_latest_finished_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently finished run per key, breaking ties by the highest ``run_id``."""
    return latest_per_key(
        runs_df.dropna(subset="finished_at"), keys, ["finished_at", "run_id"]
    )


def _test_metrics(results_df: DataFrame) -> DataFrame:
    return evaluate(filter_test_rows(results_df), ["run_id"]).withColumnRenamed(
        "row_count", "test_rows"
    )


def metrics_per_run(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Compute TEST accuracy and weighted F1, precision and recall per run; null for runs with no TEST rows."""
    return (
        runs_df.select("run_id", "model")
        .join(_test_metrics(results_df), "run_id", "left")
        .fillna({"test_rows": 0})
    )


def leaderboard(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Rank each study's models by accuracy, then F1, then name, using each model's latest evaluated run."""
    metrics_df = runs_df.select("study_id", "model", "run_id", "finished_at").join(
        _test_metrics(results_df), "run_id"
    )
    rank_window = Window.partitionBy("study_id").orderBy(
        F.round("accuracy", TIE_DECIMALS).desc(),
        F.round("f1", TIE_DECIMALS).desc(),
        "model",
    )
    return get_latest_finished_runs(metrics_df, ["study_id", "model"]).select(
        "study_id",
        "model",
        "run_id",
        "test_rows",
        "accuracy",
        "f1",
        F.row_number().over(rank_window).alias("place"),
    )


def confusion_matrices(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Build each run's TEST confusion matrix with class names, including zero-count cells."""
    cells_df = (
        runs_df.selectExpr(
            "run_id", "classes", "posexplode(classes) AS (label, species)"
        )
        .selectExpr(
            "run_id",
            "label",
            "species",
            "posexplode(classes) AS (prediction, predicted_species)",
        )
        .selectExpr(
            "run_id",
            "double(label)",
            "double(prediction)",
            "species",
            "predicted_species",
        )
    )
    counts_df = confusion_counts(filter_test_rows(results_df), ["run_id"])
    matrix_df = cells_df.join(
        counts_df, ["run_id", "label", "prediction"], "left"
    ).fillna({"row_count": 0})
    label_total = F.sum("row_count").over(Window.partitionBy("run_id", "label"))
    return matrix_df.withColumn("label_share", F.try_divide("row_count", label_total))


def accuracy_gaps(results_df: DataFrame) -> DataFrame:
    """Compute each run's TRAIN and TEST accuracy and the ``gap`` between them, an indicator of overfitting."""
    filters = {
        subset.lower(): is_evaluable() & (F.col("dataset_type") == subset)
        for subset in (TRAIN, TEST)
    }
    is_correct = F.col("label") == F.col("prediction")
    per_run_df = results_df.groupBy("run_id").agg(
        *(
            F.count_if(condition).alias(f"{subset}_rows")
            for subset, condition in filters.items()
        ),
        *(
            F.try_divide(
                F.count_if(condition & is_correct), F.count_if(condition)
            ).alias(f"{subset}_accuracy")
            for subset, condition in filters.items()
        ),
    )
    return per_run_df.withColumn(
        "gap", F.col("train_accuracy") - F.col("test_accuracy")
    )


def preview(results_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows per run, TRAIN first and then by sample ID, numbered in ``row_no``."""
    order_by = [F.col("dataset_type") != TRAIN, "sample_id"]
    preview_df = top_n_per_group(results_df, ["run_id"], order_by, n, "row_no")
    return preview_df.select("run_id", "row_no", *results_df.drop("run_id").columns)


def confident_errors(results_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-confidence TEST misclassifications per run, deduplicated by sample."""
    incorrect_df = filter_test_rows(results_df).filter(
        all_finite("label") & (F.col("label") != F.col("prediction"))
    )
    errors_df = (
        incorrect_df.withColumn(
            "confidence", element_or_null("probability", "prediction")
        )
        .select("run_id", "sample_id", "label", "prediction", "confidence")
        .filter(all_finite("confidence"))
        .dropDuplicates(["run_id", "sample_id"])
    )
    top_errors_df = top_n_per_group(
        errors_df, ["run_id"], [F.desc("confidence"), "sample_id"], n, "place"
    )
    return top_errors_df.select(
        "run_id", "place", "sample_id", "label", "prediction", "confidence"
    )


def with_class_names(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return one flat row per run and sample, mapping class indices to names (null for invalid indices)."""
    samples_df = (
        results_df.withColumn(
            "confidence", element_or_null("probability", "prediction")
        )
        .select(
            "run_id", "sample_id", "dataset_type", "label", "prediction", "confidence"
        )
        .distinct()
    )
    return lookup_join(
        samples_df, runs_df.select("run_id", "classes"), ["run_id"]
    ).select(
        "run_id",
        "sample_id",
        "dataset_type",
        element_or_null("classes", "label").alias("species"),
        element_or_null("classes", "prediction").alias("predicted_species"),
        finite_or_null("confidence").alias("confidence"),
    )
