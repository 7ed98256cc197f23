"""Analysis and maintenance of saved training results (``runs`` and ``run_results``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.operators import bootstrap, confidence, roc, run_checks, run_reports
from tepalkit.operators.metrics import (
    class_counts,
    class_metrics,
    confusion_counts,
    filter_test_rows,
)
from tepalkit.plans.saved_results import (
    ensemble_job,
    export_job,
    publish_job,
    report_job,
    store_by_run,
)
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import read_table, table_path

BY_RUN = ("run_id",)


def _read_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "runs")


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_results")


def saved_results_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write results partitioned by run, then report each run's TEST metrics from those partitions."""
    work_dir = new_work_dir(spark, "results-report")
    store_by_run(_results(spark, tables), f"{work_dir}/results")
    return report_job(
        spark, table_path(tables, "runs"), f"{work_dir}/results", f"{work_dir}/report"
    )


def results_overwrite_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the latest results per study and model, with each rerun overwriting its own partition."""
    runs_path = table_path(tables, "runs")
    results_path = table_path(tables, "run_results")
    return publish_job(spark, runs_path, results_path, new_work_dir(spark, "latest"))


def results_export_named(spark: SparkSession, tables: str) -> DataFrame:
    """Export results as flat CSV, replacing label indices with species names."""
    runs_path = table_path(tables, "runs")
    results_path = table_path(tables, "run_results")
    return export_job(spark, runs_path, results_path, new_work_dir(spark, "export"))


def results_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 20 scored rows of each run."""
    return run_reports.preview(_results(spark, tables))


def results_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, invalid and internally inconsistent result rows per run."""
    return run_checks.check_integrity(
        _read_runs(spark, tables), _results(spark, tables)
    )


def runs_comparable_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check that a study's runs share the same samples, split and labels, as required for a fair comparison."""
    return run_checks.check_comparability(
        _read_runs(spark, tables), _results(spark, tables)
    )


def model_pair_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the overlap in misclassified samples for each pair of runs in a study."""
    return run_checks.pairwise_disagreement(
        _read_runs(spark, tables), _results(spark, tables)
    )


def per_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TEST precision, recall and F1 per run and class."""
    return class_metrics(
        class_counts(
            confusion_counts(filter_test_rows(_results(spark, tables)), BY_RUN), BY_RUN
        )
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each run's TEST confusion matrix, including species names and zero-count cells."""
    return run_reports.confusion_matrices(
        _read_runs(spark, tables), _results(spark, tables)
    )


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the models in each study by TEST accuracy and F1."""
    return run_reports.leaderboard(_read_runs(spark, tables), _results(spark, tables))


def train_test_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TRAIN accuracy minus TEST accuracy for each run."""
    return run_reports.accuracy_gaps(_results(spark, tables))


def most_confident_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's 20 highest-confidence TEST misclassifications."""
    return run_reports.confident_errors(_results(spark, tables))


def suspected_mislabels(spark: SparkSession, tables: str) -> DataFrame:
    """Flag TEST samples for expert review when all runs in a study agree on a species other than the label."""
    return run_checks.unanimous_errors(
        _read_runs(spark, tables), _results(spark, tables)
    )


def run_probability_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's TEST log loss and Brier score to distinguish models that tie on accuracy."""
    return confidence.probability_scores(
        filter_test_rows(_results(spark, tables)), BY_RUN
    )


def confidence_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's TEST accuracy in ten equal-width confidence bins."""
    return confidence.calibration(filter_test_rows(_results(spark, tables)), BY_RUN)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve per run and class."""
    return roc.roc_points(filter_test_rows(_results(spark, tables)), BY_RUN)


def roc_curve_thinned(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each ROC curve with 101 points so it can be plotted regardless of the row count."""
    return roc.approximate_roc_points(filter_test_rows(_results(spark, tables)), BY_RUN)


def auc_one_vs_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per run and class."""
    return roc.roc_areas(filter_test_rows(_results(spark, tables)), BY_RUN)


def auc_run_summary_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each run's macro- and micro-averaged ROC AUC in a single pass."""
    return roc.approximate_roc_summary(
        filter_test_rows(_results(spark, tables)), BY_RUN
    )


def run_score_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's TEST accuracy and F1.

    The intervals indicate how reliable a ranking based on a single split is.
    """
    intervals = bootstrap.score_intervals(
        filter_test_rows(_results(spark, tables)), BY_RUN
    )
    return intervals.withColumnRenamed("row_count", "test_rows")


def study_ensemble_job(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each TEST sample by averaging the class probabilities of its study's models (soft voting)."""
    input_paths = (table_path(tables, name) for name in ("runs", "run_results"))
    return ensemble_job(spark, *input_paths, new_work_dir(spark, "ensemble"))
