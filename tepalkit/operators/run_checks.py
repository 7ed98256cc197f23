"""Data quality checks on saved results, within a run and across the runs of a study.

See ``run_reports`` for the input schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import (
    element_or_null,
    finite_or_null,
    is_distribution,
    int_or_null,
)
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.metrics import is_evaluable, filter_test_rows
from tepalkit.operators.run_reports import with_class_names
from tepalkit.operators.splitting import TEST


def check_integrity(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Count duplicate rows, invalid labels and predictions, and inconsistent probabilities per run.

    Results are first aggregated by the few columns the checks need. None of these depend on the
    run's classes, so only the counts are joined to ``runs_df``.
    """
    check_cols = {
        "is_test": F.col("dataset_type") == TEST,
        "label": int_or_null("label"),
        "prediction": int_or_null("prediction"),
        "entries": F.when(is_distribution("probability"), F.size("probability")),
        "outdone": F.array_max("probability")
        > element_or_null("probability", "prediction"),
    }
    counts_df = (
        results_df.withColumns(check_cols)
        .groupBy("run_id", "sample_id", *check_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy("run_id", *check_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("samples"))
    )
    checked_df = (
        runs_df.selectExpr("run_id", "size(classes) AS k")
        .join(counts_df, "run_id", "left")
        .selectExpr(
            "*",
            "coalesce(label BETWEEN 0 AND k - 1, false) AS good_label",
            "coalesce(prediction BETWEEN 0 AND k - 1, false) AS good_prediction",
            "entries <=> k AS good_probability",
        )
    )
    per_run_df = checked_df.groupBy("run_id").agg(
        F.expr("sum(row_count) AS result_rows"),
        F.expr("sum(row_count - samples) AS repeated_rows"),
        F.expr("sum(row_count) FILTER (WHERE is_test) AS test_rows"),
        F.expr("sum(row_count) FILTER (WHERE NOT good_label) AS bad_label"),
        F.expr("sum(row_count) FILTER (WHERE NOT good_prediction) AS bad_prediction"),
        F.expr("sum(row_count) FILTER (WHERE NOT good_probability) AS bad_probability"),
        F.expr(
            "sum(row_count) FILTER (WHERE good_prediction AND good_probability AND outdone) AS not_likeliest"
        ),
    )
    return per_run_df.fillna(0)


def _count_sample_patterns(
    runs_df: DataFrame, results_df: DataFrame, *cols: Column
) -> DataFrame:
    """Count ``samples`` per study and ``pattern``, the array of a sample's ``cols`` values sorted by ``run_id``.

    This avoids a sample-level self-join when comparing runs. A pattern has at most one entry per
    run in the study, and there are few distinct patterns because runs mostly agree.
    """
    entries_df = results_df.select(
        "run_id", "sample_id", F.struct("run_id", *cols).alias("entry")
    )
    return (
        lookup_join(entries_df, runs_df.select("run_id", "study_id"), ["run_id"])
        .groupBy("study_id", "sample_id")
        .agg(F.sort_array(F.collect_set("entry")).alias("pattern"))
        .groupBy("study_id", "pattern")
        .agg(F.count("*").alias("samples"))
    )


def check_comparability(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Compare each run's samples, split, labels and class order with the first run of its study."""
    baselines_df = runs_df.groupBy("study_id").agg(
        F.min("run_id").alias("base_run_id"),
        F.min_by("classes", "run_id").alias("base_classes"),
    )
    run_pairs_df = runs_df.join(baselines_df, "study_id").selectExpr(
        "run_id", "base_run_id", "classes <=> base_classes AS same_classes"
    )
    counts_df = (
        _count_sample_patterns(
            runs_df,
            results_df,
            F.col("dataset_type"),
            finite_or_null("label").alias("label"),
        )
        .join(baselines_df, "study_id")
        .selectExpr(
            "samples",
            "if(pattern[0].run_id = base_run_id, pattern[0], NULL) AS base",
            "inline(pattern)",
        )
        .groupBy("run_id")
        .agg(
            F.expr("sum(samples) AS samples"),
            F.expr("sum(samples) FILTER (WHERE base IS NOT NULL) AS shared_samples"),
            F.expr(
                "sum(samples) FILTER (WHERE dataset_type != base.dataset_type) AS split_differs"
            ),
            F.expr("sum(samples) FILTER (WHERE label != base.label) AS label_differs"),
        )
    )
    base_samples = F.expr("max(if(run_id = base_run_id, samples, 0))").over(
        Window.partitionBy("base_run_id")
    )
    return (
        run_pairs_df.join(counts_df, "run_id", "left")
        .fillna(0)
        .withColumn("base_samples", base_samples)
        .filter("run_id != base_run_id")
        .selectExpr(
            "run_id",
            "base_run_id",
            "shared_samples",
            "samples - shared_samples AS only_here",
            "base_samples - shared_samples AS only_base",
            "split_differs",
            "label_differs",
            "same_classes",
        )
    )


def pairwise_disagreement(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """For each pair of runs in a study, count shared TEST samples that both, one or neither predicted correctly.

    Only the distinct correct/incorrect patterns are exploded into run pairs.
    """
    is_correct = (F.col("label") == F.col("prediction")).alias("right")
    patterns_df = _count_sample_patterns(
        runs_df, filter_test_rows(results_df).filter(is_evaluable()), is_correct
    )
    return (
        patterns_df.selectExpr("*", "posexplode(pattern) AS (position, b)")
        .selectExpr(
            "study_id", "samples", "b", "explode(slice(pattern, 1, position)) AS a"
        )
        .groupBy(
            "study_id",
            F.col("a.run_id").alias("run_a"),
            F.col("b.run_id").alias("run_b"),
        )
        .agg(
            F.expr("sum(if(a.right AND b.right, samples, 0)) AS both_right"),
            F.expr("sum(if(a.right AND NOT b.right, samples, 0)) AS only_a_right"),
            F.expr("sum(if(NOT a.right AND b.right, samples, 0)) AS only_b_right"),
            F.expr("sum(if(NOT a.right AND NOT b.right, samples, 0)) AS both_wrong"),
        )
    )


def unanimous_errors(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Find TEST samples where all runs of a study that scored them (at least two) predict the same wrong class.

    When different models agree on another class, the sample is likely mislabelled. Classes are compared by name
    because their indices may differ between runs. Every valid prediction counts, regardless of the label in its run;
    the sample's label comes from the first run that has one.
    """
    predictions_df = with_class_names(runs_df, filter_test_rows(results_df))
    return (
        lookup_join(predictions_df, runs_df.select("run_id", "study_id"), ["run_id"])
        .groupBy("study_id", "sample_id")
        .agg(
            F.expr(
                "min_by(species, run_id) FILTER (WHERE species IS NOT NULL) AS species"
            ),
            F.min("predicted_species").alias("predicted_species"),
            F.count("predicted_species").alias("run_count"),
            F.expr(
                "avg(confidence) FILTER (WHERE predicted_species IS NOT NULL) AS mean_confidence"
            ),
            (F.min("predicted_species") == F.max("predicted_species")).alias(
                "unanimous"
            ),
        )
        .filter("run_count > 1 AND unanimous AND predicted_species != species")
        .drop("unanimous")
    )
