"""Classification metrics for any number of groups, all derived from one table of confusion matrix counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import all_finite
from tepalkit.operators.splitting import TEST

METRICS = ("accuracy", "f1", "weighted_precision", "weighted_recall")
METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)

# Scores that match to this many decimal places are tied, since further digits depend on summation order.
TIE_DECIMALS = 9


def is_evaluable() -> Column:
    """Return a condition that is true when both ``label`` and ``prediction`` are finite."""
    return all_finite("label", "prediction")


def filter_test_rows(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(F.col("dataset_type") == TEST)


def confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per group, ``label`` and ``prediction``. This is the only step that scans every row."""
    return (
        scored_df.filter(is_evaluable())
        .groupBy(*keys, "label", "prediction")
        .agg(F.count("*").alias("row_count"))
    )


def class_counts(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``labelled`` (support), ``predicted`` and ``correct`` (true positives) per group and ``class_label``."""
    stacked_df = confusion_df.selectExpr(
        *keys,
        """stack(2,
            label, row_count, 0L, if(label = prediction, row_count, 0L),
            prediction, 0L, row_count, 0L
        ) AS (class_label, labelled, predicted, correct)""",
    )
    totals = (F.sum(name).alias(name) for name in ("labelled", "predicted", "correct"))
    return stacked_df.groupBy(*keys, "class_label").agg(*totals)


def class_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``class_precision``, ``class_recall`` and ``f1`` to the class counts, using 0 where undefined."""
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct, predicted), 0D) AS class_precision",
        "coalesce(try_divide(correct, labelled), 0D) AS class_recall",
        "coalesce(try_divide(2 * correct, labelled + predicted), 0D) AS f1",
    )


def weighted_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and support-weighted F1, precision and recall per group."""
    return (
        class_metrics(counts_df)
        .groupBy(*keys)
        .agg(
            F.expr("sum(labelled) AS row_count"),
            F.expr("sum(correct) / sum(labelled) AS accuracy"),
            F.expr("sum(labelled * f1) / sum(labelled) AS f1"),
            F.expr(
                "sum(labelled * class_precision) / sum(labelled) AS weighted_precision"
            ),
            F.expr("sum(correct) / sum(labelled) AS weighted_recall"),
        )
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``weighted_metrics`` from scored rows in a single pass."""
    return weighted_metrics(class_counts(confusion_counts(scored_df, keys), keys), keys)
