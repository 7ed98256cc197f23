"""Streaming aggregates: training run metrics and checks of readings against the training range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.functions.numeric import all_finite, finite_or_null, explode_features
from tepalkit.operators.metrics import (
    METRICS_SCHEMA,
    class_counts,
    confusion_counts,
    weighted_metrics,
)
from tepalkit.operators.moments import Moments
from tepalkit.operators.validation import filter_usable_rows
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.tables import READINGS_SCHEMA, RUN_RESULTS_SCHEMA
from tepalkit.streaming.deliveries import deduplicate_stream
from tepalkit.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tepalkit.task import FLOWERS

RUN_METRICS_SCHEMA = (
    f"run_id bigint, dataset_type string, row_count bigint, {METRICS_SCHEMA}"
)
DAILY_STATS_SCHEMA = (
    "measured_on date, feature string, finite_count bigint, missing_count bigint, mean double, "
    "below_range bigint, above_range bigint"
)


def track_run_metrics(
    spark: SparkSession,
    results_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish ``metrics`` per run and dataset type after each micro-batch of scored rows.

    The streaming state holds only the confusion counts; all metrics are derived from them.
    """
    group_keys = ["run_id", "dataset_type"]
    metrics_table = PublishedTable(spark, f"{output_path}/metrics", RUN_METRICS_SCHEMA)

    def publish_metrics(confusion_df: DataFrame, batch_id: int) -> None:
        metrics_table.publish(
            weighted_metrics(class_counts(confusion_df, group_keys), group_keys),
            batch_id,
        )

    results = pace.parquet(spark, results_path, RUN_RESULTS_SCHEMA)
    pace.run(
        confusion_counts(results, group_keys),
        output_path,
        publish_metrics,
        mode="complete",
    )
    return metrics_table.read()


def check_daily_ranges(
    spark: SparkSession,
    flowers_path: str,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish ``days``: counts of values outside the training range, per measurement date and feature.

    Readings are deduplicated and aggregated by event date. Late data is always accepted, so daily totals are never final.
    """
    features = FLOWERS.features
    train_moments = Moments.of(
        filter_usable_rows(spark.read.parquet(flowers_path), FLOWERS), features
    )
    daily_table = PublishedTable(spark, f"{output_path}/days", DAILY_STATS_SCHEMA)
    readings = (
        pace.parquet(spark, readings_path, READINGS_SCHEMA)
        .dropna(subset="measured_at")
        .select(
            "reading_id",
            F.col("measured_at").cast("date").alias("measured_on"),
            *features,
        )
    )

    def merge_daily_stats(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = daily_table.read(before=batch_id).unionByName(
            _per_value_stats(batch_df, features, train_moments)
        )
        totals_df = partials_df.groupBy("measured_on", "feature").agg(
            F.sum("finite_count").alias("finite_count"),
            F.sum("missing_count").alias("missing_count"),
            F.try_divide(
                F.sum(F.col("mean") * F.col("finite_count")), F.sum("finite_count")
            ).alias("mean"),
            F.sum("below_range").alias("below_range"),
            F.sum("above_range").alias("above_range"),
        )
        daily_table.publish(totals_df, batch_id)

    pace.run(
        deduplicate_stream(readings),
        output_path,
        merge_daily_stats,
        mode="update",
        large_state=True,
    )
    return daily_table.read()


def _per_value_stats(
    readings: DataFrame, features: Sequence[str], train_moments: Moments
) -> DataFrame:
    """Return one partial aggregate row per feature value, matching the daily stats schema."""

    def build_stat_columns(feature: str) -> dict[str, Column]:
        index = features.index(feature)
        value = finite_or_null(feature)
        is_comparable = all_finite(feature) & F.lit(train_moments.count > 0)
        return {
            "finite_count": all_finite(feature).cast("bigint"),
            "missing_count": (~all_finite(feature)).cast("bigint"),
            "mean": value,
            "below_range": (
                is_comparable & (value < float(train_moments.minimum[index]))
            ).cast("bigint"),
            "above_range": (
                is_comparable & (value > float(train_moments.maximum[index]))
            ).cast("bigint"),
        }

    return readings.select(
        "measured_on", explode_features(features, build_stat_columns)
    )
