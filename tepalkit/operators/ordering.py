"""Order-dependent operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array
from tepalkit.operators.joins import null_safe_join
from tepalkit.runtime import checkpoint, shuffle_partitions, new_work_dir
from tepalkit.sources.tables import replace_table

SAMPLES_PER_BUCKET = 30


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a 0-based row index in the given order, using a distributed sort and per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, rows_before = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before - first_id
        rows_before += row_count
    # Use an array because a Spark map lookup is a linear scan for every row.
    partition_offsets = constant_array(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)], "bigint"
    )
    row_index = F.col("_id") + partition_offsets[F.col("_part")]
    return sorted_df.select(*df.columns, row_index.alias(index_col))


def running_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_exprs: dict[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Compute counts per group and distinct value of ``value_col``, with running totals in value order.

    ``count_exprs`` maps output names to count aggregates. The result contains ``<name>`` (count at the
    value), ``<name>_so_far`` (inclusive running total), ``<name>_total`` (group total) and
    ``next_<value_col>`` (next value in the group). Values must be finite.

    The per-value counts are materialized and split into range buckets of roughly equal size. Running
    totals are computed within each bucket, then offset by the totals of the preceding buckets.
    Bucket boundaries only affect load balancing; the result is always exact.
    """
    sort_order, first_value = (F.desc, F.max) if descending else (F.asc, F.min)
    counts_df = df.groupBy(*keys, value_col).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    counts_df = replace_table(counts_df, new_work_dir(df.sparkSession, "counts"))
    counts_df = Bucketizer(
        splits=_sample_bucket_boundaries(counts_df, value_col),
        inputCol=value_col,
        outputCol="_band",
    ).transform(counts_df)

    group_window = Window.partitionBy(*keys)
    across_buckets = group_window.orderBy(sort_order("_band"))
    buckets_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(
            first_value(value_col).alias("_start"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .select(
            *keys,
            "_band",
            F.lead("_start").over(across_buckets).alias("_next_start"),
            *(
                (F.sum(name).over(across_buckets) - F.col(name)).alias(f"{name}_before")
                for name in count_exprs
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_exprs
            ),
        )
    )

    within_bucket = Window.partitionBy(*keys, "_band").orderBy(sort_order(value_col))
    cumulative_window = within_bucket.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts_df = counts_df.select(
        "*",
        F.lead(value_col).over(within_bucket).alias("_next_in_band"),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_in_band")
            for name in count_exprs
        ),
    )
    return null_safe_join(counts_df, buckets_df, [*keys, "_band"]).selectExpr(
        *keys,
        value_col,
        f"coalesce(_next_in_band, _next_start) AS next_{value_col}",
        *count_exprs,
        *(f"{name}_before + {name}_in_band AS {name}_so_far" for name in count_exprs),
        *(f"{name}_total" for name in count_exprs),
    )


def _sample_bucket_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Estimate equal-frequency bucket boundaries from a sample sized by partition count, not data volume."""
    num_buckets = 2 * shuffle_partitions(df.sparkSession)
    fraction = min(1.0, num_buckets * SAMPLES_PER_BUCKET / max(df.count(), 1))
    sample = np.sort(df.select(value_col).sample(fraction, seed=0).toArrow()[value_col])
    boundaries = np.unique(sample[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]).tolist()
    return [-math.inf, *(boundaries or [0.0]), math.inf]
