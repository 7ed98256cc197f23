"""One-vs-rest ROC curves and AUC, either exact (bucketed running counts) or approximate (quantile sketches)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array, all_finite
from tepalkit.operators.ordering import running_counts
from tepalkit.runtime import shuffle_partitions

# Sketches estimate each rate to within 1 / (2 * QUANTILES) + 1 / SKETCH_ACCURACY, regardless of
# the score distribution. That is 0.0015 on either axis of a curve, and twice that for the AUC.
SKETCH_ACCURACY = 2000
QUANTILES = 500
CURVE_INTERVALS = 100

# For each negative, count the positives with a higher score plus half of those with the same score.
_AUC_SQL = """try_divide(
    sum(negatives * (positives_so_far - positives / 2)), double(sum(positives)) * sum(negatives)
)"""


def one_vs_rest_cases(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode labelled rows into one row per finite probability: ``class_index``, ``score``, ``positive``."""
    exploded_df = scored_df.filter(all_finite("label")).select(
        *keys, "label", F.posexplode("probability").alias("class_index", "score")
    )
    # Adding zero normalizes -0.0 to 0.0; sketches would otherwise treat them as distinct.
    return exploded_df.filter(all_finite("score")).selectExpr(
        *keys, "class_index", "score + 0D AS score", "label = class_index AS positive"
    )


def _cumulative_score_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_exprs = {
        "positives": F.count_if("positive"),
        "negatives": F.count_if(~F.col("positive")),
        "points": F.lit(1),
    }
    return running_counts(
        one_vs_rest_cases(scored_df, keys),
        [*keys, "class_index"],
        "score",
        count_exprs,
        descending=True,
    )


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve per group and class, with one point per distinct score, highest first."""
    return _cumulative_score_counts(scored_df, keys).selectExpr(
        *keys,
        "class_index",
        "points_so_far AS point_no",
        "score AS threshold",
        "positives_so_far AS true_positives",
        "negatives_so_far AS false_positives",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def roc_areas(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per group and class; null unless there are both positives and negatives."""
    return (
        _cumulative_score_counts(scored_df, keys)
        .groupBy(*keys, "class_index")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.expr(f"{_AUC_SQL} AS auc"),
        )
    )


def _weighted_score_quantiles(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the scores of each group and class as a bounded number of weighted quantiles.

    Positives and negatives are sketched separately. Each quantile's weight, in ``positives`` or
    ``negatives``, is ``QUANTILES`` times the number of cases it represents. Input partitions are
    sharded so that no single task has to merge all sketches of a large group.
    """
    num_shards = math.isqrt(shuffle_partitions(scored_df.sparkSession))
    percentiles = constant_array(
        [(i + 0.5) / QUANTILES for i in range(QUANTILES)], "double"
    )
    return (
        one_vs_rest_cases(scored_df, keys)
        .withColumn("_shard", F.spark_partition_id() % num_shards)
        .groupBy(*keys, "class_index", "positive", "_shard")
        .agg(
            F.count("*").alias("cases"),
            F.percentile_approx("score", percentiles, SKETCH_ACCURACY).alias("scores"),
        )
        .selectExpr(
            *keys,
            "class_index",
            "explode(scores) AS score",
            "if(positive, cases, 0L) AS positives",
            "if(positive, 0L, cases) AS negatives",
        )
    )


def approximate_roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``tpr`` at each 1% step of ``fpr``, in a single pass that shuffles only sketches."""
    curve_window = Window.partitionBy(*keys, "class_index")

    def cumulative_rate(name: str) -> Column:
        return F.try_divide(
            F.sum(name).over(curve_window.orderBy(F.desc("score"))),
            F.sum(name).over(curve_window),
        )

    rates_df = (
        _weighted_score_quantiles(scored_df, keys)
        .withColumns(
            {"tpr": cumulative_rate("positives"), "fpr": cumulative_rate("negatives")}
        )
        .dropna(subset=["tpr", "fpr"])
        .groupBy(
            *keys,
            "class_index",
            F.ceil(F.col("fpr") * CURVE_INTERVALS).cast("int").alias("first_point"),
        )
        .agg(F.max("tpr").alias("tpr"))
    )
    # Forward-fill the TPR between observed points, using 0 before the first one.
    point_window = curve_window.orderBy("first_point")
    start = F.when(F.row_number().over(point_window) == 1, 0).otherwise(
        F.col("first_point")
    )
    end = F.lead("first_point", default=CURVE_INTERVALS + 1).over(point_window) - 1
    return (
        rates_df.withColumn("points", F.sequence(start, end))
        .withColumn("point_no", F.explode("points"))
        .selectExpr(
            *keys,
            "class_index",
            "point_no",
            f"point_no / {CURVE_INTERVALS} AS fpr",
            "if(point_no < first_point, 0D, tpr) AS tpr",
        )
    )


def approximate_roc_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's mean per-class AUC (``macro_auc``) and pooled AUC (``micro_auc``)."""
    # Emit each quantile twice: for its own class, and under a null class for the micro-average.
    points_df = (
        _weighted_score_quantiles(scored_df, keys)
        .withColumn("class_index", F.expr("explode(array(class_index, NULL))"))
        .groupBy(*keys, "class_index", "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    cumulative_window = Window.partitionBy(*keys, "class_index").orderBy(
        F.desc("score")
    )
    auc_df = (
        points_df.withColumn(
            "positives_so_far", F.sum("positives").over(cumulative_window)
        )
        .groupBy(*keys, "class_index")
        .agg(
            F.expr(f"sum(positives + negatives) div {QUANTILES} AS cases"),
            F.expr(f"{_AUC_SQL} AS auc"),
        )
    )
    return auc_df.groupBy(*keys).agg(
        F.max("cases").alias("cases"),
        F.expr("count(auc) FILTER (WHERE class_index IS NOT NULL) AS rated_classes"),
        F.expr("avg(auc) FILTER (WHERE class_index IS NOT NULL) AS macro_auc"),
        F.expr("max(auc) FILTER (WHERE class_index IS NULL) AS micro_auc"),
    )
