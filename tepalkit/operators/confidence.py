"""Quality metrics for predicted probabilities: log loss, Brier score and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import element_or_null, is_distribution
from tepalkit.operators.metrics import is_evaluable

# Probabilities are clipped to this minimum because trees often predict 0, which would make the log loss infinite.
MIN_PROBABILITY = 1e-15


def probability_scores(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean ``log_loss`` and ``brier_score`` per group; lower is better for both.

    Only rows whose probabilities form a valid distribution with an entry for their label are included.
    ``rated_rows`` is the number of such rows.
    """
    valid_df = scored_df.filter(is_distribution("probability")).withColumn(
        "own", element_or_null("probability", "label")
    )
    sum_of_squares = F.aggregate("probability", F.lit(0.0), lambda acc, p: acc + p * p)
    return (
        valid_df.dropna(subset="own")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rated_rows"),
            F.avg(-F.log(F.greatest("own", F.lit(MIN_PROBABILITY)))).alias("log_loss"),
            F.avg(sum_of_squares - 2 * F.col("own") + 1).alias("brier_score"),
        )
    )


def calibration(scored_df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute ``mean_confidence`` and ``accuracy`` per group and ``confidence_bin`` (zero-based, equal-width).

    The two values are close for a well-calibrated model. Empty bins are omitted.
    """
    confidence = element_or_null("probability", "prediction")
    confidence_bin = F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int")
    return (
        scored_df.filter(is_evaluable() & confidence.between(0, 1))
        .groupBy(*keys, confidence_bin.alias("confidence_bin"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(confidence).alias("mean_confidence"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias(
                "accuracy"
            ),
        )
    )
