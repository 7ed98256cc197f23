"""Operators for field readings and the expert determinations (ground truth labels) that arrive later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import all_finite
from tepalkit.operators.ordering import latest_per_key
from tepalkit.operators.validation import require_columns

READING_IDS = ("reading_id", "flower_id")

# Sort keys for selecting a flower's latest reading or determination.
READING_ORDER = ("received_at", "reading_id")
DETERMINATION_ORDER = ("determined_at", "determination_id")


def deduplicate_readings(
    readings_df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = READING_IDS,
) -> DataFrame:
    """Select ``id_cols`` and ``features``, dropping duplicates from repeated deliveries."""
    require_columns(readings_df, features, id_cols)
    return readings_df.select(*id_cols, *features).distinct()


def get_latest_readings(
    readings_df: DataFrame, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return each flower's latest reading among those whose features are all finite."""
    require_columns(readings_df, features, ["flower_id", *READING_ORDER, *extra_cols])
    valid_df = readings_df.filter(all_finite(*features)).select(
        "flower_id", *READING_ORDER, *extra_cols, *features
    )
    return latest_per_key(valid_df, ["flower_id"], READING_ORDER)


def get_latest_ground_truth(determinations_df: DataFrame) -> DataFrame:
    """Return the ``species`` from each flower's latest determination, even if it is null (inconclusive)."""
    df = determinations_df.select("flower_id", *DETERMINATION_ORDER, "species")
    return latest_per_key(df, ["flower_id"], DETERMINATION_ORDER).select(
        "flower_id", "species"
    )


def merge_feedback(
    flowers_df: DataFrame,
    readings_df: DataFrame,
    determinations_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Merge features and labels into one row per flower in ``flowers_df`` or ``readings_df``.

    Features come from ``flowers_df`` if they are all finite, falling back to the latest valid reading. The latest
    determination overrides the original ``species``, even if it is null (inconclusive).
    """
    is_complete = all_finite(*features).alias("complete")
    base_df = flowers_df.select(
        "flower_id", is_complete, F.lit(True).alias("own"), *features, "species"
    )
    fallback_df = readings_df.select(
        "flower_id", is_complete, F.lit(False).alias("own"), *features, *READING_ORDER
    )
    merged = base_df.unionByName(fallback_df, allowMissingColumns=True).groupBy(
        "flower_id"
    )
    preferred_record = F.max(F.struct("complete", "own", *READING_ORDER, *features))
    merged = merged.agg(preferred_record.alias("best"), F.max("species").alias("label"))
    ground_truth_df = get_latest_ground_truth(determinations_df).withColumn(
        "determined", F.lit(True)
    )
    return merged.join(ground_truth_df, "flower_id", "left").selectExpr(
        "flower_id",
        *(f"best.{name}" for name in features),
        "if(determined, species, label) AS species",
    )


def accuracy_by(
    predictions_df: DataFrame, determinations_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute counts and accuracy per group against the ground truth. Expects one ``predicted_species`` per flower."""
    return (
        predictions_df.join(
            get_latest_ground_truth(determinations_df), "flower_id", "left"
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("scored"),
            F.count("species").alias("judged"),
            F.expr("count_if(species = predicted_species) AS correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "judged"))
    )
