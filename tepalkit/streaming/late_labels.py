"""Maintain a confusion matrix from two streams: readings, and expert determinations (labels) that may be revised.

Either can arrive first and arbitrarily late, so a change log stores each flower's latest reading and determination.
When one is superseded, the flower's old matrix cell is decremented and its new cell is incremented. Each micro-batch
scans the log but shuffles and writes only the flowers present in that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.functions.numeric import all_finite
from tepalkit.models import Classifier
from tepalkit.operators.field_data import DETERMINATION_ORDER, READING_ORDER
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import persisted, run_concurrently
from tepalkit.sources.changelog import ChangeLog
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.tables import DETERMINATIONS_SCHEMA, READINGS_SCHEMA
from tepalkit.streaming.runner import AVAILABLE_NOW, TriggerConfig

MATRIX_SCHEMA = "species string, predicted_species string, flower_count bigint"

# Structs compare field by field, so the maximum is the latest event.
_EVENT = "struct<time timestamp_ntz, event_id bigint, species string>"
_FLOWER_SCHEMA = f"flower_id bigint, reading {_EVENT}, truth {_EVENT}"


def track_confusion(
    spark: SparkSession,
    model_path: str,
    readings_path: str,
    determinations_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish flower counts by true and predicted species to ``matrix`` after each micro-batch.

    A flower is counted once it has a scorable reading and its latest determination has a non-null
    species.
    """
    classifier = Classifier.load(spark, model_path)
    matrix_table = PublishedTable(spark, f"{output_path}/matrix", MATRIX_SCHEMA)
    changelog = ChangeLog(
        spark, f"{output_path}/flowers", _FLOWER_SCHEMA, _latest_events
    )

    readings_df = pace.parquet(spark, readings_path, READINGS_SCHEMA).filter(
        all_finite(*classifier.features)
    )
    predictions_df = _to_events(
        classifier.classify(readings_df),
        "reading",
        *READING_ORDER,
        classifier.predicted_column,
    )
    determinations_df = pace.parquet(spark, determinations_path, DETERMINATIONS_SCHEMA)
    labels_df = _to_events(determinations_df, "truth", *DETERMINATION_ORDER, "species")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with persisted(_latest_events(events)) as updates_df:
            previous_df = _latest_events(
                lookup_join(
                    changelog.unresolved(batch_id),
                    updates_df.select("flower_id"),
                    ["flower_id"],
                )
            )
            deltas_df = _confusion_deltas(
                _latest_events(previous_df.unionByName(updates_df)), 1
            ).union(_confusion_deltas(previous_df, -1))
            grouped = (
                matrix_table.read(before=batch_id)
                .union(deltas_df)
                .groupBy("species", "predicted_species")
            )
            counts_df = grouped.agg(F.sum("flower_count").alias("flower_count")).filter(
                "flower_count > 0"
            )
            run_concurrently(
                spark,
                lambda: changelog.append(updates_df, batch_id),
                lambda: matrix_table.publish(counts_df, batch_id),
            )

    pace.run(
        predictions_df.unionByName(labels_df, allowMissingColumns=True),
        output_path,
        process_batch,
    )
    return matrix_table.read()


def _to_events(df: DataFrame, event_col: str, *fields: str) -> DataFrame:
    return df.select("flower_id", F.struct(*fields).cast(_EVENT).alias(event_col))


def _latest_events(events: DataFrame) -> DataFrame:
    """Return each flower's latest reading and label. Aggregating before the shuffle avoids skew from hot keys."""
    return events.groupBy("flower_id").agg(
        F.max("reading").alias("reading"), F.max("truth").alias("truth")
    )


def _confusion_deltas(flowers_df: DataFrame, sign: int) -> DataFrame:
    matched_df = flowers_df.filter("reading IS NOT NULL AND truth.species IS NOT NULL")
    return matched_df.selectExpr(
        "truth.species",
        "reading.species AS predicted_species",
        f"{sign}L AS flower_count",
    )
