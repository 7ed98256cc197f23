"""Maintain a table of each flower's latest prediction, updated incrementally from loads of readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tepalkit.functions.numeric import all_finite
from tepalkit.models import Classifier
from tepalkit.operators.field_data import READING_ORDER
from tepalkit.operators.ordering import latest_per_key
from tepalkit.sources.changelog import ChangeLog
from tepalkit.sources.files import list_names
from tepalkit.sources.tables import replace_table

log = logging.getLogger(__name__)

SCHEMA = "flower_id bigint, received_at timestamp_ntz, reading_id bigint, predicted_species string, confidence double"


def write_monthly_loads(readings: DataFrame, loads_path: str) -> None:
    """Write readings partitioned by the month of ``received_at``; each partition is one load."""
    replace_table(
        readings.withColumn("month", F.date_format("received_at", "yyyy-MM")),
        loads_path,
        ["month"],
    )


def open_predictions_table(spark: SparkSession, table_path: str) -> ChangeLog:
    """Open the predictions changelog, whose ``read`` returns the prediction for each flower's latest reading."""
    return ChangeLog(
        spark,
        table_path,
        SCHEMA,
        lambda df: latest_per_key(df, ["flower_id"], READING_ORDER),
    )


def upsert_job(
    spark: SparkSession, model_path: str, loads_path: str, table_path: str
) -> DataFrame:
    """Score the new loads under ``loads_path`` and upsert each into the predictions table.

    A load is an immutable Parquet file or directory. It is appended as a delta, so the cost scales with its size. The
    table tracks merged loads, so an interrupted job resumes at the first missing one. Reads deduplicate to the latest
    reading per flower, so the result is unaffected by load order or replays.
    """
    classifier = Classifier.load(spark, model_path)
    table = open_predictions_table(spark, table_path)
    merged = table.committed()[1].get("loads", [])
    for load in list_names(spark, loads_path):
        if load in merged or load.startswith(("_", ".")):
            continue
        readings = spark.read.parquet(f"{loads_path}/{load}").filter(
            all_finite(*classifier.features)
        )
        table.append(
            classifier.classify(readings).to(StructType.fromDDL(SCHEMA)),
            len(merged),
            loads=[*merged, load],
        )
        merged.append(load)
        log.info("merged load %s into %s", load, table_path)
    return table.read()
