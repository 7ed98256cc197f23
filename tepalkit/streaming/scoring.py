"""Score a stream of readings with exactly-once semantics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tepalkit.functions.numeric import all_finite
from tepalkit.models import Classifier
from tepalkit.operators.field_data import READING_IDS
from tepalkit.operators.validation import require_columns
from tepalkit.runtime import persisted
from tepalkit.sources.tables import READINGS_SCHEMA, replace_table
from tepalkit.streaming.deliveries import deduplicate_stream
from tepalkit.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_batches

log = logging.getLogger(__name__)


def score_readings(
    spark: SparkSession,
    model_path: str,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new reading to ``predictions`` or ``unscorable``, and return all predictions."""
    classifier = Classifier.load(spark, model_path)
    readings = pace.parquet(spark, readings_path, READINGS_SCHEMA)
    require_columns(readings, classifier.features)
    output_columns = [*READING_IDS, classifier.predicted_column, "confidence"]

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_scorable = all_finite(*classifier.features)
        with persisted(batch_df):
            predictions_df = classifier.classify(batch_df.filter(is_scorable)).select(
                *output_columns
            )
            replace_table(predictions_df, f"{output_path}/predictions/batch={batch_id}")
            unscorable_df = replace_table(
                batch_df.filter(~is_scorable),
                f"{output_path}/unscorable/batch={batch_id}",
            )
        log.info(
            "batch %d: set aside %d readings that cannot be scored",
            batch_id,
            unscorable_df.count(),
        )

    deduplicated_df = deduplicate_stream(
        readings.select(*READING_IDS, *classifier.features)
    )
    pace.run(deduplicated_df, output_path, score_batch, mode="update", large_state=True)
    schema = f"reading_id bigint, flower_id bigint, {classifier.predicted_column} string, confidence double"
    return read_batches(spark, f"{output_path}/predictions", schema)
