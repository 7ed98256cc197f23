"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires 'update' output mode.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences so far share the same batch
    timestamp, which Spark logs and restores when it replays a batch. Duplicates can arrive arbitrarily
    late, so there is no watermark.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
