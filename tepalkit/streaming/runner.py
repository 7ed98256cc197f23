"""Read file stream sources and run streaming queries in micro-batches."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tepalkit.runtime import default_settings
from tepalkit.sources.files import is_file, list_names

BATCH_BYTES_PER_CORE = 256 << 20

# For state keyed by reading or flower: store it on executor disks instead of the JVM heap, use
# changelog checkpointing, and disable row count tracking to avoid an extra lookup on each write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as '1 minute' the query keeps running; without one it processes the
    available data and stops. A backlog is split into batches of ``files_per_batch`` files, or by
    default a size scaled to the cluster, to limit reprocessing after a restart.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips files whose timestamp is more than a week older than the newest file's.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )

    def parquet(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        if is_file(spark, path):
            # File stream sources only accept directories and glob patterns.
            directory, filename = posixpath.split(path)
            path = posixpath.join(directory, f"{{{filename}}}")
        return self.reader(spark).schema(schema).parquet(path)

    def run(
        self,
        stream_df: DataFrame,
        output_path: str,
        on_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        large_state: bool = False,
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        with default_settings(
            stream_df.sparkSession, LARGE_STATE_SETTINGS if large_state else {}
        ):
            query = writer.option(
                "checkpointLocation", f"{output_path}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all ``batch=<n>`` partitions written by a stream; the result is empty if none exist yet."""
    return (
        spark.read.schema(schema)
        .parquet(*([path] if list_names(spark, path) else []))
        .drop("batch")
    )
