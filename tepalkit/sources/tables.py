"""Parquet tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tepalkit.task import MEASUREMENTS

_MEASUREMENTS = ", ".join(f"{name} double" for name in MEASUREMENTS)

FLOWERS_SCHEMA = f"flower_id bigint, {_MEASUREMENTS}, species string"
READINGS_SCHEMA = (
    f"reading_id bigint, flower_id bigint, {_MEASUREMENTS}, site_id bigint, "
    "measured_at timestamp_ntz, received_at timestamp_ntz"
)
DETERMINATIONS_SCHEMA = "determination_id bigint, flower_id bigint, species string, determined_at timestamp_ntz"
RUNS_SCHEMA = (
    "run_id bigint, study_id bigint, model string, finished_at timestamp_ntz, classes array<string>, "
    "params struct<reg_param double, elastic_net double, max_depth int, impurity string, min_leaf_rows int, "
    "num_trees int, subsampling_rate double, smoothing double, hidden_layers array<int>>"
)
RUN_RESULTS_SCHEMA = (
    f"run_id bigint, sample_id bigint, {_MEASUREMENTS}, label double, prediction double, "
    "probability array<double>, dataset_type string"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(base_dir, name))


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting everything at ``path``, and read the table back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``rows``; each is staged and then swapped in as a whole."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_col).parquet(path)
