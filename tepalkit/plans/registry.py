"""Register newly tuned models in the ``runs`` and ``run_results`` tables that the analysis jobs read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tepalkit.errors import InputError
from tepalkit.plans.reports import read_report
from tepalkit.runtime import map_concurrently, digest, local_frame
from tepalkit.sources.files import is_file, list_names
from tepalkit.sources.tables import RUNS_SCHEMA, replace_partitions, table_path

RUN_ID_DIGITS = 12


def registration_job(
    spark: SparkSession, study_path: str, tables_path: str, study_id: int = 1
) -> DataFrame:
    """Register the finished models of a tuning or comparison job under ``tables_path``, and return their runs.

    Confusion matrices, ROC curves, leaderboards and retraining then include them like any other run.
    The run id is a hash of the study, model and finish time, so registration is idempotent, while a
    retuned model becomes a new run.
    """
    paths = (f"{study_path}/{name}" for name in list_names(spark, study_path))
    reports = {
        path: read_report(spark, path) for path in paths if not is_file(spark, path)
    }
    finished_dirs = [
        path for path, report in reports.items() if "finished_at" in report
    ]
    if not finished_dirs:
        raise InputError(f"no finished model in {study_path}")

    def write_results(run_dir: str) -> tuple:
        report = reports[run_dir]
        scored_df = spark.read.parquet(f"{run_dir}/results")
        run_id = int(
            digest([study_id, report["model"], report["finished_at"]])[:RUN_ID_DIGITS],
            16,
        )
        value_cols = [name for name in scored_df.columns if name != report["key"]]
        id_cols = F.lit(run_id).alias("run_id"), _sample_id(
            scored_df, report["key"]
        ).alias("sample_id")
        replace_partitions(
            scored_df.select(*id_cols, *value_cols),
            table_path(tables_path, "run_results"),
            "run_id",
        )
        finished_at = datetime.fromisoformat(report["finished_at"]).replace(tzinfo=None)
        return (
            run_id,
            study_id,
            report["model"],
            finished_at,
            report["classes"],
            report["settings"],
        )

    # Write results first, so a run never appears in ``runs`` without them.
    runs = local_frame(
        spark, map_concurrently(spark, write_results, finished_dirs), RUNS_SCHEMA
    )
    replace_partitions(runs, table_path(tables_path, "runs"), "run_id")
    return runs


def _sample_id(scored_df: DataFrame, key: str) -> Column:
    """Return the key as a bigint if it has an integral type, otherwise its hash."""
    return (
        F.col(key).cast("bigint")
        if isinstance(scored_df.schema[key].dataType, IntegralType)
        else F.xxhash64(key)
    )
