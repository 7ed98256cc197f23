"""Store, publish, export and report on the scored rows of training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.operators.ensembles import member_accuracies, soft_votes
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.run_reports import (
    get_latest_finished_runs,
    metrics_per_run,
    with_class_names,
)
from tepalkit.sources.csv_tables import read_csv, write_csv
from tepalkit.sources.tables import (
    RUN_RESULTS_SCHEMA,
    replace_partitions,
    replace_table,
)


def store_by_run(results: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the scored rows as Parquet, partitioned by ``run_id``."""
    results.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("run_id").parquet(path)


def report_job(
    spark: SparkSession, runs_path: str, results_path: str, output_path: str
) -> DataFrame:
    """Write the TEST metrics of every run to ``<output_path>/metrics``, overwriting any previous output."""
    results = spark.read.schema(RUN_RESULTS_SCHEMA).parquet(results_path)
    return replace_table(
        metrics_per_run(spark.read.parquet(runs_path), results),
        f"{output_path}/metrics",
    )


def ensemble_job(
    spark: SparkSession, runs_path: str, results_path: str, output_path: str
) -> DataFrame:
    """Average the TEST probabilities of each study's models into one prediction per sample.

    Writes ``predictions``, partitioned by study, and ``members``, which compares each model's accuracy with the
    ensemble's. Both tables are overwritten.
    """
    votes = soft_votes(
        spark.read.parquet(runs_path),
        spark.read.schema(RUN_RESULTS_SCHEMA).parquet(results_path),
    )
    predictions = replace_table(votes, f"{output_path}/predictions", ["study_id"])
    replace_table(member_accuracies(predictions), f"{output_path}/members")
    return predictions.drop("members")


def export_job(
    spark: SparkSession, runs_path: str, results_path: str, output_path: str
) -> DataFrame:
    """Export results with class names as CSV with a header, then read back and return the export.

    Overwrites ``<output_path>/export``, partitioned by ``run_id``.
    """
    df = with_class_names(
        spark.read.parquet(runs_path),
        spark.read.schema(RUN_RESULTS_SCHEMA).parquet(results_path),
    )
    export_path = f"{output_path}/export"
    write_csv(df, export_path, ["run_id"])
    return read_csv(spark, export_path, df.schema, multi_line=True).select(*df.columns)


def publish_job(
    spark: SparkSession, runs_path: str, results_path: str, output_path: str
) -> DataFrame:
    """Publish the results of the latest finished run, in one partition per study and model.

    Publishing runs sequentially would leave only the latest in each partition, so only that run is
    written. Spark stages the new files and replaces each partition as a whole, so an interrupted write
    never mixes two runs, and partitions without a finished run stay untouched. Returns the rows of
    all partitions.
    """
    results = spark.read.schema(RUN_RESULTS_SCHEMA).parquet(results_path)
    runs = spark.read.parquet(runs_path).select(
        "study_id", "model", "run_id", "finished_at"
    )
    latest_runs = get_latest_finished_runs(runs, ["study_id", "model"]).drop(
        "finished_at"
    )
    latest_results = lookup_join(results, latest_runs, ["run_id"]).select(
        "study_id", "model", *results.columns
    )

    replace_partitions(
        latest_results.withColumn("results", _folder_name()), output_path, "results"
    )
    # Dynamic partition overwrite skips runs with no rows, so clear their partitions explicitly.
    empty_runs = latest_runs.join(
        results.select("run_id").distinct(), "run_id", "left_anti"
    )
    for (partition,) in empty_runs.select(_folder_name()).toLocalIterator():
        latest_results.filter(F.lit(False)).write.mode("overwrite").parquet(
            f"{output_path}/results={partition}"
        )
    return (
        spark.read.schema(latest_results.schema)
        .parquet(output_path)
        .select(*latest_results.columns)
    )


def _folder_name() -> Column:
    """Build the partition value ``study-<id>-<model>``, hashing model names that are not filesystem-safe."""
    model = F.col("model")
    safe_name = F.when(model.rlike(r"\A[a-z0-9_]{1,32}\z"), model).otherwise(
        F.sha1(model)
    )
    return F.concat_ws("-", F.lit("study"), "study_id", safe_name)
