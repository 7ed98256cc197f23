"""Schema inference, validation and loading for uploaded CSV files (``csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.operators.csv_lines import (
    get_file_headers,
    infer_column_types,
    validate_lines,
    count_verdicts,
)
from tepalkit.plans.ingest import load_job
from tepalkit.queries.inputs import export_flowers_csv, restore_uploads
from tepalkit.runtime import new_work_dir
from tepalkit.sources.csv_tables import read_csv
from tepalkit.sources.tables import read_table
from tepalkit.sources.uploads import LINE_END, upload_id
from tepalkit.task import FLOWERS


def csv_infer_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Return each uploaded file's column names and the narrowest type that fits each column's values."""
    return infer_column_types(read_table(spark, tables, "csv_lines"), "file_id")


def csv_reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the accepted and rejected lines in each uploaded file, with rejections broken down by reason."""
    lines_df = read_table(spark, tables, "csv_lines")
    return count_verdicts(
        validate_lines(
            lines_df, get_file_headers(lines_df, "file_id"), "file_id", FLOWERS
        ),
        "file_id",
    )


def csv_load_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Load the uploads into one typed table, quarantining invalid lines with a rejection reason."""
    typed_df = load_job(
        spark,
        restore_uploads(spark, tables),
        new_work_dir(spark, "load"),
        line_end=LINE_END,
    )
    return typed_df.select(
        upload_id("file").alias("file_id"), *FLOWERS.features, FLOWERS.target
    )


def csv_scan_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Read the flowers from CSV with a header row, inferring the schema from all values."""
    return read_csv(spark, export_flowers_csv(spark, tables), multi_line=True)
