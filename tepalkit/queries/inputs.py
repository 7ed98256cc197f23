"""Input helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import BAYES
from tepalkit.operators.examples import Examples
from tepalkit.operators.splitting import BY_ID, TRAIN, Split
from tepalkit.operators.validation import filter_usable_rows
from tepalkit.plans.deployment import training_job
from tepalkit.runtime import new_work_dir
from tepalkit.sources.csv_tables import write_csv
from tepalkit.sources.tables import read_table, table_path
from tepalkit.sources.uploads import write_uploads
from tepalkit.task import FLOWERS


def usable_flowers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the flowers with a non-null species and four finite measurements."""
    return filter_usable_rows(read_table(spark, tables, "flowers"), FLOWERS).select(
        *FLOWERS.columns
    )


def train_flowers(spark: SparkSession, tables: str) -> DataFrame:
    return BY_ID.assign(usable_flowers(spark, tables), FLOWERS).filter(
        f"dataset_type = '{TRAIN}'"
    )


def flower_examples(spark: SparkSession, tables: str, split: Split = BY_ID) -> Examples:
    return Examples.of(read_table(spark, tables, "flowers"), FLOWERS, split)


def export_flowers_csv(spark: SparkSession, tables: str) -> str:
    """Export the flowers as CSV with a header for the training jobs, and return the output path.

    Species values may contain line breaks, so the export must be read with ``multi_line``.
    """
    path = new_work_dir(spark, "flowers-csv")
    write_csv(read_table(spark, tables, "flowers").select(*FLOWERS.columns), path)
    return path


def restore_uploads(spark: SparkSession, tables: str) -> str:
    """Restore the uploaded files from the archived ``csv_lines`` and return their directory."""
    path = new_work_dir(spark, "uploads")
    write_uploads(read_table(spark, tables, "csv_lines"), path)
    return path


def train_and_save_bayes(spark: SparkSession, tables: str) -> str:
    """Train multinomial naive Bayes on all usable flowers, save the model, and return its path."""
    path = new_work_dir(spark, "bayes-model")
    training_job(spark, BAYES, table_path(tables, "flowers"), path)
    return path
