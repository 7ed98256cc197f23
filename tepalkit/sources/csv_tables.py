"""Read and write UTF-8 CSV with headers, preserving whitespace, quotes, line breaks and null vs. empty string."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tepalkit.functions.csv_text import is_well_formed
from tepalkit.task import Task

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
MAX_RECORDS_PER_FILE = 2_000_000

# Column where ``read_examples`` stores the raw text of records that fail to parse.
CORRUPT_RECORD_COLUMN = "unparsed_record"


def _reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    # Use a null sentinel that appears in no file, so only unquoted empty fields become null.
    return spark.read.options(
        **DIALECT, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV, overwriting everything at ``path``."""
    writer = df.write.options(
        **DIALECT,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.mode("overwrite").partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with ``schema``, or infer the schema in an extra pass. Malformed records fail the job.

    By default each line is one record and large files are split across tasks. ``multi_line`` allows line breaks in
    quoted values. Use it only for trusted files of bounded size, such as ``write_csv`` output: each file is then read
    by a single task, and an unbalanced quote pulls the following lines into the same field.
    """
    reader = _reader(spark, multi_line)
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_examples(
    spark: SparkSession,
    path: str,
    task: Task,
    key_type: str = "bigint",
    multi_line: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read labelled CSV data in any column order, one row per record; see ``read_csv`` for ``multi_line``.

    Unless types are inferred, features are doubles and columns outside the task are strings. Unparseable values become
    null. If a record has the wrong field count, all its task columns become null because values may have shifted. In
    both cases the raw record is stored in ``CORRUPT_RECORD_COLUMN``.
    """
    fields = _reader(spark, multi_line).csv(path, inferSchema=infer_types).schema.fields
    if not infer_types:
        column_types = dict.fromkeys(task.features, DoubleType()) | dict.fromkeys(
            task.keys, StructType.fromDDL(key_type)
        )
        fields = [
            StructField(field.name, column_types.get(field.name, StringType()))
            for field in fields
        ]
    # Disable column pruning so Spark validates each record's field count.
    reader = _reader(spark, multi_line).options(
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, columnPruning=False
    )
    records_df = reader.csv(
        path,
        schema=StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        enforceSchema=False,
    )
    is_aligned = F.isnull(CORRUPT_RECORD_COLUMN) | is_well_formed(
        F.col(CORRUPT_RECORD_COLUMN), len(fields)
    )
    return records_df.withColumns(
        {
            name: F.when(is_aligned, F.col(name))
            for name in task.columns
            if name in records_df.columns
        }
    )
