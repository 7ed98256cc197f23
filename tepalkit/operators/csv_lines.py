"""Validation, parsing and type inference for uploaded CSV, given as rows of a file column, ``line_no`` and ``line``.

The first line of each file is its header. Every other line is joined to that header and validated
independently, so a large file can be processed in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.functions import csv_text
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint
from tepalkit.task import Task

ACCEPTED = "accepted"
VERDICTS = (
    "under_bad_header",
    "blank",
    "repeated_header",
    "malformed",
    "bad_number",
    ACCEPTED,
)
HEADER = "header"

# Header counts are exploded back into rows in chunks of this size, which bounds the array length for any count.
_REPEATED_HEADERS_PER_ARRAY = 100_000

# Ordered from narrowest to widest; a column takes the widest type among its values.
TYPES = ("integer", "double", "string")


def get_file_headers(lines_df: DataFrame, file_col: str) -> DataFrame:
    """Return the line with the lowest ``line_no`` in each file as ``header``."""
    return lines_df.groupBy(file_col).agg(F.min_by("line", "line_no").alias("header"))


def validate_lines(
    lines_df: DataFrame, headers_df: DataFrame, file_col: str, task: Task
) -> DataFrame:
    """Return each ``line`` with its file, ``header_ok`` and ``verdict`` ('header' or the first match in ``VERDICTS``).

    A valid header lists the task's features followed by its target. A line is malformed if its quoting or field count
    is wrong, and has a bad number if a feature is neither empty nor a decimal number. Among the lines identical to a
    file's header, exactly one is marked as the header. They are interchangeable, so line numbers are not required.
    """
    expected_cols = [*task.features, task.target]
    is_valid_header = csv_text.split_fields(F.col("header")).eqNullSafe(
        F.lit(expected_cols)
    )
    joined_df = lookup_join(
        lines_df.select(file_col, "line"),
        checkpoint(headers_df.withColumn("header_ok", is_valid_header)),
        [file_col],
    )
    line = F.col("line")
    has_bad_header = ~F.col("header_ok")
    verdict = (
        F.when(has_bad_header, "under_bad_header")
        .when(csv_text.is_record(line, len(task.features)), ACCEPTED)
        .when(line == "", "blank")
        .when(csv_text.is_well_formed(line, len(expected_cols)), "bad_number")
        .otherwise("malformed")
    )
    data_lines_df = joined_df.filter("line != header").select(
        file_col, "line", "header_ok", verdict.alias("verdict")
    )

    header_lines_df = (
        joined_df.filter("line = header").groupBy(file_col, "line", "header_ok").count()
    )
    header_lines_df = header_lines_df.withColumn(
        "first", F.expr(f"explode(sequence(1, count, {_REPEATED_HEADERS_PER_ARRAY}))")
    )
    chunk_end = F.least("count", F.col("first") + _REPEATED_HEADERS_PER_ARRAY - 1)
    header_lines_df = header_lines_df.withColumn(
        "echo", F.explode(F.sequence("first", chunk_end))
    )
    header_verdict = (
        F.when(F.col("echo") == 1, HEADER)
        .when(has_bad_header, "under_bad_header")
        .otherwise("repeated_header")
    )
    return data_lines_df.union(
        header_lines_df.select(file_col, "line", "header_ok", header_verdict)
    )


def with_parsed_values(validated_df: DataFrame, task: Task) -> DataFrame:
    """Parse accepted lines into feature and target columns. Empty fields, quoted or not, become null."""
    # Only the last field of an accepted line can contain a comma.
    fields = F.when(
        F.col("verdict") == ACCEPTED, F.split("line", ",", len(task.features) + 1)
    )
    parsed_cols = {
        name: F.replace(F.col("_fields")[position], F.lit('"')).try_cast("double")
        for position, name in enumerate(task.features)
    }
    parsed_cols[task.target] = F.nullif(
        csv_text.unquoted(F.col("_fields")[len(task.features)]), F.lit("")
    )
    return (
        validated_df.withColumn("_fields", fields)
        .withColumns(parsed_cols)
        .drop("_fields", "header_ok")
    )


def count_verdicts(validated_df: DataFrame, file_col: str) -> DataFrame:
    """Return ``header_ok`` and a count per verdict for each file. The counts cover every line after the header."""
    counts = (
        F.expr(f"count_if(verdict = '{verdict}') AS {verdict}") for verdict in VERDICTS
    )
    return validated_df.groupBy(file_col, "header_ok").agg(*counts)


def infer_column_types(lines_df: DataFrame, file_col: str) -> DataFrame:
    """Infer each file's schema as rows of ``column_no``, ``column_name``, ``inferred_type`` and ``value_count``.

    Inference uses every well-formed line that differs from the header and has the same number of
    fields. Files with an empty or malformed header produce no rows.
    """
    headers_df = get_file_headers(lines_df, file_col).select(
        file_col, "header", csv_text.split_fields(F.col("header")).alias("names")
    )
    headers_df = checkpoint(headers_df.dropna(subset="names"))
    field_counts_df = headers_df.select(
        file_col, "header", F.size("names").alias("width")
    )
    values_df = (
        lookup_join(lines_df, field_counts_df, [file_col])
        .filter(F.col("line") != F.col("header"))
        .withColumn("fields", csv_text.split_fields(F.col("line")))
        .selectExpr(
            file_col,
            "posexplode(if(size(fields) = width, fields, NULL)) AS (position, value)",
        )
        .filter("value != ''")
    )
    value = F.col("value")
    type_index = (
        F.when(~csv_text.is_decimal(value), 2)
        .when(csv_text.has_point_or_exponent(value), 1)
        .otherwise(0)
    )
    stats_df = values_df.groupBy(file_col, "position").agg(
        F.max(type_index).alias("breadth"), F.count("*").alias("value_count")
    )
    columns_df = headers_df.select(
        file_col, F.posexplode("names").alias("position", "column_name")
    )
    return (
        columns_df.join(stats_df, [file_col, "position"], "left")
        .fillna({"breadth": TYPES.index("string"), "value_count": 0})
        .select(
            file_col,
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.get(F.lit(list(TYPES)), "breadth").alias("inferred_type"),
            "value_count",
        )
    )
