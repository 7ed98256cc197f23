"""Load a directory of uploaded CSV files into a typed table, and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.operators.csv_lines import (
    ACCEPTED,
    HEADER,
    validate_lines,
    with_parsed_values,
)
from tepalkit.plans.reports import write_report
from tepalkit.sources.tables import replace_table
from tepalkit.sources.uploads import small_file_settings, scan_text, reassemble_uploads
from tepalkit.task import FLOWERS, Task


def parse_uploads(
    text_df: DataFrame, uploads_path: str, task: Task, line_end: str | None = None
) -> DataFrame:
    """Return each line of a ``scan_text`` result with its verdict and values, validated in its input partition."""
    lines, headers = reassemble_uploads(text_df, uploads_path, line_end)
    return with_parsed_values(validate_lines(lines, headers, "file", task), task)


def store_lines(
    parsed_df: DataFrame, task: Task, path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write each line once, to ``outcome=accepted``, ``outcome=quarantined`` or ``outcome=header``.

    Accepted lines keep their values, and the others their text. Returns the typed table and the lines per verdict.
    """
    verdict = F.col("verdict")
    outcome = F.when(verdict.isin(ACCEPTED, HEADER), verdict).otherwise("quarantined")
    output_df = parsed_df.withColumns(
        {"outcome": outcome, "line": F.when(verdict != ACCEPTED, F.col("line"))}
    )
    stored_df = replace_table(output_df, path, ["outcome"])
    accepted_df = stored_df.filter(F.col("outcome") == ACCEPTED).select(
        "file", *task.features, task.target
    )
    return accepted_df, dict(stored_df.groupBy("verdict").count().collect())


def load_job(
    spark: SparkSession,
    uploads_path: str,
    output_path: str,
    task: Task = FLOWERS,
    line_end: str | None = None,
) -> DataFrame:
    """Load all files under ``uploads_path``, overwriting any previous load.

    Under ``lines``, ``outcome=accepted`` holds the typed table, and ``outcome=quarantined`` the file, text and verdict
    of each rejected line. The report has line counts by verdict, which sum to the input total when including headers.
    """
    with small_file_settings(spark):
        parsed_df = parse_uploads(
            scan_text(spark.read, uploads_path, line_end), uploads_path, task, line_end
        )
        accepted_df, verdict_counts = store_lines(
            parsed_df, task, f"{output_path}/lines"
        )
    write_report(spark, output_path, {"lines": verdict_counts})
    return accepted_df
