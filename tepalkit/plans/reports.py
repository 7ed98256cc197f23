"""Read and write the JSON summary report stored alongside a job's output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from tepalkit.sources.files import read_document, write_document

log = logging.getLogger(__name__)

REPORT_FILENAME = "report.json"


def write_report(spark: SparkSession, output_path: str, report: dict) -> None:
    """Log and write a job's report. Jobs do this last, so the report also serves as a completion marker."""
    log.info("%s: %s", output_path, json.dumps(report, ensure_ascii=False))
    write_document(spark, f"{output_path}/{REPORT_FILENAME}", report)


def invalidate_report(spark: SparkSession, output_path: str) -> None:
    """Clear any previous report, so output that is about to be overwritten is not treated as complete."""
    write_document(spark, f"{output_path}/{REPORT_FILENAME}", {})


def read_report(spark: SparkSession, output_path: str) -> dict:
    """Return a job's report, or an empty dict if the job has not run or did not finish."""
    return read_document(spark, f"{output_path}/{REPORT_FILENAME}") or {}
