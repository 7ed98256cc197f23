"""Ingest CSV files as they are uploaded and maintain running row counts per class."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.plans.ingest import parse_uploads, store_lines
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.uploads import small_file_settings, scan_text
from tepalkit.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tepalkit.task import FLOWERS, Task

log = logging.getLogger(__name__)


def ingest_uploads(
    spark: SparkSession,
    uploads_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    task: Task = FLOWERS,
    line_end: str | None = None,
) -> DataFrame:
    """Append each new upload's accepted and quarantined rows to ``lines``, then publish and return ``counts``.

    Files must appear in the directory atomically, for example by a move. Per class, the counts cover
    accepted rows (``row_count``) and accepted rows with no null features (``complete_rows``).
    """
    counts_table = PublishedTable(
        spark,
        f"{output_path}/counts",
        f"{task.target} string, row_count bigint, complete_rows bigint",
    )
    is_complete = " AND ".join(f"`{name}` IS NOT NULL" for name in task.features)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_uploads(batch_df, uploads_path, task, line_end)
        accepted_df, status_counts = store_lines(
            parsed_df, task, f"{output_path}/lines/batch={batch_id}"
        )
        increments_df = accepted_df.selectExpr(
            task.target, "1L", f"bigint({is_complete})"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "complete_rows"))
        counts_table.publish(
            counts_table.read(before=batch_id)
            .union(increments_df)
            .groupBy(task.target)
            .agg(*sum_exprs),
            batch_id,
        )
        log.info("batch %d: %s", batch_id, status_counts)

    with small_file_settings(spark):
        pace.run(
            scan_text(pace.reader(spark), uploads_path, line_end),
            output_path,
            process_batch,
        )
    return counts_table.read()
