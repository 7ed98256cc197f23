"""Tune a logistic regression on raw uploads without ids, reconciling line counts against the input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.models import LOGREG
from tepalkit.operators.csv_lines import (
    ACCEPTED,
    HEADER,
    validate_lines,
    with_parsed_values,
)
from tepalkit.operators.examples import Examples
from tepalkit.operators.splitting import Split
from tepalkit.operators.validation import is_usable
from tepalkit.plans.ingest import store_lines
from tepalkit.plans.preparation import ROW_ID
from tepalkit.plans.step_search import record_search
from tepalkit.sources.tables import replace_table
from tepalkit.sources.uploads import scan_text, reassemble_uploads
from tepalkit.task import FLOWERS, Task
from tepalkit.tuning.step_search import DEFAULT_L1_STEPS, search_logistic


def upload_training_job(
    spark: SparkSession,
    uploads_path: str,
    output_path: str,
    l1_steps: int = DEFAULT_L1_STEPS,
    task: Task = FLOWERS,
    line_end: str | None = None,
) -> DataFrame:
    """Load and randomly split uploads, tune regularization without warm starts, and score every usable line.

    Writes ``lines`` as ``load_job`` does, but also quarantines lines with missing values as 'unusable'. Usable lines
    are materialized in ``examples`` with a surrogate key to keep the train/test split stable. Then writes ``trials``,
    the last accepted ``model``, its ``results`` and the report.
    """
    lines, headers = reassemble_uploads(
        scan_text(spark.read, uploads_path, line_end), uploads_path, line_end
    )
    parsed_df = with_parsed_values(validate_lines(lines, headers, "file", task), task)
    is_unusable = (F.col("verdict") == ACCEPTED) & ~is_usable(replace(task, key=None))
    parsed_df = parsed_df.withColumn(
        "verdict", F.when(is_unusable, "unusable").otherwise(F.col("verdict"))
    )
    accepted_df, verdict_counts = store_lines(parsed_df, task, f"{output_path}/lines")

    keyed_df = replace_table(
        accepted_df.withColumn(ROW_ID, F.monotonically_increasing_id()),
        f"{output_path}/examples",
    )
    examples = Examples.of(keyed_df, replace(task, key=ROW_ID), Split("random"))
    counts = {
        "train_rows": examples.train.count,
        "test_rows": examples.test.count,
        "quarantined_lines": sum(
            n
            for verdict, n in verdict_counts.items()
            if verdict not in (ACCEPTED, HEADER)
        ),
        "header_lines": verdict_counts.get(HEADER, 0),
    }
    if sum(counts.values()) != (num_lines := lines.count()):
        raise InputError(
            f"{counts} do not add up to the {num_lines} uploaded lines; did the uploads change meanwhile?"
        )

    with LOGREG.prepared(examples.train) as train, LOGREG.prepared(
        examples.test
    ) as test:
        trials, classifier = search_logistic(train, test, l1_steps, solver="l-bfgs")
    classifier.save(spark, f"{output_path}/model")
    results = replace_table(
        classifier.classify(examples.rows).drop(ROW_ID, "fold", "label"),
        f"{output_path}/results",
    )
    record_search(
        spark, trials, output_path, {**counts, "settings": classifier.settings}
    )
    return results
