"""Prepare labelled data: read it, quarantine unusable rows, and write the model input."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.operators.examples import Examples, compute_class_moments
from tepalkit.operators.scaling import MINMAX, STANDARD, UNSCALED
from tepalkit.operators.splitting import BY_ID, Split
from tepalkit.operators.validation import (
    find_invalid_values,
    is_usable,
    require_task_columns,
)
from tepalkit.plans.reports import write_report
from tepalkit.runtime import local_frame
from tepalkit.sources.csv_tables import CORRUPT_RECORD_COLUMN, read_examples
from tepalkit.sources.tables import replace_table
from tepalkit.task import FLOWERS, Task

INPUT_FORMATS = ("csv", "csv-inferred", "parquet")
ROW_ID = "row_id"


def screen(df: DataFrame, task: Task, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row to ``screening=usable`` or ``screening=quarantined`` in one pass; return both."""
    require_task_columns(df, task)
    status = F.when(is_usable(task), "usable").otherwise("quarantined")
    stored_df = replace_table(
        df.select("*", status.alias("screening")), output_path, ["screening"]
    )
    return tuple(
        stored_df.filter(F.col("screening") == value).drop("screening")
        for value in ("usable", "quarantined")
    )


@dataclass(frozen=True)
class SourceConfig:
    """Options for reading labelled rows. Defaults to flower data in CSV with a header."""

    task: Task = FLOWERS
    input_format: str = "csv"
    key_type: str = "bigint"
    multi_line: bool = False

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        if self.input_format in ("csv", "csv-inferred"):
            infer_types = self.input_format == "csv-inferred"
            return read_examples(
                spark, path, self.task, self.key_type, self.multi_line, infer_types
            )
        if self.input_format == "parquet":
            return spark.read.parquet(path)
        raise InputError(
            f"unknown input format {self.input_format!r}; choose from {', '.join(INPUT_FORMATS)}"
        )


@dataclass(frozen=True)
class TuningConfig(SourceConfig):
    """Options for reading and splitting a tuning job's input."""

    split: Split = BY_ID
    scale_on_train: bool = False

    def load(
        self, spark: SparkSession, input_path: str, output_path: str
    ) -> tuple[Examples, dict[str, int]]:
        """Return the usable examples and the row counts for the job's report.

        Unusable rows are quarantined in ``<output_path>/input``, with the raw text of corrupt records. Usable rows are
        also materialized there if they needed parsing, or a surrogate ``row_id`` because the task has no key, so that
        neither step is recomputed.
        """
        df, task = self.read(spark, input_path), self.task
        require_task_columns(df, task)
        if task.key is None:
            df = df.withColumn(ROW_ID, F.monotonically_increasing_id())
            task = replace(task, key=ROW_ID)
        df = self.split.assign(
            df.select(*task.columns, *{CORRUPT_RECORD_COLUMN}.intersection(df.columns)),
            task,
        )
        if self.input_format == "parquet" and self.task.key:
            usable_df = df.filter(is_usable(task))
            _, quarantined_df = screen(
                df.filter(~is_usable(task)), task, f"{output_path}/input"
            )
        else:
            usable_df, quarantined_df = screen(df, task, f"{output_path}/input")
        examples = Examples.from_summary(
            usable_df, compute_class_moments(usable_df, task), task, self.split
        )
        if self.scale_on_train:
            examples = examples.scaled_on_train()
        return examples, {
            "unusable_rows": quarantined_df.count(),
            "train_rows": examples.train.count,
            "test_rows": examples.test.count,
        }


FROM_CSV = TuningConfig()
FROM_EXPORT = TuningConfig(multi_line=True)
FROM_PARQUET = TuningConfig(input_format="parquet")


def validation_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    source: SourceConfig = FROM_CSV,
) -> DataFrame:
    """Split the rows into usable and quarantined, and return every value that is invalid for training.

    Each row is written once, to one of two partitions under ``<output_path>/input``.
    """
    _, quarantined_df = screen(
        source.read(spark, input_path), source.task, f"{output_path}/input"
    )
    return find_invalid_values(quarantined_df, source.task)


def preparation_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    setup: TuningConfig = FROM_CSV,
) -> DataFrame:
    """Write the input shared by all learners: labels, split, folds, and raw, standardized and min-max vectors.

    Writes ``examples`` (partitioned by ``dataset_type``), ``labels``, and a report with the scaler statistics.
    """
    examples, counts = setup.load(spark, input_path, output_path)
    task = examples.task
    scaling_methods = {
        "raw_features": UNSCALED,
        "standard_features": STANDARD,
        "minmax_features": MINMAX,
    }
    scalers = {
        name: examples.scaler(method) for name, method in scaling_methods.items()
    }
    vectors = (
        scaler.array(task.features).alias(name) for name, scaler in scalers.items()
    )
    prepared_df = examples.rows.select(
        *task.keys, "label", "dataset_type", "fold", *vectors
    )
    stored_df = replace_table(prepared_df, f"{output_path}/examples", ["dataset_type"])

    labels = [
        (examples.classes[label], float(label), moments.count)
        for label, moments in examples.by_label().items()
    ]
    labels_df = local_frame(
        spark, labels, "class_name string, label double, row_count bigint"
    )
    replace_table(labels_df, f"{output_path}/labels")
    scaler_stats = {name: asdict(scaler) for name, scaler in scalers.items()}
    write_report(
        spark,
        output_path,
        {**counts, "features": task.features, "scalers": scaler_stats},
    )
    return stored_df
