"""Schema and row-level validation of training data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tepalkit.errors import InputError
from tepalkit.functions.numeric import all_finite, explode_records
from tepalkit.task import Task


def require_columns(
    df: DataFrame, numeric_cols: Sequence[str], other_cols: Sequence[str] = ()
) -> None:
    """Fail fast if a required column is missing or any of ``numeric_cols`` has a non-numeric type."""
    dtypes = {field.name: field.dataType for field in df.schema}
    if missing_cols := [
        name for name in (*other_cols, *numeric_cols) if name not in dtypes
    ]:
        raise InputError(
            f"missing column {', '.join(missing_cols)}; the table has {', '.join(dtypes)}"
        )
    if non_numeric_cols := [
        name for name in numeric_cols if not isinstance(dtypes[name], NumericType)
    ]:
        details = ", ".join(
            f"{name} is {dtypes[name].simpleString()}" for name in non_numeric_cols
        )
        raise InputError(f"features must be numeric, but {details}")


def require_task_columns(df: DataFrame, task: Task) -> None:
    require_columns(df, task.features, (*task.keys, task.target))


def is_usable(task: Task) -> Column:
    """Build a predicate for rows with a non-null target, finite features and a non-null key, if the task has one."""
    return reduce(
        and_, map(F.isnotnull, (*task.keys, task.target)), all_finite(*task.features)
    )


def filter_usable_rows(df: DataFrame, task: Task) -> DataFrame:
    require_task_columns(df, task)
    return df.filter(is_usable(task))


def find_invalid_values(df: DataFrame, task: Task) -> DataFrame:
    """Return one row per invalid value, with its key, ``column_name`` and ``problem`` (null, nan or infinite)."""

    def check_column(name: str) -> Column:
        null_check = F.when(F.isnull(name), "null")
        if name not in task.features:
            return null_check
        return null_check.when(F.isnan(name), "nan").when(~all_finite(name), "infinite")

    require_task_columns(df, task)
    checks = [
        {"column_name": F.lit(name), "problem": check_column(name)}
        for name in task.columns
    ]
    return (
        df.filter(~is_usable(task))
        .select(*task.keys, explode_records(checks))
        .dropna(subset="problem")
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum for detecting input changes, independent of row order and partitioning."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(28, 0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
