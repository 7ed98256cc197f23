"""An aggregate that SQL lacks: the sum of a matrix-valued function over all batches of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sums of up to this many tasks are collected as they are; more are first added up in a shuffle.
MAX_COLLECTED_TASKS = 64


def sum_over_batches(
    rows: DataFrame, term: Callable[..., np.ndarray], partitions: int | None = None
) -> np.ndarray:
    """Add up ``term(*columns)`` over all Arrow batches of ``rows``; the result is flat, and empty without rows.

    ``term`` gets one NumPy array per column and returns arrays of one shape. Every task passes on a
    single sum, so nothing that grows with the rows is shuffled or collected. Giving the number of
    ``partitions``, where it is known, spares a small table the shuffle.
    """

    def sum_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            term(*(column.to_numpy() for column in batch.columns)) for batch in batches
        )
        if (first := next(terms, None)) is not None:
            total = sum(terms, first).ravel().astype(float)
            yield pa.record_batch({"position": np.arange(total.size), "total": total})

    plainly_named = rows.toDF(*(f"column{place}" for place in range(len(rows.columns))))
    sums = plainly_named.mapInArrow(sum_in_task, "position bigint, total double")
    if partitions is None or partitions > MAX_COLLECTED_TASKS:
        sums = sums.groupBy("position").agg(F.sum("total").alias("total"))
    table = sums.toArrow()
    return np.bincount(table["position"].to_numpy(), table["total"].to_numpy())
