"""Test that the task count of a perceptron pass scales with the distinct examples, since it reads only those."""

from __future__ import annotations

import pytest

from tepalkit import Task
from tepalkit.models import network_loss
from tepalkit.operators.examples import Examples


@pytest.mark.parametrize(("distinct_per_core", "waves"), [(50, 1), (250, 3)])
def test_duplicates_do_not_increase_tasks_per_pass(
    spark, monkeypatch, distinct_per_core, waves
):
    monkeypatch.setattr(network_loss, "MAX_ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(network_loss, "MIN_ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000 * cores).selectExpr(
        "id", f"id % {distinct_per_core * cores} AS x", "id % 2 AS y"
    )
    assert (
        network_loss.tasks_per_pass(Examples.of(df, Task(("x",), "y", "id")))
        == waves * cores
    )
