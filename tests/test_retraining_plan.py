"""Test that retrained models run inference in separate stages that share a single scan of the readings."""

from __future__ import annotations

from unittest.mock import patch

from tepalkit.plans import deployment
from tepalkit.sources.tables import table_path
from tests.support import get_executed_plan


def test_per_model_branches_reuse_single_shuffle_of_readings(spark, small, tmp_path):
    runs_path, flowers_path, readings_path = (
        table_path(small, name) for name in ("runs", "flowers", "readings")
    )
    spark.read.parquet(runs_path).filter("model IN ('bayes', 'tree')").write.parquet(
        str(tmp_path / "runs")
    )
    with patch.object(
        deployment, "replace_table", wraps=deployment.replace_table
    ) as write_spy:
        deployment.retraining_job(
            spark,
            str(tmp_path / "runs"),
            flowers_path,
            readings_path,
            str(tmp_path / "out"),
        )
    (predictions,) = (
        call.args[0]
        for call in write_spy.call_args_list
        if call.args[1].endswith("predictions")
    )
    assert {row["model"] for row in predictions.collect()} == {"bayes", "tree"}
    plan = get_executed_plan(predictions)
    assert "Union" in plan and plan.count("FileScan") == 1
