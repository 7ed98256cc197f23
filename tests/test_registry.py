"""Test registering tuned models as runs that the analysis jobs can read."""

from __future__ import annotations

import pytest

from tepalkit import MEASUREMENTS, Task
from tepalkit.models import BAYES, GAUSSIAN_BAYES
from tepalkit.plans.preparation import FROM_PARQUET, TuningConfig
from tepalkit.plans.registry import registration_job
from tepalkit.plans.training import comparison_job, tuned_job
from tepalkit.queries import results
from tepalkit.sources.tables import read_table, table_path
from tests.support import assert_rows, to_tuples


@pytest.mark.parametrize("key", ["flower_id", None])
def test_leaderboard_matches_ranking_of_registered_study(spark, awkward, tmp_path, key):
    study_dir = str(tmp_path / "study")
    tables_dir = str(tmp_path / "tables")
    config = TuningConfig(Task(MEASUREMENTS, "species", key), input_format="parquet")
    ranking = comparison_job(
        spark,
        table_path(awkward, "flowers"),
        study_dir,
        config,
        [BAYES, GAUSSIAN_BAYES],
    )
    registration_job(spark, study_dir, tables_dir)
    columns = ["model", "place", "test_rows", "accuracy", "f1"]
    assert_rows(
        results.model_leaderboard(spark, tables_dir).select(*columns),
        to_tuples(ranking.select(*columns)),
    )
    differences = results.runs_comparable_check(spark, tables_dir).drop(
        "run_id", "base_run_id", "shared_samples"
    )
    assert to_tuples(differences) == [(0, 0, 0, 0, True)]


def test_registration_is_idempotent_and_retuning_adds_a_run(spark, awkward, tmp_path):
    study_dir = str(tmp_path / "study")
    tables_dir = str(tmp_path / "tables")
    with pytest.raises(ValueError, match="no finished model"):
        registration_job(spark, study_dir, tables_dir)
    for smoothing in (0.5, 2.0):
        grid = {"smoothing": [smoothing]}
        scored = tuned_job(
            spark, BAYES, table_path(awkward, "flowers"), study_dir, FROM_PARQUET, grid
        )
        registration_job(spark, study_dir, tables_dir)
    registration_job(spark, study_dir, tables_dir)
    assert to_tuples(
        read_table(spark, tables_dir, "runs")
        .orderBy("finished_at")
        .select("params.smoothing")
    ) == [(0.5,), (2,)]
    assert read_table(spark, tables_dir, "run_results").count() == 2 * scored.count()
