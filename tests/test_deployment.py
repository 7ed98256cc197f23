"""Tests for model deployment: retraining, scoring and upserts into the current predictions table."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from tepalkit.models import LEARNERS, Classifier
from tepalkit.plans.current_predictions import upsert_job, write_monthly_loads
from tepalkit.plans.deployment import retraining_job, scoring_job
from tepalkit.queries import deployed, deployed_sql
from tepalkit.queries.inputs import train_and_save_bayes
from tepalkit.sources import changelog
from tepalkit.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import NAN, add_file, assert_matches_sql, read_report


@pytest.fixture(scope="module")
def model(spark, awkward):
    return train_and_save_bayes(spark, awkward)


def test_retrained_model_predictions_match_expert_labels(spark, small):
    predictions = deployed.retrain_with_tuned_params_job(spark, small).toPandas()
    runs = (
        brute_force.read(small, "runs")
        .dropna(subset="finished_at")
        .sort_values(["finished_at", "run_id"])
    )
    reading_ids = sorted(
        set(brute_force.complete(brute_force.read(small, "readings"))["reading_id"])
    )
    assert set(predictions["model"]) == set(LEARNERS)
    for name, group in predictions.groupby("model"):
        assert sorted(group["reading_id"]) == reading_ids
        assert set(group["run_id"]) == {runs[runs["model"] == name]["run_id"].iloc[-1]}
        labelled = group.merge(
            brute_force.read(small, "determinations").dropna(subset="species"),
            on="flower_id",
        )
        assert (
            name == "bayes"
            or (labelled["species"] == labelled["predicted_species"]).mean() > 0.8
        )


def test_retraining_replaces_invalid_params_and_skips_unfinished_runs(
    spark, awkward, tmp_path
):
    input_paths = [
        table_path(awkward, name) for name in ("runs", "flowers", "readings")
    ]
    predictions = retraining_job(spark, *input_paths, str(tmp_path)).toPandas()
    assert dict(zip(predictions["model"], predictions["run_id"])) == {
        "logreg": 2,
        "tree": 3,
        "bayes": 20,
        "perceptron": -30,
    }
    assert predictions["confidence"].between(0, 1).all()
    for name, overrides in {
        "logreg": {},
        "tree": {},
        "bayes": {"smoothing": 2.0},
    }.items():
        assert Classifier.load(
            spark, str(tmp_path / "models" / name)
        ).settings == LEARNERS[name].complete(overrides)
    reading_count = brute_force.read(awkward, "readings")["reading_id"].nunique()
    assert (
        read_report(tmp_path)["unscorable_readings"]
        == reading_count - predictions["reading_id"].nunique()
        > 0
    )


def test_retraining_without_finished_runs_returns_no_predictions(
    spark, awkward, tmp_path
):
    runs_path = add_file(tmp_path, "runs", [(1, 1, "tree", None, ["alba"], None)])
    input_paths = [table_path(awkward, name) for name in ("flowers", "readings")]
    predictions = retraining_job(spark, runs_path, *input_paths, str(tmp_path / "out"))
    assert predictions.isEmpty()
    assert predictions.columns == [
        "model",
        "reading_id",
        "flower_id",
        "run_id",
        "predicted_species",
        "confidence",
    ]


def test_scoring_raises_on_missing_column_or_model(spark, awkward, model, tmp_path):
    readings_path = str(tmp_path / "readings")
    output_path = str(tmp_path / "out")
    read_table(spark, awkward, "readings").drop("petal_width").write.parquet(
        readings_path
    )
    with pytest.raises(ValueError, match="missing column petal_width"):
        scoring_job(spark, model, readings_path, output_path)
    with pytest.raises(ValueError, match="no saved classifier"):
        scoring_job(spark, str(tmp_path / "nothing"), readings_path, output_path)


def test_otherwise_valid_reading_with_nan_is_unscorable(spark, model, tmp_path):
    readings = [
        (key, key, 5.0, width, 1.5, 0.3, 1, None, 0)
        for key, width in enumerate([3.4, NAN])
    ]
    predictions = scoring_job(
        spark, model, add_file(tmp_path, "readings", readings), str(tmp_path / "out")
    )
    assert (
        predictions.count(),
        read_report(tmp_path / "out")["unscorable_readings"],
    ) == (1, 1)


def test_upsert_handles_out_of_order_and_duplicate_loads_and_resumes(
    spark, awkward, model, tmp_path, monkeypatch
):
    write_monthly_loads(
        read_table(spark, awkward, "readings"), str(tmp_path / "months")
    )
    partition_dirs = sorted((tmp_path / "months").glob("month=*"), reverse=True)
    assert len(partition_dirs) == 3
    for index, partition_dir in enumerate([*partition_dirs, partition_dirs[1]]):
        shutil.copytree(partition_dir, tmp_path / "loads" / f"load-{index}")
    job_args = spark, model, str(tmp_path / "loads"), str(tmp_path / "table")

    write_document = changelog.write_document
    committed_loads = []
    failure_points = [2]

    def fail_before_third_commit(session, path, marker):
        if len(committed_loads) in failure_points:
            raise InterruptedError
        committed_loads.append(marker["notes"]["loads"][-1])
        write_document(session, path, marker)

    monkeypatch.setattr(changelog, "write_document", fail_before_third_commit)
    with pytest.raises(InterruptedError):
        upsert_job(*job_args)
    failure_points.clear()
    for _ in range(2):
        assert_matches_sql(
            upsert_job(*job_args).drop("received_at"),
            awkward,
            deployed_sql.CURRENT_PREDICTIONS,
        )
        assert committed_loads == ["load-0", "load-1", "load-2", "load-3"]


def test_small_upsert_does_not_rewrite_existing_data_files(
    spark, awkward, model, tmp_path
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "table").rglob("*.parquet")
        }

    write_monthly_loads(read_table(spark, awkward, "readings"), str(tmp_path / "loads"))
    job_args = spark, model, str(tmp_path / "loads"), str(tmp_path / "table")
    flower_count = upsert_job(*job_args).count()
    original_mtimes = get_file_mtimes()
    add_file(
        tmp_path / "loads",
        "readings",
        [(9999, 7, 5.0, 3.4, 1.5, 0.3, 1, None, datetime(2030, 1, 1))],
    )
    predictions = upsert_job(*job_args)
    assert (
        predictions.count(),
        predictions.where("flower_id = 7").first()["reading_id"],
    ) == (flower_count, 9999)
    assert original_mtimes.items() < get_file_mtimes().items()
    assert (
        spark.read.parquet(
            *map(str, get_file_mtimes().keys() - original_mtimes.keys())
        ).count()
        == 1
    )
