"""Tests for the CLI, including on tables that do not use the flowers schema."""

from __future__ import annotations

import inspect
import os
import subprocess
import sys
from functools import wraps
from pathlib import Path
from random import Random

import pandas as pd
import pytest

import tepalkit
from tepalkit.cli import COMMANDS, JobCommand, main
from tepalkit.queries import get_query_catalogue, results_sql
from tepalkit.sources.tables import table_path
from tests.support import assert_matches_sql, read_report

PARCEL_COLUMN_ARGS = ["--features", "weight,value", "--target", "label", "--key", ""]


@pytest.fixture
def parcels(tmp_path):
    """Write a CSV file sorted by class, with integer features and labels and no id column, and return its path."""
    rng = Random(5)
    sizes = sorted([10, 20, 30] * 50)
    lines = [
        f"{size},{round(rng.gauss(size, 2))},x,{rng.randrange(9)}" for size in sizes
    ]
    path = tmp_path / "parcels.csv"
    path.write_text("\n".join(["label,weight,remark,value", *lines]))
    return str(path)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "_path" in capsys.readouterr().out


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_passes_its_arguments_to_its_job(spark, name, monkeypatch):
    signature = inspect.signature(COMMANDS[name].job)
    calls = []

    @wraps(COMMANDS[name].job)
    def record_call(*args, **kwargs):
        calls.append(signature.bind(*args, **kwargs).arguments)

    monkeypatch.setitem(COMMANDS, name, JobCommand(record_call, shows_result=False))
    required = [
        key
        for key, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ][1:]
    main(
        [
            name,
            *(
                {"learner": "tree", "name": "roc_curve"}.get(key, key)
                for key in required
            ),
        ]
    )
    assert all(calls[0][key] == key for key in required if key.endswith("_path"))


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in get_query_catalogue().values())


@pytest.mark.parametrize(
    "options",
    [
        ["tree", "--format", "csv-inferred", "--grid", '{"max_depth": [0, 3]}'],
        [
            "logreg",
            "--split",
            "content",
            "--folds",
            "2",
            "--metric",
            "accuracy",
            "--scale-on-train",
            "--multi-line",
        ],
    ],
)
def test_tune_accepts_input_without_id_column(spark, parcels, tmp_path, options):
    learner, *extra_args = options
    main(["tune", learner, parcels, str(tmp_path), *PARCEL_COLUMN_ARGS, *extra_args])
    report = read_report(tmp_path / learner)
    results = pd.read_parquet(tmp_path / learner / "results")
    assert report["classes"] == ["10", "20", "30"] and report["accuracy"] > 0.85
    assert list(results.columns) == [
        "row_id",
        "weight",
        "value",
        "label",
        "prediction",
        "probability",
        "dataset_type",
    ]
    split_counts = results["dataset_type"].value_counts().to_dict()
    assert split_counts == {"TRAIN": report["train_rows"], "TEST": report["test_rows"]}
    assert len(results) == 150


def test_invalid_input_exits_with_one_line_error(spark, parcels, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["tune", "bayes", parcels, str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and "tepalkit: error: missing column flower_id" in capsys.readouterr().err
    )


def test_training_and_scoring_are_separate_commands(spark, parcels, tmp_path):
    main(
        [
            "train",
            "gaussian_bayes",
            parcels,
            str(tmp_path / "model"),
            *PARCEL_COLUMN_ARGS,
        ]
    )
    pd.DataFrame(
        {"code": ["a", "b", "b"], "weight": [29, 11, 11], "value": [1, 2, 2]}
    ).to_parquet(tmp_path / "new")
    main(
        [
            "score",
            str(tmp_path / "model"),
            str(tmp_path / "new"),
            str(tmp_path / "out"),
            "--ids",
            "code",
        ]
    )
    predictions = pd.read_parquet(tmp_path / "out" / "predictions")
    assert sorted(zip(predictions["code"], predictions["predicted_label"])) == [
        ("a", "30"),
        ("b", "10"),
    ]


def test_cross_validate_writes_scores_table(spark, parcels, tmp_path):
    main(
        [
            "cross-validate",
            "bayes",
            parcels,
            str(tmp_path),
            *PARCEL_COLUMN_ARGS,
            "--grid",
            '{"smoothing": [0.5, 2]}',
        ]
    )
    assert (
        sorted(pd.read_parquet(tmp_path / "scores")["smoothing"])
        == [0.5] * 3 + [2.0] * 3
    )


def test_query_saves_result_as_parquet(spark, awkward, tmp_path):
    main(["query", "model_leaderboard", awkward, "--save-to", str(tmp_path / "new")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "new")), awkward, results_sql.LEADERBOARD
    )


def test_stream_command_processes_all_available_input(spark, awkward, tmp_path, capsys):
    main(
        [
            "stream-metrics",
            table_path(awkward, "run_results"),
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    assert "weighted_precision" in capsys.readouterr().out
    assert len(list((tmp_path / "metrics").iterdir())) == 2


def test_python_workers_do_not_require_installed_package(parcels, tmp_path):
    root = Path(tepalkit.__file__).parents[1]
    script = f"import sys; sys.path.insert(0, {str(root)!r}); from tepalkit.cli import main; main()"
    env = {
        **os.environ,
        "PYTHONPATH": "",
        "PYSPARK_SUBMIT_ARGS": "-c spark.ui.enabled=false pyspark-shell",
    }
    args = ["tune", "tree", parcels, str(tmp_path), *PARCEL_COLUMN_ARGS]
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert read_report(tmp_path / "tree")["accuracy"] > 0.85
