"""Test learning curves, sensitivity, explanations, ensembles, intervals and retraining against brute-force results."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tepalkit.models import Classifier
from tepalkit.plans import feedback
from tepalkit.plans.feedback import deployed_model_path, feedback_job
from tepalkit.plans.preparation import FROM_PARQUET
from tepalkit.plans.saved_results import ensemble_job
from tepalkit.plans.sensitivity import sensitivity_job
from tepalkit.plans.upload_training import upload_training_job
from tepalkit.queries import deployed, results, searches, studies, uploads_sql
from tepalkit.queries.inputs import restore_uploads
from tepalkit.sources.tables import table_path
from tepalkit.sources.uploads import LINE_END
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import add_file, assert_rows, draw, read_report, run_sql, to_tuples
from tests.test_training_jobs import MIN_ACCURACY

QUERIES = [
    searches.learning_curve,
    deployed.prediction_explanations,
    deployed.feedback_retrain_job,
    results.study_ensemble_job,
    results.run_score_intervals,
]


def fit_exact_model(train, scaling_df):
    """Fit the reference ridge logistic model and return its sorted species, coefficients and objective value."""
    species, labels = np.unique(train["species"], return_inverse=True)
    features = brute_force.standardise(train, scaling_df)
    coefs = brute_force.fit_ridge_logistic(features, labels, 0.001)
    return species, coefs, brute_force.objective(coefs, features, labels, 0.001)


def accuracy(species, coefs, df, scaling_df):
    scores = brute_force.add_intercept(brute_force.standardise(df, scaling_df)) @ coefs
    return (species[scores.argmax(axis=1)] == df["species"]).mean()


def test_learning_curve_fits_nested_training_subsets(tables, answer):
    flowers = brute_force.examples(tables)
    curve = answer(searches.learning_curve).to_pandas()
    test = flowers[~flowers["is_train"]]
    assert curve["sixteenths"].tolist() == [1, 2, 4, 8, 16]
    for row in curve.itertuples():
        train = flowers[
            flowers["is_train"] & (flowers.index.map(draw) // 10 % 16 < row.sixteenths)
        ]
        species, coefs, objective = fit_exact_model(train, flowers)
        assert (row.train_rows, row.test_rows, row.objective) == (
            len(train),
            len(test),
            pytest.approx(objective),
        )
        expected = [accuracy(species, coefs, df, flowers) for df in (train, test)]
        assert [row.train_accuracy, row.test_accuracy] == pytest.approx(
            expected, abs=0.01
        )


def test_explanations_match_exact_model_and_sum_to_log_odds(tables, answer):
    flowers = brute_force.examples(tables)
    species, coefs, _ = fit_exact_model(flowers, flowers)
    readings = brute_force.complete(
        brute_force.read(tables, "readings")
    ).drop_duplicates("reading_id")
    actual = (
        answer(deployed.prediction_explanations).to_pandas().set_index("reading_id")
    )
    assert sorted(actual.index) == sorted(readings["reading_id"])
    actual = actual.loc[readings["reading_id"]]

    design = brute_force.add_intercept(brute_force.standardise(readings, flowers))
    predicted, runner_up = (
        np.searchsorted(species, actual[name])
        for name in ("predicted_species", "runner_up")
    )
    contributions = np.column_stack(
        [actual["baseline"], np.stack(actual["contributions"])]
    )
    assert contributions == pytest.approx(
        (coefs.T[predicted] - coefs.T[runner_up]) * design, rel=1e-3, abs=1e-3
    )
    assert actual["log_odds"].to_numpy() == pytest.approx(contributions.sum(axis=1))
    assert actual["log_odds"].to_numpy() == pytest.approx(
        np.diff(np.sort(design @ coefs))[:, -1], rel=1e-3, abs=1e-3
    )


@pytest.mark.parametrize("species", [None, "alba"])
def test_explanations_are_empty_with_fewer_than_two_species(spark, tmp_path, species):
    add_file(tmp_path, "flowers", [(1, 1.0, 2.0, 3.0, 4.0, species, 1)])
    add_file(tmp_path, "readings", [(1, 1, 1.0, 2.0, 3.0, 4.0, 1, None, 0)])
    actual = deployed.prediction_explanations(spark, str(tmp_path))
    assert actual.isEmpty() and len(actual.columns) == 6


def test_current_and_retrained_models_are_evaluated_on_updated_test_set(tables, answer):
    def get_latest_per_flower(df, order_by):
        return (
            df.sort_values(order_by)
            .drop_duplicates("flower_id", keep="last")
            .set_index("flower_id")
        )

    flowers, readings, determinations = (
        brute_force.read(tables, n) for n in ("flowers", "readings", "determinations")
    )
    flowers = flowers.set_index("flower_id")
    latest_readings = get_latest_per_flower(
        brute_force.complete(readings), ["received_at", "reading_id"]
    )
    labels = dict(flowers["species"]) | dict(
        get_latest_per_flower(determinations, ["determined_at", "determination_id"])[
            "species"
        ]
    )
    updated = brute_force.complete(flowers)[FEATURES].combine_first(
        latest_readings[FEATURES]
    )
    updated = updated.assign(species=[labels.get(key) for key in updated.index]).dropna(
        subset="species"
    )
    is_train = updated.index.map(draw) % 10 < 7

    current, retrained = actual = (
        answer(deployed.feedback_retrain_job).sort_by("version").to_pylist()
    )
    for row, train in zip(
        actual, [brute_force.examples(tables).query("is_train"), updated[is_train]]
    ):
        species, coefs, objective = fit_exact_model(train, train)
        assert (row["train_rows"], row["test_rows"]) == (len(train), (~is_train).sum())
        assert row["objective"] == pytest.approx(objective)
        assert row["accuracy"] == pytest.approx(
            accuracy(species, coefs, updated[~is_train], train), abs=0.01
        )
    assert (
        retrained["deployed"]
        == (retrained["accuracy"] >= current["accuracy"])
        != current["deployed"]
    )


def test_failed_retraining_keeps_previous_model_deployed(
    spark, small, tmp_path, monkeypatch
):
    job_args = (
        spark,
        *(
            table_path(small, name)
            for name in ("flowers", "readings", "determinations")
        ),
        str(tmp_path),
    )
    deployed_version = feedback_job(*job_args).where("deployed").first()["version"]
    deployed_model = Classifier.load(spark, deployed_model_path(spark, str(tmp_path)))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(feedback, "local_frame", lambda *_: 1 / 0)
        feedback_job(*job_args)
    assert (
        deployed_model_path(spark, str(tmp_path))
        == f"{tmp_path}/models/0/{deployed_version}"
    )
    assert (
        Classifier.load(spark, deployed_model_path(spark, str(tmp_path)))
        == deployed_model
    )


def test_ensemble_averages_probabilities_by_class_name(tables, answer):
    runs = (
        brute_force.read(tables, "runs")
        .dropna(subset="finished_at")
        .sort_values(["finished_at", "run_id"])
    )
    df = (
        brute_force.read(tables, "run_results")
        .drop_duplicates(["run_id", "sample_id"])
        .dropna(subset="probability")
    )
    votes = df[df["dataset_type"] == "TEST"].merge(
        runs.drop_duplicates(["study_id", "model"], keep="last")
    )
    votes = votes[
        [
            len(p) == len(c) and all((p >= 0) & (p <= 1))
            for p, c in zip(votes.probability, votes.classes)
        ]
    ]
    expected = []
    for key, members in votes.sort_values("run_id").groupby(["study_id", "sample_id"]):
        mean_probs, labels = Counter(), []
        for member in members.itertuples():
            for class_index, (name, probability) in enumerate(
                zip(member.classes, member.probability.tolist())
            ):
                if name is not None:
                    mean_probs[name] += probability / len(members)
                    labels += [name] * (member.label == class_index)
        if mean_probs:
            predicted = min(
                mean_probs, key=lambda name: (-round(mean_probs[name], 9), name)
            )
            expected.append(
                (
                    *map(int, key),
                    len(members),
                    next(iter(labels), None),
                    predicted,
                    mean_probs[predicted],
                )
            )
    assert_rows(answer(results.study_ensemble_job), expected)


def test_members_are_compared_with_ensemble_on_samples_they_scored(spark, tmp_path):
    runs_path = add_file(
        tmp_path,
        "runs",
        [(1, 7, "tree", 0, ["a", "b"], None), (2, 7, "bayes", 0, ["b", "a"], None)],
    )
    scored = [
        (1, 1, 0.0, 1.0, [0.4, 0.6]),
        (1, 2, 0.0, 1.0, [0.0, 1.0]),
        (2, 1, 1.0, 1.0, [0.1, 0.9]),
    ]
    results_path = add_file(
        tmp_path,
        "run_results",
        [(*row[:2], *[None] * 4, *row[2:], "TEST") for row in scored],
    )
    assert_rows(
        ensemble_job(spark, runs_path, results_path, str(tmp_path)),
        [(7, 1, 2, "a", "a", 0.65), (7, 2, 1, "a", "b", 1.0)],
    )
    members = spark.read.parquet(str(tmp_path / "members"))
    assert_rows(members, [(7, "tree", 1, 2, 0.0, 0.5), (7, "bayes", 2, 1, 1.0, 1.0)])


def test_confidence_intervals_match_row_level_bootstrap(spark, tables, answer):
    df = brute_force.read(tables, "run_results")
    rng = np.random.default_rng(0)
    df = df[
        (df["dataset_type"] == "TEST")
        & np.isfinite(df[["label", "prediction"]]).all(axis=1)
    ]
    actual = (
        answer(results.run_score_intervals).to_pandas().set_index(["run_id", "metric"])
    )
    assert len(actual) == 2 * df["run_id"].nunique()
    for run_id, run in df.groupby("run_id"):
        pairs = run[["label", "prediction"]].to_numpy()
        resampled = pd.DataFrame(
            brute_force.metrics(*rng.choice(pairs, len(pairs)).T) for _ in range(600)
        )
        for metric in ("accuracy", "f1"):
            count, score, lower, upper = actual.loc[run_id, metric]
            bounds = (
                np.quantile(resampled[metric], [0.002, 0.06, 0.94, 0.998])
                + np.array([-1, 1, -1, 1]) / count
            )
            assert (count, score) == (
                len(pairs),
                pytest.approx(brute_force.metrics(*pairs.T)[metric]),
            )
            assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]
    assert_rows(
        results.run_score_intervals(spark, tables),
        to_tuples(answer(results.run_score_intervals)),
    )


def test_all_default_sensitivity_trials_run_and_exceed_minimum_score(spark, small):
    trials = searches.setting_sensitivity(spark, small).toPandas()
    flowers = brute_force.examples(small)
    assert len(trials.drop_duplicates(["model", "setting_value"])) == len(trials) == 12
    split_sizes = (flowers["fold"] > 0).sum(), (flowers["fold"] == 0).sum()
    assert set(zip(trials["fit_rows"], trials["validation_rows"])) == {split_sizes}
    assert (
        trials[["fit_f1", "validation_f1"]].min(axis=1)
        > trials["model"].map(MIN_ACCURACY)
    ).all()
    assert (
        trials[trials["model"] == "tree"]
        .sort_values("setting_value")["fit_f1"]
        .diff()
        .max()
        < 0
    )


def test_trials_record_their_hyperparameters(spark, small, tmp_path):
    grids = {"tree": {"impurity": ["entropy"]}, "bayes": {"smoothing": [0.5]}}
    for trial in sensitivity_job(
        spark, table_path(small, "flowers"), str(tmp_path), FROM_PARQUET, grids
    ).collect():
        assert [json.loads(trial.settings)[trial.setting]] == grids[trial.model][
            trial.setting
        ]


def test_upload_scoring_preserves_valid_rows_and_values(spark, small, monkeypatch):
    monkeypatch.setattr("tepalkit.tuning.step_search.REG_STEPS", 2)
    monkeypatch.setattr("tepalkit.tuning.step_search.L1_STEP", 0.0)
    actual = studies.uploads_to_model_job(spark, small)
    valid_df = brute_force.complete(
        run_sql(small, uploads_sql.TYPED_ROWS).to_pandas()
    ).dropna(subset="species")
    assert actual.columns == [
        *valid_df.columns,
        "dataset_type",
        "predicted_species",
        "confidence",
    ]
    assert_rows(actual.select(*valid_df.columns), valid_df.itertuples(index=False))
    test = actual.where("dataset_type = 'TEST'").toPandas()
    assert len(test) / len(valid_df) == pytest.approx(0.3, abs=0.07)
    assert (test["species"] == test["predicted_species"]).mean() > 0.88


def test_upload_training_reconciles_line_counts_and_saves_evaluated_model(
    spark, awkward, tmp_path
):
    actual = upload_training_job(
        spark, restore_uploads(spark, awkward), str(tmp_path), 2, line_end=LINE_END
    ).toPandas()
    report = read_report(tmp_path)
    test = actual[actual["dataset_type"] == "TEST"]
    quarantine = pd.read_parquet(tmp_path / "lines" / "outcome=quarantined")
    assert len(actual) + len(quarantine) + report["header_lines"] == len(
        brute_force.read(awkward, "csv_lines")
    )
    assert ",,,," in set(quarantine[quarantine["verdict"] == "unusable"]["line"])
    assert report["last_accepted"]["accuracy"] == pytest.approx(
        (test["species"] == test["predicted_species"]).mean()
    )
    assert (
        Classifier.load(spark, str(tmp_path / "model")).settings == report["settings"]
    )
    assert (report["settings"]["solver"], report["settings"]["max_iterations"]) == (
        "l-bfgs",
        20,
    )
