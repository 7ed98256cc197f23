"""End-to-end tests for training jobs: output rows, reports, held-out accuracy and resuming after failure."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tepalkit.models import BAYES, GAUSSIAN_BAYES, LEARNERS, TREE, Classifier
from tepalkit.models.trees import DecisionTree
from tepalkit.operators.metrics import METRICS
from tepalkit.plans import training
from tepalkit.plans.preparation import FROM_EXPORT
from tepalkit.plans.training import comparison_job, tuned_job
from tepalkit.queries import searches, studies
from tepalkit.queries.inputs import export_flowers_csv
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import assert_rows, read_report, run_queries_concurrently, to_tuples

MIN_ACCURACY = {
    "logreg": 0.9,
    "tree": 0.85,
    "forest": 0.88,
    "bayes": 0.6,
    "perceptron": 0.88,
}
TUNED_JOBS = {model: getattr(studies, f"{model}_tuned_job") for model in LEARNERS}


def check_results(results: pd.DataFrame, tables_dir: str) -> np.ndarray:
    """Assert the invariants common to every learner's scored rows and return probabilities ordered by flower id."""
    flowers = brute_force.examples(tables_dir)
    results = results.set_index("flower_id").sort_index()
    assert results.index.equals(flowers.index)
    assert results[FEATURES].equals(flowers[FEATURES])
    assert (results["label"] == flowers["label"]).all()
    assert (
        results["dataset_type"] == np.where(flowers["is_train"], "TRAIN", "TEST")
    ).all()
    probability = np.stack(results["probability"])
    assert probability.shape[1] == flowers["species"].nunique()
    assert (probability >= 0).all()
    assert probability.sum(axis=1) == pytest.approx(1)
    assert (results["prediction"] == probability.argmax(axis=1)).all()
    return probability


@pytest.fixture(scope="module")
def study(spark, small, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("study")
    return out_dir, comparison_job(
        spark, export_flowers_csv(spark, small), str(out_dir)
    ).toPandas().set_index("model")


@pytest.fixture(scope="module")
def answer_on_awkward(spark, awkward):
    return run_queries_concurrently(
        spark, awkward, [studies.five_model_comparison_job, *TUNED_JOBS.values()]
    )


@pytest.mark.parametrize("model", LEARNERS)
def test_comparison_saves_valid_results_and_reports_metrics(study, small, model):
    out_dir, ranking = study
    results = pd.read_parquet(out_dir / model / "results")
    check_results(results, small)
    test = results[results["dataset_type"] == "TEST"]
    expected = brute_force.metrics(test["label"], test["prediction"])
    assert expected["accuracy"] > MIN_ACCURACY[model]
    assert ranking.loc[model, list(METRICS)].to_dict() == pytest.approx(expected)
    assert ranking.loc[model, "test_rows"] == len(test)

    report = read_report(out_dir / model)
    assert report["unusable_rows"] == len(brute_force.read(small, "flowers")) - len(
        results
    )


@pytest.mark.parametrize("model", LEARNERS)
def test_job_refits_best_cross_validation_candidate(spark, study, small, model):
    best = (
        getattr(searches, f"{model}_cv_scores")(spark, small).where("is_best").first()
    )
    saved = Classifier.load(spark, str(study[0] / model / "model")).settings
    formatted = {
        name: ",".join(map(str, value)) if isinstance(value, list) else value
        for name, value in saved.items()
    }
    assert all(formatted[name] == best[name] for name in LEARNERS[model].grid)
    assert read_report(study[0] / model)["cross_validated_f1"] == pytest.approx(
        best["mean_f1"]
    )


@pytest.mark.parametrize("model", LEARNERS)
def test_saved_model_reproduces_saved_results(spark, study, model):
    results = spark.read.parquet(str(study[0] / model / "results"))
    loaded = Classifier.load(spark, str(study[0] / model / "model"))
    assert_rows(
        loaded.score(results.drop("probability", "prediction")).select(
            *results.columns
        ),
        to_tuples(results),
    )


def test_comparison_ranks_by_accuracy_then_f1_then_name(study):
    ranking = (
        study[1]
        .round(9)
        .reset_index()
        .sort_values(["accuracy", "f1", "model"], ascending=[False, False, True])
    )
    assert ranking["place"].tolist() == [1, 2, 3, 4, 5]


def test_forest_report_includes_feature_importances(study):
    importances = read_report(study[0] / "forest")["importances"]
    assert list(importances) == FEATURES
    assert sum(importances.values()) == pytest.approx(1)


def test_logistic_log_odds_are_affine_in_features(spark, small):
    probability = check_results(
        studies.logreg_tuned_job(spark, small).toPandas(), small
    )
    design_matrix = brute_force.add_intercept(
        brute_force.examples(small)[FEATURES].to_numpy()
    )
    log_odds = np.log(probability[:, 1:] / probability[:, :1])
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )


def test_tree_probabilities_match_training_label_distribution_per_leaf(
    awkward, answer_on_awkward
):
    results = answer_on_awkward(studies.tree_tuned_job).to_pandas()
    check_results(results, awkward)
    train = results[results["dataset_type"] == "TRAIN"]
    for probability, leaf in train.groupby(train["probability"].map(tuple)):
        label_distribution = np.bincount(
            leaf["label"].astype(int), minlength=len(probability)
        ) / len(leaf)
        assert label_distribution == pytest.approx(probability)


@pytest.mark.parametrize("model", LEARNERS)
def test_jobs_handle_unusual_class_names_and_classes_missing_from_train(
    awkward, answer_on_awkward, model
):
    results = answer_on_awkward(TUNED_JOBS[model]).to_pandas()
    check_results(results, awkward)
    test = results[results["dataset_type"] == "TEST"]
    standalone_metrics = brute_force.metrics(test["label"], test["prediction"])
    # Multinomial naive Bayes has no accuracy guarantee; its output is checked against SQL instead.
    assert model == "bayes" or standalone_metrics["accuracy"] > MIN_ACCURACY[model]
    comparison = (
        answer_on_awkward(studies.five_model_comparison_job)
        .to_pandas()
        .set_index("model")
    )
    assert comparison.loc[model, list(METRICS)].to_dict() == pytest.approx(
        standalone_metrics
    )


def test_rerun_overwrites_results(spark, small, awkward, tmp_path, capsys):
    tuned_job(spark, BAYES, export_flowers_csv(spark, small), str(tmp_path))
    assert "only showing top 20 rows" in capsys.readouterr().out
    tuned_job(
        spark, BAYES, export_flowers_csv(spark, awkward), str(tmp_path), FROM_EXPORT
    )
    check_results(pd.read_parquet(tmp_path / "bayes" / "results"), awkward)


def test_comparison_resumes_unfinished_models_and_retrains_on_new_input(
    spark, small, awkward, tmp_path, monkeypatch
):
    csv_path = export_flowers_csv(spark, small)
    learners = [BAYES, GAUSSIAN_BAYES, TREE]
    with monkeypatch.context() as patch:
        patch.setattr(DecisionTree, "fit_model", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            comparison_job(spark, csv_path, str(tmp_path), FROM_EXPORT, learners)

    tuned_models = []
    original_cross_validate = training.cross_validate

    def spy_cross_validate(learner, *args):
        tuned_models.append(learner.name)
        return original_cross_validate(learner, *args)

    monkeypatch.setattr(training, "cross_validate", spy_cross_validate)
    resumed = to_tuples(
        comparison_job(spark, csv_path, str(tmp_path), FROM_EXPORT, learners)
    )
    assert tuned_models == ["tree"]
    assert_rows(
        comparison_job(spark, csv_path, str(tmp_path), FROM_EXPORT, learners), resumed
    )
    assert tuned_models == ["tree"]
    comparison_job(
        spark, export_flowers_csv(spark, awkward), str(tmp_path), FROM_EXPORT, learners
    )
    assert sorted(tuned_models[1:]) == ["bayes", "gaussian_bayes", "tree"]
