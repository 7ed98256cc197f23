"""Test the Newton solver for logistic regression and the batch sums it shares with held-out evaluation."""

from __future__ import annotations

import numpy as np
import pytest

from tepalkit.models import BAYES, LOGREG, Classifier, newton
from tepalkit.models.learner import make_predictor
from tepalkit.models.logistic import CONVERGED
from tepalkit.operators.batch_sums import sum_over_batches
from tepalkit.operators.metrics import evaluate
from tepalkit.plans.preparation import FROM_PARQUET
from tepalkit.plans.step_search import logistic_search_job
from tepalkit.queries.inputs import flower_examples
from tepalkit.tuning.held_out import evaluate_candidates
from tests import brute_force
from tests.support import add_file, get_ids_in_fold, read_report, session_settings


def get_coefficient_matrix(classifier):
    """Return the coefficients with one column per class and the intercepts in the first row."""
    return np.column_stack([classifier.model.biases[0], classifier.model.weights[0]]).T


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each pass the Newton solver makes over the data."""
    calls = []

    def record_call(*args):
        calls.append(args)
        return sum_over_batches(*args)

    monkeypatch.setattr(newton, "sum_over_batches", record_call)
    return calls


@pytest.mark.parametrize(
    ("reg_param", "elastic_net"),
    [(0.001, 0.0001), (0.02, 0.5), (0.01, 1.0), (5.0, 1.0)],
)
def test_elastic_net_fits_satisfy_optimality_conditions(
    spark, awkward, reg_param, elastic_net
):
    flowers = brute_force.examples(awkward)
    examples = flower_examples(spark, awkward)
    classifier = LOGREG.train(
        examples, reg_param=reg_param, elastic_net=elastic_net, **CONVERGED
    )
    coefs = get_coefficient_matrix(classifier)
    design = brute_force.add_intercept(brute_force.standardise(flowers, flowers))
    residuals = (
        brute_force.softmax(design @ coefs) - np.eye(coefs.shape[1])[flowers["label"]]
    )
    gradient = design.T @ residuals / len(design)
    assert gradient[0] == pytest.approx(0, abs=1e-6)

    weights, l1 = coefs[1:], reg_param * elastic_net
    updated_weights = weights - (gradient[1:] + (reg_param - l1) * weights)
    assert np.sign(updated_weights) * np.maximum(
        abs(updated_weights) - l1, 0
    ) == pytest.approx(weights, abs=1e-5)
    assert (weights == 0).mean() > 0.5 or elastic_net < 0.5


def test_warm_start_takes_few_passes_and_matches_cold_start(spark, small, passes):
    with LOGREG.prepared(flower_examples(spark, small)) as examples:
        fit = LOGREG.path(examples)
        fit(reg_param=0.02, **CONVERGED)
        initial_passes = len(passes)
        warm_started, _ = fit(reg_param=0.019, **CONVERGED)
        assert initial_passes <= 12 and len(passes) - initial_passes <= 2
        cold_started = LOGREG.fit(examples, reg_param=0.019, **CONVERGED)
    assert get_coefficient_matrix(warm_started) == pytest.approx(
        get_coefficient_matrix(cold_started), abs=1e-4
    )


def test_newton_and_lbfgs_converge_to_same_minimum(spark, small):
    with LOGREG.prepared(flower_examples(spark, small)) as examples:
        _, newton_objective = LOGREG.path(examples)(reg_param=0.05, **CONVERGED)
        _, mllib_objective = LOGREG.path(examples)(
            reg_param=0.05, **{**CONVERGED, "solver": "l-bfgs"}
        )
    assert mllib_objective == pytest.approx(newton_objective, abs=1e-10)


@pytest.mark.parametrize("solver", ["newton", "l-bfgs"])
def test_search_handles_sixty_classes_and_records_solver(
    spark, tmp_path, passes, monkeypatch, solver
):
    monkeypatch.setattr("tepalkit.tuning.step_search.REG_STEPS", 2)
    rows = [
        (
            key,
            key % 60 / 9,
            key % 5 / 2,
            key % 4 / 3,
            key % 7 / 9,
            f"kind {key % 60}",
            1,
        )
        for key in range(900)
    ]
    logistic_search_job(
        spark,
        add_file(tmp_path, "flowers", rows),
        str(tmp_path),
        1,
        FROM_PARQUET,
        solver,
    )
    saved_model = Classifier.load(spark, str(tmp_path / "model"))
    assert len(saved_model.classes) == 60 and bool(passes) == (solver == "newton")
    assert (
        saved_model.settings["solver"]
        == read_report(tmp_path)["settings"]["solver"]
        == solver
    )


def test_unregularised_fit_on_separable_classes_has_finite_weights(
    spark, tmp_path, passes
):
    rows = [
        (key, 1.0, 2.0, 3.0, float(n), "alba" if n < 9 else "rubra", 1)
        for n, key in enumerate(get_ids_in_fold(0, 10))
    ]
    add_file(tmp_path, "flowers", rows)
    examples = flower_examples(spark, str(tmp_path))
    classifier = LOGREG.train(examples, reg_param=0.0, **CONVERGED)
    assert np.isfinite(get_coefficient_matrix(classifier)).all() and len(passes) < 50
    assert classifier.score(examples.rows).filter("label != prediction").isEmpty()


@pytest.mark.parametrize("partitions", [5, None])
def test_batch_sums_include_each_row_exactly_once(spark, partitions):
    def compute_power_sums(values):
        return np.array([[len(values), values.sum()], [(values**2).sum(), 0]])

    df = spark.range(1000, numPartitions=5).filter("id >= 300")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        assert (
            sum_over_batches(df, compute_power_sums, partitions).tolist()
            == compute_power_sums(np.arange(300, 1000)).ravel().tolist()
        )
        assert (
            sum_over_batches(df.filter("id < 0"), compute_power_sums, partitions).size
            == 0
        )


def test_held_out_metrics_match_metrics_of_scored_rows(spark, awkward):
    examples = flower_examples(spark, awkward)
    classifier = BAYES.fit(examples.train)
    expected = evaluate(classifier.score(examples.test.rows)).first().asDict()
    with examples.test.cached(merge_copies=True) as deduplicated:
        assert deduplicated.rows.count() < deduplicated.count
        for held_out in (examples.test, deduplicated):
            assert evaluate_candidates(held_out, make_predictor([classifier])) == [
                pytest.approx(expected)
            ]
