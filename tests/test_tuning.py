"""Tests for cross-validation and stepwise hyperparameter search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tepalkit import FLOWERS, MEASUREMENTS
from tepalkit.models import BAYES, FOREST, LOGREG, PERCEPTRON, TREE
from tepalkit.models.trees import RandomForest
from tepalkit.operators.examples import Examples
from tepalkit.plans.step_search import validated_logistic_search
from tepalkit.queries import searches, splits, studies
from tepalkit.queries.inputs import flower_examples
from tepalkit.tuning.cross_validation import SearchResult, cross_validate, expand_grid
from tepalkit.tuning.step_search import (
    L1_STEP,
    MAX_L1_STEPS,
    TRIAL_SETTINGS,
    search_logistic,
    steps,
    stop_reason,
    walk,
)
from tests import brute_force
from tests.support import add_file, assert_rows, get_ids_in_fold, read_report, to_tuples

QUERIES = [
    searches.perceptron_cv_scores,
    searches.logreg_line_search_validated,
    studies.logreg_line_search_job,
    searches.logreg_cv_scores,
    searches.forest_cv_scores,
    searches.tree_cv_scores,
]


def check_fold_scores(scores, learner, tables_dir, min_f1):
    table = scores.to_pandas().sort_values(["candidate", "fold"])
    candidates = expand_grid(learner.grid)
    fold_sizes = (
        brute_force.examples(tables_dir)
        .query("is_train")
        .groupby("fold")
        .size()
        .tolist()
    )
    assert table["held_out_rows"].tolist() == fold_sizes * len(candidates)
    assert (table["f1"] > min_f1).all()
    mean_f1 = table.groupby("candidate")["f1"].mean()
    assert table["mean_f1"].tolist() == pytest.approx(
        table["candidate"].map(mean_f1).tolist()
    )
    assert (table["is_best"] == (table["candidate"] == mean_f1.round(9).idxmax())).all()
    return table


def get_mllib_avg_metrics(spark, tables_dir, estimator, grid):
    examples_df = flower_examples(spark, tables_dir).rows
    vectors = VectorAssembler(inputCols=list(MEASUREMENTS), outputCol="raw").transform(
        examples_df
    )
    vectors = (
        StandardScaler(inputCol="raw", outputCol="standard", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder.addGrid(estimator.getParam(name), values)
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=builder.build(),
        evaluator=MulticlassClassificationEvaluator(),
        foldCol="fold",
        parallelism=6,
    )
    return validator.fit(vectors.where("dataset_type = 'TRAIN'")).avgMetrics


def test_tree_scores_match_mllib_cross_validator(spark, answer, tables):
    table = check_fold_scores(answer(searches.tree_cv_scores), TREE, tables, 0.8)
    grid = {"maxDepth": [5, 7, 10], "impurity": ["gini", "entropy"]}
    expected = get_mllib_avg_metrics(
        spark, tables, DecisionTreeClassifier(featuresCol="raw"), grid
    )
    assert table["mean_f1"].tolist()[::3] == pytest.approx(expected)


def test_logistic_scores_match_mllib_on_unaggregated_rows(spark, small):
    table = check_fold_scores(
        searches.logreg_cv_scores(spark, small).toArrow(), LOGREG, small, 0.85
    )
    estimator = LogisticRegression(
        featuresCol="standard", maxIter=20, standardization=False
    )
    expected = get_mllib_avg_metrics(
        spark,
        small,
        estimator,
        {"regParam": [0.001, 0.002], "elasticNetParam": [1e-4, 1e-5]},
    )
    assert table["mean_f1"].tolist()[::3] == pytest.approx(expected, abs=0.002)


def test_logistic_scores_use_only_classes_in_training_folds(spark, answer, tables):
    table = check_fold_scores(answer(searches.logreg_cv_scores), LOGREG, tables, 0.85)
    flowers = brute_force.examples(tables)
    estimator = LogisticRegression(
        regParam=0.001, elasticNetParam=1e-4, maxIter=20, standardization=False
    )
    for fold in range(3):
        train = flowers.query(f"is_train and fold != {fold}")
        held_out = flowers.query(f"fold == {fold}")
        train_classes, labels = np.unique(train["label"], return_inverse=True)
        rows = zip(
            labels.tolist(), map(Vectors.dense, brute_force.standardise(train, flowers))
        )
        model = estimator.fit(
            spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
        )
        coefficients = np.column_stack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
        )
        logits = (
            brute_force.add_intercept(brute_force.standardise(held_out, flowers))
            @ coefficients.T
        )
        expected = brute_force.metrics(
            held_out["label"], train_classes[logits.argmax(axis=1)]
        )
        assert table["f1"].iloc[fold] == pytest.approx(expected["f1"])


def test_forest_scores_cover_grid_in_order(answer, tables):
    table = check_fold_scores(answer(searches.forest_cv_scores), FOREST, tables, 0.8)
    params = (
        table[["num_trees", "max_depth", "subsampling_rate"]].to_numpy()[::3].tolist()
    )
    assert (
        params[:4] == [[5, 5, 0.8], [5, 5, 0.9], [5, 5, 1.0], [5, 7, 0.8]]
        and len(params) == 27
    )


def test_perceptron_scores_cover_grid_in_order(answer, tables):
    table = check_fold_scores(
        answer(searches.perceptron_cv_scores), PERCEPTRON, tables, 0.8
    )
    params = table[["hidden_layers", "step_size"]].to_numpy()[::3].tolist()
    assert params == [["5,4", 0.05], ["5,4", 0.1], ["8", 0.05], ["8", 0.1]]


def test_step_size_affects_only_gradient_descent(spark, small):
    with PERCEPTRON.prepared(flower_examples(spark, small).train) as train:
        for solver, differs in (("l-bfgs", False), ("gd", True)):
            base_params = {"solver": solver, "max_iterations": 3}
            params = [
                PERCEPTRON.complete({**base_params, "step_size": size})
                for size in (0.05, 1)
            ]
            assert (
                PERCEPTRON.family(params[0]) != PERCEPTRON.family(params[1])
            ) == differs
            assert (
                PERCEPTRON.fit(train, **params[0]).model
                != PERCEPTRON.fit(train, **params[1]).model
            ) == differs


def test_resumed_search_computes_only_missing_scores(
    spark, small, awkward, tmp_path, monkeypatch
):
    grid = {"num_trees": (2, 3), "subsampling_rate": (0.5, 1.0)}
    original_fit_model = RandomForest.fit_model
    fitted_rates = []
    failing_rates = {1.0}

    def spy_fit_model(learner, examples, settings):
        if settings["subsampling_rate"] in failing_rates:
            raise InterruptedError
        fitted_rates.append(settings["subsampling_rate"])
        return original_fit_model(learner, examples, settings)

    def run_search(tables_dir, store_path):
        fitted_rates.clear()
        with FOREST.prepared(flower_examples(spark, tables_dir).train) as train:
            return cross_validate(FOREST, train, grid, store_path=store_path).table(
                spark
            )

    monkeypatch.setattr(RandomForest, "fit_model", spy_fit_model)
    with pytest.raises(InterruptedError):
        run_search(small, str(tmp_path))
    failing_rates.clear()
    # Simulate a truncated score file.
    (next(tmp_path.iterdir()) / "torn.json").write_text('{"abc": [{"f1"')
    resumed = run_search(small, str(tmp_path))
    assert fitted_rates == [1.0] * 3
    assert_rows(resumed, to_tuples(run_search(small, None)))
    assert_rows(resumed, to_tuples(run_search(small, str(tmp_path))))
    assert fitted_rates == []
    run_search(awkward, str(tmp_path))
    assert sorted(fitted_rates) == [0.5] * 3 + [1.0] * 3


def test_selects_first_candidate_on_tie():
    scores = [[{"f1": value}] for value in (0.5, 0.7, 0.7 + 1e-13, 0.6)]
    assert SearchResult([{"n": n} for n in range(4)], scores, "f1").best_settings == {
        "n": 1
    }


@pytest.mark.parametrize(
    "query",
    [
        splits.kfold_assign,
        searches.bayes_cv_scores,
        searches.forest_cv_scores,
        studies.logreg_tuned_job,
    ],
)
def test_raises_on_empty_fold(spark, tmp_path, query):
    add_file(
        tmp_path,
        "flowers",
        [
            (key, 1.0, 2.0, 3.0, 4.0, "alba", 1)
            for key in get_ids_in_fold(0, 3) + get_ids_in_fold(1, 3)
        ],
    )
    with pytest.raises(ValueError, match="fold 2 is empty"):
        query(spark, str(tmp_path))


@pytest.mark.parametrize(("fold", "missing"), [(0, "training"), (1, "held-out")])
def test_step_search_requires_training_and_held_out_rows(
    spark, tmp_path, fold, missing
):
    add_file(
        tmp_path,
        "flowers",
        [(key, 1.0, 2.0, 3.0, 4.0, "alba", 1) for key in get_ids_in_fold(fold, 3)],
    )
    with pytest.raises(ValueError, match=f"no usable {missing} rows"):
        searches.bayes_line_search(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"grid": {"smoothing": [-1.0]}}, "invalid bayes settings"),
        ({"grid": {"depth": [1]}}, "invalid bayes settings"),
        ({"grid": {"smoothing": []}}, "without values"),
        ({"metric": "luck"}, "unknown metric"),
    ],
)
def test_raises_on_invalid_grid_or_metric(spark, small, arguments, message):
    with pytest.raises(ValueError, match=message):
        cross_validate(BAYES, flower_examples(spark, small).train, **arguments)


@pytest.mark.parametrize(
    ("accuracies", "best", "outcomes", "reason"),
    [
        ([0.8, 0.8, 0.9, 0.85, 0.99], 0.0, "aaars", "accuracy dropped at step 3"),
        ([0.0, 0.1, 0.2], 0.0, "aaa", "its last step was reached"),
        ([0.8, 0.95], 0.9, "rs", "accuracy dropped at step 0"),
    ],
)
def test_step_search_continues_on_ties_and_stops_at_first_accuracy_drop(
    accuracies, best, outcomes, reason
):
    remaining = iter(accuracies)
    trials = walk(1, [{"n": n} for n in range(len(accuracies))], remaining, best)
    assert "".join(trial.outcome[0] for trial in trials) == outcomes
    assert len(list(remaining)) == outcomes.count("s")
    assert stop_reason(trials, 1) == reason


def test_phase_two_can_reach_but_not_exceed_pure_l1_penalty(spark, small):
    assert steps(0.0, L1_STEP, MAX_L1_STEPS)[-1] == 1.0
    examples = flower_examples(spark, small)
    with pytest.raises(ValueError, match="phase 2 takes"):
        search_logistic(examples.train, examples.test, MAX_L1_STEPS + 1)


def test_logistic_search_follows_acceptance_and_early_stopping_rules(
    spark, answer, tables
):
    trials = sorted(to_tuples(answer(studies.logreg_line_search_job)))
    assert [row[:2] for row in trials] == [
        (phase, step) for phase in (1, 2) for step in range(20)
    ]
    examples = flower_examples(spark, tables)
    flowers = brute_force.examples(tables)
    for _, _, reg_param, _, _, accuracy, _ in trials[:20]:
        assert accuracy in (
            None,
            brute_force.fit_and_evaluate_ridge(flowers, reg_param)["accuracy"],
        )
    best_accuracy = 0
    best_params = None
    stopped_phases = set()
    for phase, step, reg_param, elastic_net, test_rows, accuracy, outcome in trials:
        expected = (
            (0.02 - 0.001 * step, 0) if phase == 1 else (best_params[0], 0.00002 * step)
        )
        assert (reg_param, elastic_net, test_rows) == pytest.approx(
            (*expected, examples.test.count)
        )
        if phase in stopped_phases:
            assert (accuracy, outcome) == (None, "skipped")
        elif accuracy >= best_accuracy:
            assert outcome == "accepted" and accuracy > 0.88
            best_accuracy = accuracy
            best_params = (reg_param, elastic_net)
        else:
            assert outcome == "rejected" and accuracy > 0.88
            stopped_phases.add(phase)
    refit = LOGREG.train(
        examples.train,
        reg_param=best_params[0],
        elastic_net=best_params[1],
        **TRIAL_SETTINGS["newton"],
    )
    scored = refit.score(examples.test.rows)
    assert scored.where(
        "label = prediction"
    ).count() / examples.test.count == pytest.approx(best_accuracy)


def test_validated_search_reports_test_accuracy_of_selected_params(answer, tables):
    (result,) = answer(searches.logreg_line_search_validated).to_pylist()
    flowers = brute_force.examples(tables)
    assert (result["validation_rows"], result["test_rows"]) == (
        (flowers["fold"] == 0).sum(),
        (flowers["fold"] < 0).sum(),
    )
    assert result["validation_accuracy"] > 0.88
    assert (
        result["test_accuracy"]
        == brute_force.fit_and_evaluate_ridge(flowers, result["reg_param"])["accuracy"]
        > 0.88
    )


def test_validated_search_has_no_test_label_leakage(spark, small, tmp_path):
    examples = flower_examples(spark, small)
    baseline = validated_logistic_search(
        examples, str(tmp_path / "honest"), l1_steps=2
    ).first()
    assert baseline["validation_accuracy"] > 0.88 and baseline["test_accuracy"] > 0.88
    assert (baseline["validation_rows"], baseline["test_rows"]) == (
        examples.in_fold(0).count,
        examples.test.count,
    )
    assert (
        read_report(tmp_path / "honest")["last_accepted"]["accuracy"]
        == baseline["validation_accuracy"]
    )

    relabelled = examples.rows.selectExpr(
        "flower_id", *MEASUREMENTS, "if(fold IS NULL, 'other', species) AS species"
    )
    masked = validated_logistic_search(
        Examples.of(relabelled, FLOWERS), str(tmp_path / "blind"), l1_steps=2
    ).first()
    assert masked.asDict() == {**baseline.asDict(), "test_accuracy": 0.0}
    trials = [
        spark.read.parquet(str(tmp_path / name / "trials"))
        for name in ("honest", "blind")
    ]
    assert_rows(trials[0], to_tuples(trials[1]))
