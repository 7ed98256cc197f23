"""Test that the learners' optimised implementations match MLlib's results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.functions import vector_to_array

from tepalkit import Task
from tepalkit.models import (
    BAYES,
    FOREST,
    GAUSSIAN_BAYES,
    LOGREG,
    PERCEPTRON,
    TREE,
    Classifier,
    network_loss,
    softmax,
)
from tepalkit.models.perceptron import unpack_network
from tepalkit.operators.examples import Examples
from tepalkit.operators.scaling import STANDARD, Scaler
from tepalkit.queries.inputs import flower_examples
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import assert_rows, to_tuples


@pytest.mark.parametrize(
    ("learner", "model_type"), [(BAYES, "multinomial"), (GAUSSIAN_BAYES, "gaussian")]
)
def test_naive_bayes_matches_mllib(spark, small, learner, model_type):
    examples = flower_examples(spark, small)
    vectors = learner.mllib_input(examples, len(examples.classes))
    expected = (
        NaiveBayes(featuresCol="_features", modelType=model_type)
        .fit(vectors)
        .transform(vectors)
    )
    actual = learner.fit(examples).score(examples.rows).select("probability")
    np.testing.assert_allclose(
        to_tuples(actual),
        to_tuples(expected.select(vector_to_array("probability"))),
        atol=1e-9,
    )


def test_unpacked_network_matches_mllib(spark, small):
    examples = flower_examples(spark, small)
    vectors = PERCEPTRON.mllib_input(examples, len(examples.classes))
    layer_sizes = [4, 5, 3, len(examples.classes)]
    network = MultilayerPerceptronClassifier(
        featuresCol="_features", layers=layer_sizes, maxIter=5, seed=1
    ).fit(vectors)
    scored = network.transform(vectors).select(
        vector_to_array("_features"), vector_to_array("probability")
    )
    inputs, expected = map(np.array, zip(*scored.collect()))
    logits = unpack_network(network.weights.toArray(), layer_sizes).scores(inputs)
    np.testing.assert_allclose(brute_force.softmax(logits), expected, atol=1e-12)


@pytest.mark.parametrize(
    ("learner", "settings"),
    [
        (BAYES, {}),
        (GAUSSIAN_BAYES, {}),
        (LOGREG, {}),
        (PERCEPTRON, {"hidden_layers": (3, 2), "max_iterations": 9}),
    ],
)
def test_sql_and_arrow_scoring_match_on_edge_case_readings(
    spark, small, awkward, monkeypatch, learner, settings
):
    classifier = learner.train(flower_examples(spark, small).train, **settings)
    readings = spark.read.parquet(f"{awkward}/readings.parquet")
    sql_predictions = classifier.classify(readings)
    assert sql_predictions.where("isnan(confidence)").isEmpty()
    monkeypatch.setattr(softmax, "MAX_INLINE_PARAMETERS", 0)
    assert_rows(classifier.classify(readings), to_tuples(sql_predictions))


@pytest.mark.parametrize("inline_limit", [0, softmax.MAX_INLINE_PARAMETERS])
@pytest.mark.parametrize(
    "learner", [LOGREG, GAUSSIAN_BAYES, TREE], ids=lambda learner: learner.name
)
def test_extreme_values_are_scored_without_nan(
    spark, small, monkeypatch, learner, inline_limit
):
    monkeypatch.setattr(softmax, "MAX_INLINE_PARAMETERS", inline_limit)
    extreme_rows = [
        (1.7e308, -1.7e308, 1.7e308, 1.0),
        (5.0, 3.0, 1e200, 1.0),
        (-1.7e308,) * 4,
    ]
    scored = learner.train(flower_examples(spark, small)).score(
        spark.createDataFrame(extreme_rows, FEATURES)
    )
    assert [sum(row["probability"]) for row in scored.collect()] == pytest.approx(
        [1, 1, 1]
    )


def test_scoring_preserves_relative_magnitude_of_extreme_values(spark):
    model = softmax.Network([[[1.0, 0.0], [0.0, 1.0]]], [[0.0, 0.0]])
    classifier = Classifier(
        "logreg",
        {},
        ("x", "y"),
        "larger",
        ("x", "y"),
        Scaler(STANDARD, [0, 0], [1, 1]),
        model,
    )
    readings = spark.createDataFrame([(1e150, 1e200)], "x double, y double")
    assert to_tuples(classifier.classify(readings)) == [(1e150, 1e200, "y", 1.0)]


def test_perceptron_uses_and_records_block_size(spark, small):
    with PERCEPTRON.prepared(flower_examples(spark, small)) as examples:
        default, custom = (
            PERCEPTRON.fit(examples, max_iterations=3, **params)
            for params in ({}, {"block_size": 1000})
        )
    assert (default.settings["block_size"], custom.settings["block_size"]) == (
        128,
        1000,
    )
    assert not np.allclose(default.model.weights[0], custom.model.weights[0])


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_truncating_deep_tree_matches_training_shallow_tree(spark, small, impurity):
    examples = flower_examples(spark, small)
    flowers = brute_force.examples(small)
    candidates = [
        TREE.complete({"max_depth": depth, "impurity": impurity})
        for depth in (0, 2, 5, 9)
    ]
    with TREE.prepared(examples.train) as train:
        family_predictions = TREE.fit_family(train, candidates)(
            flowers[FEATURES].to_numpy()
        )
        nodes = TREE.fit(train, **candidates[-1]).model.nodes(spark)
        node_indices = np.zeros(len(flowers), dtype=int)
        for _ in range(9):
            node_indices = nodes.descend(node_indices, flowers[FEATURES].to_numpy())
        for params, predictions in zip(candidates, family_predictions):
            expected = (
                TREE.fit(train, **params)
                .score(examples.rows)
                .orderBy("flower_id")
                .toPandas()
            )
            assert (expected["prediction"] == predictions).all()
            truncated_probabilities = nodes.shares[
                nodes.cut_at(params["max_depth"])[node_indices]
            ]
            np.testing.assert_allclose(
                truncated_probabilities, np.stack(expected["probability"])
            )


def test_largest_forest_in_family_matches_standalone_fit(spark, small):
    examples = flower_examples(spark, small)
    flowers = brute_force.examples(small)
    candidates = [
        FOREST.complete({"num_trees": num_trees, "max_depth": depth})
        for num_trees, depth in ((2, 3), (6, 7))
    ]
    with FOREST.prepared(examples.train) as train:
        subforest_predictions, full_predictions = FOREST.fit_family(train, candidates)(
            flowers[FEATURES].to_numpy()
        )
        expected = (
            FOREST.fit(train, **candidates[-1])
            .score(examples.rows)
            .orderBy("flower_id")
            .toPandas()
        )
    assert (expected["prediction"] == full_predictions).all()
    assert 0.8 < (subforest_predictions == full_predictions).mean() < 1


@pytest.mark.parametrize(
    "given",
    [
        {"block_size": 1},
        {"hidden_layers": (5, 4)},
        {"solver": "gd", "step_size": 0.5, "block_size": 32},
    ],
)
def test_perceptron_on_weighted_deduplicated_rows_matches_mllib_on_all_rows(
    spark, monkeypatch, given
):
    monkeypatch.setattr("tepalkit.operators.examples.ROWS_PER_PARTITION_STEP", 100)
    monkeypatch.setattr(network_loss, "MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(
        network_loss, "MAX_COLLECTED_TASKS", 1 if "solver" in given else 2
    )
    df = spark.range(1000).selectExpr(
        "id", "id % 11 AS x", "id % 7 AS weight", "(id % 11 + id % 3) div 5 AS y"
    )
    params = PERCEPTRON.complete({**given, "max_iterations": 15})
    with PERCEPTRON.prepared(
        Examples.of(df, Task(("x", "weight"), "y", "id"))
    ) as examples:
        sample_weights = network_loss.weighted_examples(
            examples, params["block_size"]
        ).toPandas()["_weight"]
        actual = PERCEPTRON.fit(examples, **params).model
        layer_sizes = [2, *params["hidden_layers"], 3]
        estimator = MultilayerPerceptronClassifier(
            featuresCol="_features", layers=layer_sizes, maxIter=15, seed=42
        )
        estimator.setParams(
            solver=params["solver"],
            stepSize=params["step_size"],
            blockSize=params["block_size"],
        )
        expected = unpack_network(
            estimator.fit(PERCEPTRON.mllib_input(examples, 3)).weights.toArray(),
            layer_sizes,
        )
    assert (len(sample_weights), sample_weights.sum()) == (
        df.drop("id").distinct().count(),
        pytest.approx(1),
    )
    for actual_values, expected_values in zip(
        actual.weights + actual.biases, expected.weights + expected.biases, strict=True
    ):
        np.testing.assert_allclose(actual_values, expected_values, atol=1e-7)
