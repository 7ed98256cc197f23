"""Tests for degenerate input: empty tables, a single class and constant features."""

from __future__ import annotations

import pytest

from tepalkit.models import GAUSSIAN_BAYES, LEARNERS
from tepalkit.queries import features
from tepalkit.queries.inputs import flower_examples
from tests.support import SCHEMAS, add_file, get_ids_in_fold, run_queries_concurrently
from tests.test_queries_against_sql import REFERENCE_SQL

IDS_ACROSS_SPLITS = [
    key for fold in (0, 1, 2, None) for key in get_ids_in_fold(fold, 3)
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def constant(tmp_path_factory):
    """Write a flowers table with constant features and a 2:1 alba-to-rubra ratio in every fold and the TEST split."""
    data_dir = tmp_path_factory.mktemp("constant")
    for species, keys in (
        ("alba", IDS_ACROSS_SPLITS[0::3] + IDS_ACROSS_SPLITS[1::3]),
        ("rubra", IDS_ACROSS_SPLITS[2::3]),
    ):
        add_file(
            data_dir,
            "flowers",
            [(key, 0.1, 0.7, 0.0, -3.3, species, None) for key in keys],
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def answer_on_empty(spark, empty):
    return run_queries_concurrently(spark, empty, REFERENCE_SQL)


@pytest.mark.parametrize(
    "learner", [*LEARNERS.values(), GAUSSIAN_BAYES], ids=lambda learner: learner.name
)
def test_learners_fall_back_to_class_priors_on_constant_features(
    spark, constant, learner
):
    examples = flower_examples(spark, constant)
    predictions = learner.train(examples.train).classify(examples.test.rows).collect()
    assert {row["predicted_species"] for row in predictions} == {"alba"}
    assert predictions[0]["confidence"] == pytest.approx(2 / 3, abs=0.15)


@pytest.mark.parametrize(
    "learner", [*LEARNERS.values(), GAUSSIAN_BAYES], ids=lambda learner: learner.name
)
def test_learners_accept_a_single_class(spark, tmp_path, learner):
    add_file(
        tmp_path,
        "flowers",
        [(key, 1.0, 2.0, 3.0, float(key), "alba", 1) for key in IDS_ACROSS_SPLITS],
    )
    examples = flower_examples(spark, str(tmp_path))
    scored = learner.train(examples.train).score(examples.rows).collect()
    assert [(row["prediction"], row["probability"]) for row in scored] == [
        (0.0, [1.0])
    ] * len(IDS_ACROSS_SPLITS)


@pytest.mark.parametrize(
    "learner", [*LEARNERS.values(), GAUSSIAN_BAYES], ids=lambda learner: learner.name
)
def test_class_without_training_rows_has_zero_probability(spark, tmp_path, learner):
    species_by_id = dict.fromkeys(get_ids_in_fold(None, 5), "unseen") | dict(
        zip(get_ids_in_fold(0, 4), ["alba", "rubra"] * 2)
    )
    rows = [
        (key, 1.0, 2.0, 3.0, 99.0 * (species == "unseen"), species, 1)
        for key, species in species_by_id.items()
    ]
    add_file(tmp_path, "flowers", rows)
    examples = flower_examples(spark, str(tmp_path))
    scored = learner.train(examples.train).score(examples.rows).collect()
    assert examples.classes[0] == "unseen" and {
        row["probability"][0] for row in scored
    } == {0.0}
