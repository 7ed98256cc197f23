"""Test the proportions, determinism and invariants of splits whose exact row assignment is unspecified."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tepalkit import FLOWERS, Task
from tepalkit.operators.examples import Examples
from tepalkit.operators.splitting import Split
from tepalkit.queries import splits
from tepalkit.queries.inputs import usable_flowers
from tests import brute_force
from tests.support import assert_rows, to_tuples

CONTENT_COLUMNS = [*FLOWERS.features, FLOWERS.target]


def assert_about_70_percent_train(assignments):
    assert abs(
        (assignments == "TRAIN").sum() - 0.7 * len(assignments)
    ) <= 5 * math.sqrt(0.21 * len(assignments))


def test_random_split_is_uniform_across_species_and_ids(spark, medium):
    actual = (
        splits.split_seeded_random(spark, medium).toPandas().sort_values("flower_id")
    )
    assert actual["flower_id"].tolist() == sorted(
        brute_force.read(medium, "flowers")["flower_id"]
    )
    assignments = actual["dataset_type"].to_numpy()
    by_species = [
        group["dataset_type"] for _, group in actual.groupby("species", dropna=False)
    ]
    for subset in (assignments, *by_species, *np.array_split(assignments, 10)):
        assert_about_70_percent_train(subset)


@pytest.mark.parametrize("rule", ["id", "content", "random"])
def test_splits_are_independent_of_partitioning(spark, awkward, rule):
    flowers = usable_flowers(spark, awkward)
    assert_rows(
        Split(rule).assign(flowers.repartition(5), FLOWERS),
        to_tuples(Split(rule).assign(flowers, FLOWERS)),
    )


def test_different_seeds_give_independent_splits(spark, medium):
    flowers = usable_flowers(spark, medium).orderBy("flower_id")
    first, second = (
        Split("random", seed=seed).assign(flowers, FLOWERS).toPandas()["dataset_type"]
        for seed in (1, 2)
    )
    assert_about_70_percent_train(second[first == "TRAIN"])


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_content_split_keeps_duplicates_together(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    actual = (
        splits.split_by_content(spark, tables_dir)
        .toPandas()
        .set_index("flower_id")
        .sort_index()
    )
    flowers = brute_force.examples(tables_dir)
    assert actual.index.equals(flowers.index)
    groups = flowers.join(actual).groupby(CONTENT_COLUMNS)
    assert (actual["copies"] == groups["copies"].transform("size")).all() and actual[
        "copies"
    ].max() > 1
    assert (groups["dataset_type"].nunique() == 1).all()
    for _, assignments in groups["dataset_type"].first().groupby("species"):
        assert_about_70_percent_train(assignments)


def test_content_split_treats_signed_zeros_as_equal(spark):
    signed_zero_rows = [(zero, f"class {n}") for n in range(20) for zero in (0.0, -0.0)]
    df = spark.createDataFrame(signed_zero_rows, "x double, y string")
    assert (
        Split("content")
        .assign(df, Task(("x",), "y"))
        .select("y", "fold")
        .distinct()
        .count()
        == 20
    )


def test_custom_train_ratio_and_fold_count(spark, medium):
    examples = Examples.of(
        usable_flowers(spark, medium), FLOWERS, Split(train_tenths=5, folds=5)
    )
    fold_fractions = [
        examples.in_fold(fold).rows.count() / examples.count for fold in range(5)
    ]
    assert fold_fractions == pytest.approx([0.1] * 5, abs=0.01)


def test_scaler_can_be_fitted_on_training_set_only(spark, awkward):
    examples = Examples.of(usable_flowers(spark, awkward), FLOWERS).scaled_on_train()
    train = brute_force.examples(awkward).query("is_train")[brute_force.FEATURES]
    assert examples.test.scaler("standard").offsets == pytest.approx(
        train.mean().tolist()
    )


def test_invalid_splits_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="unknown split rule"):
        Split("stratified")
    with pytest.raises(ValueError, match="at least 2 folds"):
        Split(folds=1)
    with pytest.raises(ValueError, match="without a key"):
        Split("id").assign(spark.range(1), Task(("x",), "y"))
