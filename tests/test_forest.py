"""Test that a random forest trained on counts of binned examples behaves like one trained on individual rows."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tepalkit import Task
from tepalkit.models import FOREST, Classifier, forest
from tepalkit.models.tree_model import MllibTrees
from tepalkit.operators.examples import Examples
from tepalkit.tuning.cross_validation import cross_validate


def make_examples(spark, count, **columns):
    df = spark.range(count).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    return Examples.of(
        df, Task(tuple(name for name in columns if name != "y"), "y", "id")
    )


def test_tree_levels_scan_binned_counts_but_bootstrap_samples_per_row(
    spark, monkeypatch
):
    original_count_fn = forest._count
    cells_scanned = []
    monkeypatch.setattr(
        forest,
        "_count",
        lambda cells, *args: cells_scanned.append(cells.count())
        or original_count_fn(cells, *args),
    )
    examples = make_examples(spark, 32_000, x="id", y="id div 16000")
    nodes = FOREST.train(examples, num_trees=200, subsampling_rate=0.8).model.nodes(
        spark
    )
    sample_sizes = nodes.class_counts[nodes.roots].sum(axis=1)
    assert cells_scanned and max(cells_scanned) <= 33
    assert sample_sizes.mean() == pytest.approx(
        25_600, rel=0.002
    ) and sample_sizes.std() == pytest.approx(160, rel=0.2)


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_splits_match_mllib_on_separable_data_and_saved_model_round_trips(
    spark, tmp_path, monkeypatch, impurity
):
    monkeypatch.setattr(forest, "COUNTS_PER_PASS", 60)
    with FOREST.prepared(
        make_examples(spark, 5000, x="id % 10", y="int(id % 10 > 5) + int(id % 10 > 8)")
    ) as examples:
        classifier = FOREST.fit(examples, num_trees=3, impurity=impurity)
        estimator = RandomForestClassifier(
            featuresCol="_features", numTrees=3, impurity=impurity, seed=1
        )
        expected = MllibTrees(estimator.fit(FOREST.mllib_input(examples, 3)), 3)
        actual = classifier.model

    def get_splits(nodes):
        return [
            {
                heap_index: nodes.threshold[node]
                for heap_index, node in nodes.heap_numbers(n).items()
            }
            for n in range(3)
        ]

    assert (
        get_splits(actual.nodes(spark)) == get_splits(expected.nodes(spark))
        and actual.importances == expected.importances
    )
    classifier.save(spark, str(tmp_path))
    assert Classifier.load(spark, str(tmp_path)).model == actual


def test_bins_are_balanced_despite_offsets_and_outliers_and_isolate_rare_values(spark):
    columns = {
        "offset": "1e12 + id",
        "wild": "if(id = 0, -1e150, id)",
        "rare": "int(id > 0)",
        "fixed": "7",
    }
    offset_cuts, outlier_cuts, rare_cuts, constant_cuts = forest.cut_points(
        make_examples(spark, 1000, **columns, y="0"), 4
    )
    np.testing.assert_allclose(
        [offset_cuts - 1e12, outlier_cuts], [[249.5, 499.5, 749.5]] * 2, atol=2
    )
    assert (rare_cuts.tolist(), constant_cuts.tolist()) == ([0.5], [])


def test_grid_search_bins_deduplicated_examples_once_per_fold_and_matches_full_data_scores(
    spark,
):
    train = make_examples(
        spark,
        6000,
        x="id * id % 97",
        z="int(sqrt(id % 7))",
        y="(id * id % 97 + id % 7) div 40",
    ).train
    grid = {
        "num_trees": (2,),
        "max_depth": (2,),
        "max_bins": (8,),
        "subsampling_rate": (0.5, 1.0),
    }
    with FOREST.prepared_for_search(train) as deduplicated:
        with patch.object(
            forest, "cut_points", wraps=forest.cut_points
        ) as cut_points_spy:
            actual = cross_validate(FOREST, deduplicated, grid)
        assert (
            cut_points_spy.call_count == 3
            and deduplicated.rows.count() < train.count / 4
        )
    with FOREST.prepared(train) as all_examples:
        assert actual == cross_validate(FOREST, all_examples, grid)
