"""Decision tree (MLlib) and random forest learners. Both train on unscaled features."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier

from tepalkit.models.forest import grow_forest
from tepalkit.models.learner import (
    SEED,
    Learner,
    Predictor,
    Settings,
    number,
    one_of,
    omit_settings,
)
from tepalkit.models.tree_model import MIN_GAIN, Forest, Nodes, MllibTrees
from tepalkit.operators.examples import Examples
from tepalkit.operators.scaling import UNSCALED

_GROWTH_SETTINGS = {
    "max_depth": number(5, 0, 30),
    "impurity": one_of("gini", "entropy"),
    "min_leaf_rows": number(1, 1),
    "max_bins": number(32, 2),
    "seed": number(SEED, 0),
}


class DecisionTree(Learner):
    name = "tree"
    scaling = UNSCALED
    settings = _GROWTH_SETTINGS
    # Default hyperparameter grid for tuning.
    grid = {"max_depth": (5, 7, 10), "impurity": ("gini", "entropy")}

    def fit_model(self, examples: Examples, settings: Settings) -> MllibTrees:
        estimator = DecisionTreeClassifier(
            featuresCol="_features",
            predictionCol="",
            rawPredictionCol="",
            maxDepth=settings["max_depth"],
            impurity=settings["impurity"],
            minInstancesPerNode=settings["min_leaf_rows"],
            minInfoGain=MIN_GAIN,
            maxBins=settings["max_bins"],
            seed=settings["seed"],
        )
        class_count = len(examples.classes)
        return MllibTrees(
            estimator.fit(self.mllib_input(examples, max(class_count, 2))), class_count
        )

    def family(self, settings: Settings) -> dict[str, Any]:
        """Return the settings that candidates must have in common to share one fit.

        Depth and tree count are excluded because smaller models can be derived by truncating the largest one.
        """
        return omit_settings(settings, "max_depth", "num_trees")

    def fit_family(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> Predictor:
        max_settings = {
            name: max(settings[name] for settings in candidates)
            for name in candidates[0]
        }
        nodes = self.fit(examples, **max_settings).model.nodes(examples.spark)
        sizes = [
            (settings.get("num_trees", 1), settings["max_depth"])
            for settings in candidates
        ]
        return nested_predictor(nodes, sizes)


class RandomForest(DecisionTree):
    """Trees trained on bootstrap samples, with sqrt(feature count) candidate features per split."""

    name = "forest"
    settings = {
        **_GROWTH_SETTINGS,
        "min_leaf_rows": number(5, 1),
        "num_trees": number(10, 1),
        "subsampling_rate": number(1.0, 1e-12, 1),
    }
    # Default hyperparameter grid for tuning.
    grid = {
        "num_trees": (5, 10, 15),
        "max_depth": (5, 7, 9),
        "subsampling_rate": (0.8, 0.9, 1.0),
    }

    def prepared_for_search(
        self, examples: Examples
    ) -> AbstractContextManager[Examples]:
        return examples.cached(merge_copies=True)

    def fit_model(self, examples: Examples, settings: Settings) -> Forest:
        return grow_forest(examples, settings)


def nested_predictor(nodes: Nodes, sizes: Sequence[tuple[int, int]]) -> Predictor:
    """Build a predictor that scores every ``(tree count, depth)`` in ``sizes`` in one traversal of the full trees."""
    class_probs = nodes.shares
    leaf_maps = {depth: nodes.cut_at(depth) for depth in {depth for _, depth in sizes}}
    max_depth = len(nodes.levels()) - 1

    def predict(features: np.ndarray) -> list[np.ndarray]:
        votes = {
            depth: np.zeros((len(features), class_probs.shape[1]))
            for depth in leaf_maps
        }
        predictions = {}
        for tree_count, root in enumerate(nodes.roots, start=1):
            node_ids = nodes.walk(root, features, max_depth)
            for depth, node_to_leaf in leaf_maps.items():
                votes[depth] += class_probs.take(node_to_leaf.take(node_ids), axis=0)
                if (tree_count, depth) in sizes:
                    predictions[tree_count, depth] = votes[depth].argmax(axis=1)
        return [predictions[size] for size in sizes]

    return predict
