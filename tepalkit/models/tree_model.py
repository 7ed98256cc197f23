"""Fitted decision tree and random forest models: scoring and an array-based node representation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.runtime import new_work_dir

LEAF = -1
MAX_NODES = 5_000_000
# Minimum information gain for a split; anything smaller is floating-point noise.
MIN_GAIN = 1e-14


@dataclass(frozen=True)
class Nodes:
    """The nodes of one or more trees as parallel arrays. A leaf has feature ``LEAF`` and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    class_counts: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return self.class_counts / np.maximum(
            self.class_counts.sum(axis=1, keepdims=True), 1
        )

    def descend(self, node_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Advance each example from its current node in ``node_ids`` to the matching child."""
        values = features.take(
            np.arange(0, features.size, features.shape[1]) + self.feature.take(node_ids)
        )
        right = self.right.take(node_ids)
        return right + (self.left.take(node_ids) - right) * (
            values <= self.threshold.take(node_ids)
        )

    def walk(self, root: int, features: np.ndarray, depth: int) -> np.ndarray:
        """Return the node each example reaches after traversing ``depth`` levels from ``root``."""
        node_ids = np.full(len(features), root)
        for _ in range(depth):
            node_ids = self.descend(node_ids, features)
        return node_ids

    def levels(self) -> list[np.ndarray]:
        """Return the node IDs of all trees grouped by depth, starting with the roots."""
        levels = [self.roots]
        while (internal_ids := levels[-1][self.feature[levels[-1]] != LEAF]).size:
            levels.append(
                np.concatenate([self.left[internal_ids], self.right[internal_ids]])
            )
        return levels

    def cut_at(self, depth: int) -> np.ndarray:
        """Map each node to the leaf that replaces it when the trees are truncated to ``depth``.

        Retained nodes map to themselves. As in MLlib, sibling leaves with the same majority class are merged into
        their parent.
        """
        levels = self.levels()
        is_leaf = self.feature == LEAF
        majority_class = self.class_counts.argmax(axis=1)
        for level in levels[depth:]:
            is_leaf[level] = True
        for level in reversed(levels[:depth]):
            left, right = self.left[level], self.right[level]
            is_leaf[level] |= (
                is_leaf[left]
                & is_leaf[right]
                & (majority_class[left] == majority_class[right])
            )
        node_to_leaf = np.arange(len(is_leaf))
        for level in levels:
            collapsed = level[is_leaf[node_to_leaf[level]]]
            node_to_leaf[self.left[collapsed]] = node_to_leaf[self.right[collapsed]] = (
                node_to_leaf[collapsed]
            )
        return node_to_leaf

    def pruned(self) -> Nodes:
        """Return a copy of the trees without the splits that do not affect the majority class."""
        node_to_leaf = self.cut_at(len(self.levels()))
        node_ids = np.arange(len(self.feature))
        is_retained = node_to_leaf == node_ids
        is_leaf = node_to_leaf[self.left] == node_ids
        new_ids = is_retained.cumsum() - 1
        return Nodes(
            roots=new_ids[self.roots],
            feature=np.where(is_leaf, LEAF, self.feature)[is_retained],
            threshold=np.where(is_leaf, 0.0, self.threshold)[is_retained],
            left=new_ids[np.where(is_leaf, node_ids, self.left)[is_retained]],
            right=new_ids[np.where(is_leaf, node_ids, self.right)[is_retained]],
            class_counts=self.class_counts[is_retained],
        )

    def heap_numbers(self, tree_index: int) -> dict[int, int]:
        """Map heap indices to node IDs for one tree: the root is 1, and node i has children 2i and 2i + 1."""
        node_ids = {}
        stack = [(1, int(self.roots[tree_index]))]
        while stack:
            heap_index, node = stack.pop()
            node_ids[heap_index] = node
            if self.feature[node] != LEAF:
                stack += [
                    (2 * heap_index, int(self.left[node])),
                    (2 * heap_index + 1, int(self.right[node])),
                ]
        return dict(sorted(node_ids.items()))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that stores its ``Nodes`` arrays as plain lists in ``columns``."""

    columns: dict[str, list]
    feature_count: int
    impurity: str

    @classmethod
    def of(cls, nodes: Nodes, feature_count: int, impurity: str) -> Forest:
        return cls(
            {name: values.tolist() for name, values in vars(nodes).items()},
            feature_count,
            impurity,
        )

    def nodes(self, spark: SparkSession | None = None) -> Nodes:
        return Nodes(
            **{name: np.array(values) for name, values in self.columns.items()}
        )

    def with_probability(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add a ``probability`` column with each row's leaf class probabilities averaged over all trees."""
        nodes = self.nodes()
        class_probs = nodes.shares
        max_depth = len(nodes.levels()) - 1

        @F.arrow_udf("array<double>")
        def predict_proba(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(len(batch), -1)
            votes = sum(
                class_probs.take(nodes.walk(root, features, max_depth), axis=0)
                for root in nodes.roots
            )
            votes /= votes.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(0, votes.size + 1, votes.shape[1]), votes.ravel()
            )

        return df.withColumn("probability", predict_proba(F.array(*feature_cols)))

    @property
    def importances(self) -> list[float]:
        """Feature importances: the normalised impurity decrease, averaged over trees with at least one split."""
        nodes = self.nodes()
        total = np.zeros(self.feature_count)
        impurity = total_impurity(nodes.class_counts, self.impurity)
        gain = impurity - impurity[nodes.left] - impurity[nodes.right]
        for tree_index in range(len(nodes.roots)):
            if split_ids := [
                node
                for node in nodes.heap_numbers(tree_index).values()
                if nodes.feature[node] != LEAF
            ]:
                total += np.bincount(
                    nodes.feature[split_ids],
                    gain[split_ids] / gain[split_ids].sum(),
                    len(total),
                )
        return (total / (total.sum() or 1)).tolist()


def total_impurity(class_counts: np.ndarray, impurity: str) -> np.ndarray:
    """Compute the 'gini' or 'entropy' impurity along the last axis, weighted by the total count."""
    class_probs = class_counts / np.maximum(class_counts.sum(axis=-1, keepdims=True), 1)
    row_impurity = (
        1 - class_probs
        if impurity == "gini"
        else -np.log2(np.where(class_probs > 0, class_probs, 1))
    )
    return (class_counts * row_impurity).sum(axis=-1)


@dataclass(frozen=True)
class MllibTrees:
    """A wrapper around a fitted MLlib decision tree or random forest."""

    fitted: DecisionTreeClassificationModel | RandomForestClassificationModel
    class_count: int

    def with_probability(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        scored_df = self.fitted.transform(
            df.withColumn("_features", array_to_vector(F.array(*feature_cols)))
        )
        probability = F.slice(vector_to_array("probability"), 1, self.class_count)
        return scored_df.withColumn("probability", probability).drop("_features")

    @property
    def importances(self) -> list[float]:
        """Feature importances: the normalised impurity decrease, averaged over trees with at least one split."""
        return self.fitted.featureImportances.toArray().tolist()

    def save(self, path: str) -> None:
        PipelineModel([self.fitted]).write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, class_count: int) -> MllibTrees:
        return cls(PipelineModel.load(path).stages[0], class_count)

    def nodes(self, spark: SparkSession) -> Nodes:
        """Save the model and read its nodes back, since only the saved data has class counts for internal nodes."""
        is_forest = isinstance(self.fitted, RandomForestClassificationModel)
        if (
            self.fitted.totalNumNodes if is_forest else self.fitted.numNodes
        ) > MAX_NODES:
            raise InputError(
                f"the model has more than {MAX_NODES} nodes; lower its depth or tree count"
            )
        model_dir = new_work_dir(spark, "trees")
        self.fitted.save(model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/data")
        nodes_df = (
            nodes_df.select("treeID", "nodeData.*")
            if is_forest
            else nodes_df.withColumn("treeID", F.lit(0))
        )
        table = nodes_df.selectExpr(
            "treeID",
            "id",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
            f"slice(impurityStats, 1, {self.class_count}) AS class_counts",
        ).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_offsets = np.arange(len(table)) - table["id"].to_numpy()
        return Nodes(
            roots=np.unique(tree_offsets),
            feature=table["feature"].to_numpy(),
            threshold=table["threshold"].to_numpy(),
            left=tree_offsets + table["left"].to_numpy(),
            right=tree_offsets + table["right"].to_numpy(),
            class_counts=np.stack(table["class_counts"].to_numpy()),
        )
