"""Train a random forest on aggregated counts of binned examples.

Splits depend only on feature bins, so rows with the same label and bins are aggregated into a single cell. Under
Poisson bootstrap sampling, the sample count of a cell of n rows is also Poisson, at n times the per-row rate. The
forest therefore has the same distribution as one trained on the raw rows, which are scanned twice instead of once per
tree level. All forests trained on the same cached examples share these two scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import explode_records
from tepalkit.models.learner import Settings
from tepalkit.models.tree_model import (
    LEAF,
    MAX_NODES,
    MIN_GAIN,
    Forest,
    Nodes,
    total_impurity,
)
from tepalkit.operators.examples import Examples, choose_partition_count
from tepalkit.runtime import persisted

# Histogram resolution: the number of buckets across a feature's range and per power of two. Both limits apply.
STEPS_PER_RANGE, STEPS_PER_OCTAVE = 4096, 256
# Maximum histogram entries per pass, which limits how many nodes are processed together.
COUNTS_PER_PASS = 1 << 21


def grow_forest(examples: Examples, settings: Settings) -> Forest:
    features = examples.task.features
    stats = examples.scaling_basis
    max_bins = settings["max_bins"]
    cache_key = "cells", max_bins, *stats.minimum, *stats.maximum
    with examples.derived(cache_key, lambda: _bin_examples(examples, max_bins)) as (
        bin_edges,
        cells,
    ):
        nodes = _grow_trees(
            cells,
            len(features),
            max(2, 1 + max(map(len, bin_edges))),
            len(examples.classes),
            settings,
        )
    if not nodes.class_counts.any():
        raise InputError("no tree drew any row; raise the subsampling rate")
    thresholds = [
        0.0 if i == LEAF else bin_edges[i][split_bin]
        for i, split_bin in zip(nodes.feature, nodes.threshold)
    ]
    return Forest.of(
        replace(nodes, threshold=np.array(thresholds)).pruned(),
        len(features),
        settings["impurity"],
    )


@contextmanager
def _bin_examples(
    examples: Examples, max_bins: int
) -> Iterator[tuple[list[np.ndarray], DataFrame]]:
    """Yield the bin edges and a cached DataFrame of cells: ``label``, ``_size`` and a bin index per feature."""
    features = examples.task.features
    bin_edges = cut_points(examples, max_bins)
    bin_cols = [
        F.expr(_bin_index_sql(name, points.tolist())).alias(name)
        for name, points in zip(features, bin_edges)
    ]
    counts_df = examples.rows.groupBy("label", *bin_cols).agg(
        F.sum(examples.copies).alias("_size")
    )
    counts_df = counts_df.select(F.col("label").cast("int"), "_size", *features)
    with persisted(counts_df):
        # Deterministic partitioning and ordering make sampling reproducible across passes and clusters.
        partitioned_df = counts_df.repartition(
            choose_partition_count(counts_df.count()), *features
        )
        with persisted(
            partitioned_df.sortWithinPartitions("label", *features)
        ) as cells:
            yield bin_edges, cells


def cut_points(examples: Examples, max_bins: int) -> list[np.ndarray]:
    """Return approximately equal-frequency bin edges for each feature, placed midway between adjacent values."""
    stats = examples.scaling_basis
    records = [
        {
            "feature": F.lit(feature_index),
            "value": F.col(name).cast("double"),
            "share": F.try_divide(
                F.col(name).cast("double") / 2 - low / 2, F.lit(high / 2 - low / 2)
            ),
        }
        for feature_index, (name, low, high) in enumerate(
            zip(examples.task.features, stats.minimum.tolist(), stats.maximum.tolist())
        )
    ]
    bucket_keys = F.floor(F.col("share") * STEPS_PER_RANGE), F.floor(
        F.log2(F.abs("value")) * STEPS_PER_OCTAVE
    )
    histograms = (
        examples.rows.select(explode_records(records), examples.copies.alias("copies"))
        .groupBy("feature", F.sign("value"), *bucket_keys)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("copies").alias("count"),
        )
        .toArrow()
        .sort_by("low")
    )
    bin_edges = []
    for feature_index in range(len(records)):
        histogram = histograms.filter(histograms["feature"].to_numpy() == feature_index)
        low, high, counts = (
            histogram[name].to_numpy() for name in ("low", "high", "count")
        )
        points = high[:-1] / 2 + low[1:] / 2
        if len(points) >= max_bins:
            ranks = np.arange(1, max_bins)
            nearest = np.searchsorted(
                (counts.cumsum() - counts / 2)[1:-1], ranks * counts.sum() / max_bins
            )
            # Shift duplicate edges to the next available cut points.
            distinct = np.maximum.accumulate(nearest - ranks) + ranks
            points = points[distinct[distinct < len(points)]]
        bin_edges.append(points)
    return bin_edges


def _bin_index_sql(name: str, points: Sequence[float], first: int = 0) -> str:
    """Build a SQL binary search that returns the number of sorted ``points`` below a column's value."""
    if not points:
        return str(first)
    middle = len(points) // 2
    lower = _bin_index_sql(name, points[:middle], first)
    upper = _bin_index_sql(name, points[middle + 1 :], first + middle + 1)
    return f"if(`{name}` <= {points[middle]!r}D, {lower}, {upper})"


def _grow_trees(
    cells: DataFrame, features: int, bins: int, classes: int, settings: Settings
) -> Nodes:
    """Grow all trees breadth first. A node's threshold is the highest bin index routed to its left child."""
    rng = np.random.default_rng(settings["seed"])
    roots = np.arange(settings["num_trees"])
    subset_size = math.ceil(math.sqrt(features))
    depths = np.zeros_like(roots)
    queue = roots
    nodes = Nodes(roots, *_make_leaves(roots, np.zeros((len(roots), classes))))
    while queue.size:
        group, queue = np.split(
            queue, [max(1, COUNTS_PER_PASS // (subset_size * bins * classes))]
        )
        subsets = rng.random((len(group), features)).argsort(axis=1)[:, :subset_size]
        counts = _count(
            cells, nodes, group, subsets, (*subsets.shape, bins, classes), settings
        )
        nodes.class_counts[group] = counts[:, 0].sum(axis=1)
        best, split_bin, gain, child_counts = _find_best_splits(
            counts, settings["impurity"], settings["min_leaf_rows"]
        )
        is_split = (gain >= MIN_GAIN) & (depths[group] < settings["max_depth"])
        parents = group[is_split]
        child_counts = child_counts[is_split].reshape(-1, classes)
        children = len(depths) + np.arange(len(child_counts))
        nodes.feature[parents], nodes.threshold[parents] = (
            subsets[is_split, best[is_split]],
            split_bin[is_split],
        )
        nodes.left[parents], nodes.right[parents] = children[0::2], children[1::2]

        node_arrays = (
            nodes.feature,
            nodes.threshold,
            nodes.left,
            nodes.right,
            nodes.class_counts,
        )
        nodes = Nodes(
            roots,
            *map(
                np.concatenate, zip(node_arrays, _make_leaves(children, child_counts))
            ),
        )
        depths = np.concatenate([depths, depths[parents].repeat(2) + 1])
        if len(depths) > MAX_NODES:
            raise InputError(
                f"the model has more than {MAX_NODES} nodes; lower its depth or tree count"
            )
        can_split = ((child_counts > 0).sum(axis=1) > 1) & (
            child_counts.sum(axis=1) >= 2 * settings["min_leaf_rows"]
        )
        queue = np.concatenate(
            [queue, children[can_split & (depths[children] < settings["max_depth"])]]
        )
    return nodes


def _make_leaves(
    numbers: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        np.full_like(numbers, LEAF),
        np.zeros_like(numbers),
        numbers.copy(),
        numbers.copy(),
        class_counts,
    )


def _count(
    cells: DataFrame,
    nodes: Nodes,
    group: np.ndarray,
    tried: np.ndarray,
    shape: tuple[int, ...],
    settings: Settings,
) -> np.ndarray:
    """Count the sampled rows by node in ``group``, candidate feature in ``tried``, bin and class."""
    height = len(nodes.levels()) - 1
    node_to_slot = np.full(len(nodes.feature), -1)
    node_to_slot[group] = np.arange(len(group))
    _, subset_size, bins, classes = shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [settings["seed"], 1 + TaskContext.get().partitionId()]
        )
        totals = np.zeros(math.prod(shape), np.int64)
        for batch in batches:
            labels, sizes, *columns = (column.to_numpy() for column in batch.columns)
            values = np.column_stack(columns)
            sample_counts = rng.poisson(
                settings["subsampling_rate"] * sizes[:, None],
                (len(batch), len(nodes.roots)),
            )
            for root, weights in zip(nodes.roots, sample_counts.T):
                slots = node_to_slot[nodes.walk(root, values, height)]
                active_rows = np.flatnonzero((slots >= 0) & (weights > 0))
                slots = slots[active_rows]
                for i in range(subset_size):
                    bin_offsets = (slots * subset_size + i) * bins + values[
                        active_rows, tried[slots, i]
                    ]
                    np.add.at(
                        totals,
                        bin_offsets * classes + labels[active_rows],
                        weights[active_rows],
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"position": nonzero_indices, "total": totals[nonzero_indices]}
        )

    sums = (
        cells.mapInArrow(count_partition, "position bigint, total bigint")
        .groupBy("position")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in sums.columns), math.prod(shape)
    ).reshape(shape)


def _find_best_splits(
    counts: np.ndarray, impurity: str, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: index into its feature subset, highest left bin, gain and child class counts."""
    cumulative = counts.cumsum(axis=2)
    left = cumulative[:, :, :-1]
    parent = cumulative[:, :, -1:]
    right = parent - left
    decrease = (
        total_impurity(parent, impurity)
        - total_impurity(left, impurity)
        - total_impurity(right, impurity)
    )
    gains = decrease / np.maximum(parent.sum(axis=-1), 1)
    gains[np.minimum(left.sum(axis=-1), right.sum(axis=-1)) < min_leaf_rows] = 0
    subset_index, split_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]
    )
    best = np.arange(len(gains)), subset_index, split_bin
    return (
        subset_index,
        split_bin,
        gains[best],
        np.stack([left[best], right[best]], axis=1),
    )
