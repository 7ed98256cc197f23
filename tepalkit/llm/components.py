"""Distributed connected components for edge lists that may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has two bigint columns. Each iteration reduces partitions of ``edges_per_task`` edges to star graphs, then
    merges them across partitions with the large-star and small-star operations (Kiveris et al., 2014). The iteration
    count is roughly logarithmic in component size. A node's neighbours are only combined through a ``min`` with
    partial aggregation.
    """
    edges = checkpoint(edges.toDF("node", "root"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        stars = checkpoint(
            edges.repartition(num_partitions).mapInArrow(
                _partition_components, "node bigint, root bigint"
            )
        )
        if num_partitions == 1:
            return stars
        stars = checkpoint(stars.distinct())
        if _are_disjoint_stars(stars):
            return stars
        edges = checkpoint(_small_star(checkpoint(_large_star(stars))))


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Return each connected ``node`` with its component's minimum ``value_col`` from ``nodes`` as ``smallest``."""
    roots = connected_components(edges)
    members = checkpoint(roots.union(roots.select("root", "root")).distinct())
    component_mins = (
        members.join(nodes, "node")
        .groupBy("root")
        .agg(F.min(value_col).alias("smallest"))
    )
    return checkpoint(
        lookup_join(members, checkpoint(component_mins), ["root"]).select(
            "node", "smallest"
        )
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning non-root nodes and their roots (the smallest node per component)."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def _partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        nodes, roots = local_connected_components(
            *(column.to_numpy() for column in pa.Table.from_batches(batch_list).columns)
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check for convergence: each node has at most one root, and no root points to another node."""
    endpoints = stars.selectExpr("node", "1 AS roots").union(
        stars.selectExpr("root", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges always point from the larger ``node`` to the smaller ``root``."""
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        lookup_join(edges, min_neighbours, ["root"], "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
