"""Near-duplicate detection on embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, and projection
never increases that distance. The vectors are sorted by epsilon-wide grid cell on their leading principal components,
and the sorted sequence is recursively self-joined: interval pairs whose bounding boxes are more than epsilon apart are
pruned, and the rest are subdivided. Spark runs the recursion down to block level, then partitions the candidate block
pairs into square tiles so that a block is shuffled once for many pairs. Each task continues the recursion within its
blocks and computes full cosine similarities only for vectors within epsilon on the leading components. There are no
false negatives. The speedup depends on the data: if those components spread less than epsilon, few intervals can be
pruned and the cost approaches quadratic in the number of vectors per label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.llm.batches import sizes_to_offsets, concat_ranges
from tepalkit.llm.components import local_connected_components, min_per_component
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.ordering import add_row_index
from tepalkit.runtime import checkpoint, shuffle_partitions

MIN_COSINE = 0.98
GRID_DIMENSIONS = 12
BLOCK_VALUES = 1 << 18

# Caps the covariance matrix size. Projected distances remain lower bounds even if the axes omit some dimensions.
_MAX_AXIS_LENGTH = 1024
_FAN_OUT = 64
_MAX_TILE_SIDE = 16
_LEAF_ROWS = 512
_ROUNDING_MARGIN = 1e-6
_SINGLE_PRECISION_MARGIN = 2e-4


@dataclass(frozen=True)
class _Grid:
    """An epsilon grid on orthonormal principal ``axes`` (one per column) of the first ``len(axes)`` dimensions."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN

    def points(self, vectors: pa.Array) -> np.ndarray:
        return _normalize_vectors(vectors, len(self.axes)) @ self.axes

    def coordinates(self, vectors: Column) -> Column:
        @F.arrow_udf("array<double>")
        def project(values: pa.Array) -> pa.Array:
            points = self.points(values)
            return pa.FixedSizeListArray.from_arrays(
                points.ravel(), points.shape[1]
            ).cast(pa.list_(pa.float64()))

        return project(vectors)


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_dimensions: int = GRID_DIMENSIONS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Group ``embeddings`` (``vec_id``, ``embedding``, ``label``) by cosine similarity, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows with a similarity of at least
    ``min_cosine``), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has
    that id). Only vectors with the same label and length are compared. A row has no links if its label is null, or its
    vector is null, empty, all zeros, or contains a null or non-finite value. Duplicate rows count as separate vectors
    linked to each other. A row with a null id is never kept. Extra columns are ignored, and empty input returns no
    rows. Each block holds about ``block_values`` values, and a task holds at most 32 blocks at a time.
    """
    if not -1 <= min_cosine < 1:
        raise InputError("the cosine threshold must be at least -1 and below 1")
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    # Use a digest of the label and vector as the join key, to avoid shuffling the vectors again.
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    rows = rows.withColumn("digest", F.when(is_valid, digest))
    distinct_vectors = checkpoint(
        rows.filter(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )

    results = _link_distinct_vectors(
        distinct_vectors, min_cosine, grid_dimensions, block_values
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"), checkpoint(results), ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _link_distinct_vectors(
    classes: DataFrame, min_cosine: float, grid_dimensions: int, block_values: int
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector with an exact or near duplicate."""
    num_vectors, avg_length = classes.selectExpr(
        "count(*)", "coalesce(ceil(avg(size(embedding))), 1)"
    ).first()
    grid = _Grid(
        _principal_axes(classes, min(avg_length, _MAX_AXIS_LENGTH))[
            :, :grid_dimensions
        ],
        min_cosine,
    )
    block_rows = max(2, block_values // avg_length)

    points = classes.withColumns(
        {
            "kind": F.struct("label", F.size("embedding").alias("length")),
            "point": grid.coordinates(F.col("embedding")),
        }
    )
    cells = F.transform("point", lambda x: F.floor(x / grid.epsilon))
    sequence = add_row_index(points, ["kind", cells, "digest"], "node").withColumn(
        "block", F.expr(f"node div {block_rows}")
    )

    block_pairs = _close_blocks(sequence, math.ceil(num_vectors / block_rows), grid)
    links = checkpoint(_find_tile_links(sequence, block_pairs, grid))
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = min_per_component(
        sequence, links.filter("root != node").select("node", "root"), "first_id"
    )
    linked = sequence.join(degrees.join(components, "node"), "node", "left")
    return linked.selectExpr(
        "digest",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(smallest, first_id) AS component_id",
    ).filter("n_links > 0")


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``width`` dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = sizes_to_offsets(lengths)[:-1]
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    values = np.ldexp(
        values,
        np.repeat(-np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths),
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, width))
    ]
    return matrix


def _principal_axes(classes: DataFrame, width: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance matrix, in descending order of variance."""

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["embedding"], width), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "moment": gram.ravel()[cells]})

    partial_sums = classes.select("embedding").mapInArrow(
        compute_partition_moments, "cell bigint, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.ravel()[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    totals = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    return np.linalg.eigh(
        moments[:-1, :-1] - np.outer(totals, totals) / count, UPLO="L"
    )[1][:, ::-1]


def _close_blocks(sequence: DataFrame, blocks: int, grid: _Grid) -> DataFrame:
    """Return the block pairs (``first <= second``) that may contain a link, pruning top-down by bounding box."""
    dimensions = range(grid.axes.shape[1])

    def merge_boxes(child_boxes: DataFrame, interval: Column) -> DataFrame:
        return checkpoint(
            child_boxes.groupBy(interval.alias("interval")).agg(
                F.struct(
                    F.min("box.from_kind").alias("from_kind"),
                    F.max("box.to_kind").alias("to_kind"),
                    F.array(
                        *(F.min(F.col("box.low")[axis]) for axis in dimensions)
                    ).alias("low"),
                    F.array(
                        *(F.max(F.col("box.high")[axis]) for axis in dimensions)
                    ).alias("high"),
                ).alias("box")
            )
        )

    def find_candidate_pairs(boxes: DataFrame, num_intervals: int) -> DataFrame:
        if num_intervals <= 1:
            return boxes.selectExpr("interval AS first", "interval AS second")
        pairs = find_candidate_pairs(
            merge_boxes(boxes, F.expr(f"interval div {_FAN_OUT}")),
            math.ceil(num_intervals / _FAN_OUT),
        )
        for side in ("first", "second"):
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"{side}_box"), side
            )
        left = F.col("first_box")
        right = F.col("second_box")
        gaps = (
            F.greatest(
                left["low"][axis] - right["high"][axis],
                right["low"][axis] - left["high"][axis],
                F.lit(0.0),
            )
            for axis in dimensions
        )
        is_candidate = (left["to_kind"] >= right["from_kind"]) & (
            sum(gap**2 for gap in gaps) <= grid.epsilon**2
        )
        return checkpoint(
            pairs.filter("first <= second")
            .filter(is_candidate)
            .select("first", "second")
        )

    point_box = "named_struct('from_kind', kind, 'to_kind', kind, 'low', point, 'high', point) AS box"
    return find_candidate_pairs(
        merge_boxes(sequence.selectExpr("block", point_box), F.col("block")), blocks
    )


def _find_tile_links(
    sequence: DataFrame, block_pairs: DataFrame, grid: _Grid
) -> DataFrame:
    """Return each linked ``node`` per tile with its degree (``partners``, with duplicates) and component ``root``."""

    def join_tile(blocks: pa.Table) -> pa.Table:
        return _Tile(blocks, grid).links()

    # Make tiles as large as memory allows while still giving every task a few of them.
    tile_side = math.isqrt(
        block_pairs.count() // (2 * shuffle_partitions(block_pairs.sparkSession))
    )
    tile_side = min(max(tile_side, 1), _MAX_TILE_SIDE)
    tiled = block_pairs.withColumn(
        "tile", F.expr(f"struct(first div {tile_side}, second div {tile_side})")
    )
    endpoints = tiled.selectExpr("tile", "first AS block", "second").union(
        tiled.selectExpr("tile", "second", "NULL")
    )
    tile_blocks = endpoints.groupBy("tile", "block").agg(
        F.collect_list("second").alias("close_blocks")
    )

    members = F.sort_array(
        F.collect_list(F.struct("node", "copies", "embedding"))
    ).alias("members")
    tile_inputs = (
        sequence.groupBy("block", "kind")
        .agg(members)
        .join(tile_blocks.hint("shuffle_hash"), "block")
    )
    return tile_inputs.groupBy("tile", "kind").applyInArrow(
        join_tile, "node bigint, partners bigint, root bigint"
    )


class _Tile:
    """Blocks with the same label and vector length, stored contiguously. Each is joined with its ``close_blocks``."""

    def __init__(self, blocks: pa.Table, grid: _Grid) -> None:
        members = blocks["members"].combine_chunks()
        block_ids = blocks["block"].to_pylist()
        nodes, copies, vectors = members.flatten().flatten()
        self.grid = grid
        self.nodes = nodes.to_numpy()
        self.copies = copies.to_numpy()
        self.close_blocks = dict(zip(block_ids, blocks["close_blocks"].to_pylist()))
        self.vectors = np.empty((len(nodes), len(vectors[0])))
        self.intervals = {}
        for block_id, (start, stop) in zip(
            block_ids, pairwise(sizes_to_offsets(members.value_lengths().to_numpy()))
        ):
            self.vectors[start:stop] = _normalize_vectors(
                vectors[start:stop], len(vectors[0])
            )
            self.intervals[block_id] = _BoundingBoxNode(
                start, grid.points(vectors[start:stop])
            )
        self.partners = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    def links(self) -> pa.Table:
        for block_id, interval in self.intervals.items():
            for other_id in self.intervals.keys() & self.close_blocks[block_id]:
                self._join(interval, self.intervals[other_id])
        has_links = self.partners > 0
        roots = self.nodes[self.roots[has_links]]
        return pa.table(
            {
                "node": self.nodes[has_links],
                "partners": self.partners[has_links],
                "root": roots,
            }
        )

    def _join(self, one: _BoundingBoxNode, other: _BoundingBoxNode) -> None:
        if (
            self.nodes[one.start] >= self.nodes[other.stop - 1]
            or one.distance_to(other) > self.grid.epsilon
        ):
            return
        if one.halves or other.halves:
            for child, other_child in product(
                one.halves or [one], other.halves or [other]
            ):
                self._join(child, other_child)
        else:
            self._compare(*one.rows_near(other, self.grid.epsilon))

    def _compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        adjacency = self.vectors[rows] @ self.vectors[columns].T >= self.grid.min_cosine
        if not adjacency.any():
            return
        adjacency &= self.nodes[rows, None] < self.nodes[columns]
        self.partners[rows] += adjacency @ self.copies[columns]
        self.partners[columns] += self.copies[rows] @ adjacency
        src, dst = np.nonzero(
            adjacency & (self.roots[rows, None] != self.roots[columns])
        )
        if len(src):
            old_roots, new_roots = local_connected_components(
                self.roots[rows[src]], self.roots[columns[dst]]
            )
            self.roots[old_roots] = new_roots
            self.roots = self.roots[self.roots]


class _BoundingBoxNode:
    """A bounding box tree node for a range of tile rows from ``start``. Non-leaf nodes are split into ``halves``."""

    def __init__(self, start: int, points: np.ndarray) -> None:
        self.start, self.stop = start, start + len(points)
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.halves: list[_BoundingBoxNode] = []
        if len(points) > _LEAF_ROWS:
            middle = len(points) // 2
            self.halves = [
                _BoundingBoxNode(start, points[:middle]),
                _BoundingBoxNode(start + middle, points[middle:]),
            ]
        else:
            # Augment the points so that as_rows @ as_columns gives pairwise squared distances.
            squared_norms = (points**2).sum(axis=1)
            ones = np.ones(len(points))
            self.as_rows = np.column_stack([points, squared_norms, ones]).astype(
                np.float32
            )
            self.as_columns = np.vstack([-2 * points.T, ones, squared_norms]).astype(
                np.float32
            )

    def distance_to(self, other: _BoundingBoxNode) -> float:
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        return math.sqrt(gaps @ gaps)

    def rows_near(
        self, other: _BoundingBoxNode, epsilon: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in each of two leaves that may be within ``epsilon`` of a point in the other."""
        within_epsilon = (
            self.as_rows @ other.as_columns <= epsilon**2 + _SINGLE_PRECISION_MARGIN
        )
        rows = np.flatnonzero(within_epsilon.any(axis=1))
        return self.start + rows, other.start + np.flatnonzero(
            within_epsilon[rows].any(axis=0)
        )
