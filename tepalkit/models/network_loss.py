"""Distributed computation of a perceptron's log loss and gradient over weighted examples.

Training takes on the order of a hundred passes. MLlib's perceptron does not support sample weights, so each pass
processes every duplicate row and incurs per-block overhead. Here, blocks only determine the sample weights. Duplicates
are then merged, and the examples are cached as matrices sized for CPU efficiency. Networks trained on the same examples
share these matrices and passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array
from tepalkit.models.descent import LossAndGradient, BatchLossFunction
from tepalkit.operators.batch_sums import MAX_COLLECTED_TASKS
from tepalkit.operators.examples import MAX_ROWS_PER_PARTITION, Examples
from tepalkit.operators.scaling import Scaler

ROWS_PER_MATRIX = 2048
# Below this row count, task startup overhead outweighs the computation.
MIN_ROWS_PER_TASK = 100_000


def weighted_examples(examples: Examples, *block_sizes: int) -> DataFrame:
    """Deduplicate examples into ``label``, features and a weight per block size (``_weight``, ``_weight1``, ...).

    As in MLlib, each partition is split into equally weighted blocks of the given size, including any partial final
    block. Each weight column sums to 1.
    """
    df = examples.rows.withColumn("_partition", F.spark_partition_id())
    counts = dict(df.groupBy("_partition").count().collect())
    size = F.get(
        constant_array([counts.get(i, 0) for i in range(max(counts) + 1)], "bigint"),
        "_partition",
    )
    # The lower 33 bits of this ID hold the row index within the partition.
    df = df.withColumn("_position", F.monotonically_increasing_id() % (1 << 33))

    def sum_weights(block_size: int) -> Column:
        blocks = sum(math.ceil(count / block_size) for count in counts.values())
        tail = size % block_size
        return F.sum(
            F.when(F.col("_position") < size - tail, 1.0).otherwise(block_size / tail)
        ) / (blocks * block_size)

    weight_cols = (
        sum_weights(block_size).alias(f"_weight{i or ''}")
        for i, block_size in enumerate(block_sizes)
    )
    return df.groupBy("label", *examples.task.features).agg(*weight_cols)


def tasks_per_pass(examples: Examples) -> int:
    """Choose at most one task per core to limit per-pass overhead, unless the distinct row count requires more."""
    cores = examples.spark.sparkContext.defaultParallelism
    count = examples.count
    rows_per_wave = cores * MAX_ROWS_PER_PARTITION
    if count > rows_per_wave:
        distinct_count = F.approx_count_distinct(
            F.xxhash64("label", *examples.task.features)
        )
        count = min(count, examples.rows.agg(distinct_count).first()[0])
    return min(
        math.ceil(count / rows_per_wave) * cores, math.ceil(count / MIN_ROWS_PER_TASK)
    )


@contextmanager
def network_losses(
    examples: Examples,
    scaler: Scaler,
    sizes: Sequence[Sequence[int]],
    block_sizes: Sequence[int],
) -> Iterator[BatchLossFunction]:
    """Yield a batch loss function on ``examples``. Network ``i`` uses layers ``sizes[i]`` and ``block_sizes[i]``."""
    features = examples.task.features
    task_count = tasks_per_pass(examples)
    unique_block_sizes = sorted(set(block_sizes))
    weighted_df = weighted_examples(examples, *unique_block_sizes)
    scaled_cols = (
        column.alias(name) for name, column in scaler.columns(features).items()
    )
    df = (
        weighted_df.repartition(task_count, "label", *features)
        .sortWithinPartitions(F.xxhash64("label", *features))
        .select("label", *weighted_df.columns[-len(unique_block_sizes) :], *scaled_cols)
    )
    matrices = df.mapInArrow(_pack_matrices, "matrix binary").rdd.map(
        lambda row: bytes(row[0])
    )
    width = len(df.columns)

    def compute_losses(
        requests: Mapping[int, np.ndarray],
    ) -> dict[int, LossAndGradient]:
        networks = [
            (split_layers(params, sizes[i]), unique_block_sizes.index(block_sizes[i]))
            for i, params in requests.items()
        ]

        def evaluate_matrix(packed: bytes) -> np.ndarray:
            matrix = np.frombuffer(packed).reshape(width, -1)
            labels = matrix[0].astype(int)
            weights = matrix[1:]
            values = matrix[1 + len(unique_block_sizes) :]
            return np.concatenate(
                [
                    _loss_and_gradient(layers, labels, weights[i], values)
                    for layers, i in networks
                ]
            )

        partial_sums = matrices.mapPartitions(
            lambda partition: [sum(map(evaluate_matrix, partition))]
        )
        totals = (
            sum(partial_sums.collect())
            if task_count <= MAX_COLLECTED_TASKS
            else partial_sums.treeReduce(add)
        )
        end_offsets = np.cumsum([1 + len(params) for params in requests.values()])
        return {
            i: (total[0], total[1:])
            for i, total in zip(requests, np.split(totals, end_offsets))
        }

    matrices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield compute_losses
    finally:
        matrices.unpersist()


def split_layers(
    terms: np.ndarray, sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a flat parameter vector into each layer's weights (one row per unit) and biases.

    MLlib stores each layer's weights grouped by input, followed by its biases.
    """
    layers = []
    for fan_in, fan_out in pairwise(sizes):
        weights, biases, terms = np.split(
            terms, [fan_in * fan_out, (fan_in + 1) * fan_out]
        )
        layers.append((weights.reshape(fan_in, fan_out).T, biases))
    return layers


def _pack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        chunks = np.array_split(
            columns, math.ceil(len(batch) / ROWS_PER_MATRIX), axis=1
        )
        yield pa.record_batch({"matrix": [chunk.tobytes() for chunk in chunks]})


def _loss_and_gradient(
    layers: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    row_weights: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Return one matrix's weighted log loss followed by its gradient, computed by backpropagation."""
    activations = [features]
    label_indices = labels * len(labels) + np.arange(len(labels))
    for weights, biases in layers[:-1]:
        values = -weights @ activations[-1]
        values -= biases[:, None]
        with np.errstate(over="ignore"):
            np.exp(values, out=values)
        values += 1
        activations.append(np.reciprocal(values, out=values))

    weights, biases = layers[-1]
    logits = weights @ activations[-1]
    logits += biases[:, None]
    logits -= logits.max(axis=0)
    deltas = np.exp(logits)
    exp_sum = deltas.sum(axis=0)
    loss = (np.log(exp_sum) - logits.take(label_indices)) @ row_weights
    deltas *= row_weights / exp_sum
    deltas.ravel()[label_indices] -= row_weights

    gradient = []
    for weights, _ in reversed(layers):
        values = activations.pop()
        gradient = [(values @ deltas.T).ravel(), deltas.sum(axis=1), *gradient]
        if activations:
            deltas = weights.T @ deltas
            deltas *= values
            deltas *= np.subtract(1, values, out=values)
    return np.concatenate([[loss], *gradient])
