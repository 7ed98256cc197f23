"""Compute a classifier's decision regions on a regular grid over two features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tepalkit.errors import InputError
from tepalkit.models.classifier import Classifier
from tepalkit.operators.examples import Examples

POINTS_PER_PARTITION = 1_000_000


def boundary_grid(
    classifier: Classifier, examples: Examples, axes: Sequence[str], steps: int = 100
) -> DataFrame:
    """Classify a ``steps`` by ``steps`` grid spanning the observed range of the two features in ``axes``.

    All other features are fixed at their means. The result has ``x_step``, ``y_step``, ``x``, ``y``, the
    predicted class and its ``confidence``.
    """
    if steps < 2:
        raise InputError("a grid needs at least 2 steps per axis")
    stats, (x, y) = examples.scaling_basis, axes
    step_cols = {x: "x_step", y: "y_step"}
    feature_stats = zip(
        examples.task.features,
        stats.minimum.tolist(),
        stats.maximum.tolist(),
        stats.mean.tolist(),
    )
    feature_exprs = [
        (
            f"{low!r}D + {high - low!r}D * {step_cols[name]} / {steps - 1} AS `{name}`"
            if name in step_cols
            else f"{mean!r}D AS `{name}`"
        )
        for name, low, high, mean in feature_stats
    ]
    grid_df = (
        examples.spark.range(
            steps**2, numPartitions=steps**2 // POINTS_PER_PARTITION + 1
        )
        .selectExpr(f"int(id div {steps}) AS x_step", f"int(id % {steps}) AS y_step")
        .selectExpr("*", *feature_exprs)
    )
    return classifier.classify(grid_df).selectExpr(
        "x_step",
        "y_step",
        f"`{x}` AS x",
        f"`{y}` AS y",
        classifier.predicted_column,
        "confidence",
    )
