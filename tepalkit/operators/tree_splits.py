"""Candidate thresholds and best splits for the root node of a decision tree, as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array, explode_records
from tepalkit.operators.examples import Examples
from tepalkit.operators.ordering import top_n_per_group, running_counts
from tepalkit.runtime import local_frame

# Gains that are equal when rounded to this many decimal places are treated as ties.
GAIN_DECIMALS = 12


def cut_points(
    df: DataFrame,
    features: Sequence[str],
    num_bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute equal-frequency bin boundaries per feature, with a relative rank error of up to ``relative_error``.

    Unlike ``percentile_approx``, ``approxQuantile`` merges sketches by tree aggregation rather than in a single task.
    """
    quantiles = df.approxQuantile(
        list(features), [i / num_bins for i in range(1, num_bins)], relative_error
    )
    thresholds = [
        (name, *entry)
        for name, values in zip(features, quantiles)
        for entry in enumerate(values, start=1)
    ]
    return local_frame(
        df.sparkSession, thresholds, "feature string, cut_no int, threshold double"
    )


def _square_sql(count: str) -> str:
    return f"cast(cast({count} AS decimal(14)) * cast({count} AS decimal(14)) AS decimal(28))"


def _n_log_n_sql(count: str) -> str:
    return f"cast(({count}) * log2(greatest({count}, 1)) AS decimal(30, 14))"


# Impurity weighted by row count is a function of that count (``size``) and the ``sum`` of one term per class count.
# The terms are decimals so that their deltas sum exactly and equivalent splits tie.
IMPURITIES = {
    "gini": (_square_sql, "({size} - double({sum}) / {size})"),
    "entropy": (_n_log_n_sql, "({size} * log2({size}) - double({sum}))"),
}


def best_splits(examples: Examples) -> DataFrame:
    """Find the best split per impurity measure and feature among all midpoints of adjacent distinct values.

    Rows at or below ``threshold`` go left. Ties are broken by the smallest threshold. ``is_best`` flags the
    best split per impurity measure, with ties broken by feature order. Constant features are omitted.

    Class counts are kept in long format. Moving the threshold past a value only changes the terms of classes that
    contain that value, so running sums of those deltas give the left and right impurities.
    """
    features = examples.task.features
    values_df = examples.rows.select(
        "label",
        F.posexplode(F.array(*features).cast("array<double>")).alias(
            "position", "value"
        ),
    )
    per_class_df = running_counts(
        values_df, ["position", "label"], "value", {"n": F.count("*")}
    )
    deltas, gains = {"size": F.sum("n")}, []
    for name, (term, impurity) in IMPURITIES.items():
        deltas[f"{name}_left"] = F.expr(
            f"sum({term('n_so_far')} - {term('n_so_far - n')})"
        )
        deltas[f"{name}_right"] = F.expr(
            f"sum({term('n_total - n_so_far')} - {term('n_total - n_so_far + n')})"
        )
        parent = impurity.format(size="size_total", sum=f"{name}_left_total")
        left = impurity.format(size="size_so_far", sum=f"{name}_left_so_far")
        right = impurity.format(
            size="(size_total - size_so_far)",
            sum=f"{name}_left_total + {name}_right_so_far",
        )
        gain = F.expr(f"greatest({parent} - ({left} + {right}), 0) / size_total")
        gains.append({"impurity": F.lit(name), "gain": gain})
    cumulative_df = running_counts(per_class_df, ["position"], "value", deltas)
    candidates_df = cumulative_df.filter("size_so_far < size_total").select(
        "position",
        explode_records(gains),
        F.expr("(value + next_value) / 2 AS threshold"),
        F.expr("size_so_far AS left_rows"),
        F.expr("size_total - size_so_far AS right_rows"),
    )

    by_gain = F.round("gain", GAIN_DECIMALS).desc()
    best_splits_df = top_n_per_group(
        candidates_df, ["impurity", "position"], [by_gain, "threshold"], 1, "_place"
    )
    return best_splits_df.select(
        "impurity",
        F.get(constant_array(features), "position").alias("feature"),
        "threshold",
        "gain",
        "left_rows",
        "right_rows",
        (
            F.row_number().over(
                Window.partitionBy("impurity").orderBy(by_gain, "position")
            )
            == 1
        ).alias("is_best"),
    )
