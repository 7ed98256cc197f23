"""Descriptive statistics for exploring how features relate to classes before modelling."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import finite_or_null, explode_features, struct_array
from tepalkit.operators.validation import require_task_columns, filter_usable_rows
from tepalkit.runtime import shuffle_partitions
from tepalkit.task import Task


def _is_non_constant_sql(name: str) -> str:
    """Build an exact non-constant check; testing the variance would be subject to floating-point error."""
    return f"min(`{name}`) < max(`{name}`)"


def class_profile(df: DataFrame, task: Task) -> DataFrame:
    """Compute counts and the mean, stddev and range of finite values per class (including null) and feature."""

    def build_stats(name: str) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "finite_count": F.count(name),
            "mean": F.avg(name),
            "stddev": F.expr(
                f"stddev_samp(`{name}`) * int({_is_non_constant_sql(name)})"
            ),
            "minimum": F.min(name).cast("double"),
            "maximum": F.max(name).cast("double"),
        }

    require_task_columns(df, task)
    finite_df = df.withColumns({name: finite_or_null(name) for name in task.features})
    return finite_df.groupBy(task.target).agg(
        explode_features(task.features, build_stats)
    )


def correlations(df: DataFrame, task: Task) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, over all usable rows and within each class.

    ``scope`` is 'all' or the name of the target column. The correlation is null if either feature is constant.
    """

    def build_correlation(a: str, b: str) -> dict[str, Column]:
        pearson = f"try_divide(covar_pop(`{a}`, `{b}`), stddev_pop(`{a}`) * stddev_pop(`{b}`))"
        return {
            "feature_a": F.lit(a),
            "feature_b": F.lit(b),
            "row_count": F.count("*"),
            "correlation": F.expr(
                f"if({_is_non_constant_sql(a)} AND {_is_non_constant_sql(b)}, {pearson}, NULL)"
            ),
        }

    pairs = struct_array(
        [build_correlation(a, b) for a, b in combinations(task.features, 2)]
    )
    scope = F.when(F.isnull(task.target), "all").otherwise(task.target)
    rollup_df = (
        filter_usable_rows(df, task).rollup(task.target).agg(pairs.alias("pairs"))
    )
    return rollup_df.select(scope.alias("scope"), task.target, F.inline("pairs"))


def separability(df: DataFrame, task: Task) -> DataFrame:
    """Compute Fisher's ratio (``separation``) and flag disjoint ranges for each feature and class pair.

    Rows are pre-aggregated, so the self-join reads one row per class and feature and produces only
    the pairs that are reported. Classes are hashed into blocks, and each pair of blocks has its own
    join key, which distributes the class pairs across all tasks.
    """

    def build_stats(name: str) -> dict[str, Column]:
        variance_sql = (
            f"if({_is_non_constant_sql(name)}, var_pop(`{name}`), 0D) AS variance"
        )
        range_sql = f"double(min(`{name}`)) AS low, double(max(`{name}`)) AS high"
        return {
            "summary": F.expr(
                f"struct(avg(`{name}`) AS mean, {variance_sql}, {range_sql})"
            )
        }

    stats_df = (
        filter_usable_rows(df, task)
        .groupBy(task.target)
        .agg(explode_features(task.features, build_stats))
    )
    class_a = f"{task.target}_a"
    class_b = f"{task.target}_b"
    num_blocks = math.isqrt(shuffle_partitions(df.sparkSession)) + 1
    block_id = F.pmod(F.xxhash64(task.target), num_blocks)
    all_block_ids = F.explode(F.lit(list(range(num_blocks))))
    left_df = stats_df.select("*", block_id, all_block_ids).toDF(
        class_a, "feature", "a", "block_a", "block_b"
    )
    right_df = stats_df.select("*", all_block_ids, block_id).toDF(
        class_b, "feature", "b", "block_a", "block_b"
    )
    pairs_df = left_df.join(right_df, ["feature", "block_a", "block_b"]).filter(
        F.col(class_a) < F.col(class_b)
    )
    return pairs_df.selectExpr(
        class_a,
        class_b,
        "feature",
        "try_divide(pow(a.mean - b.mean, 2), a.variance + b.variance) AS separation",
        "a.high < b.low OR b.high < a.low AS ranges_apart",
    )
