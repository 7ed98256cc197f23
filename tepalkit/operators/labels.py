"""Label encoding that stores the index as a DataFrame, so it scales to any number of classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.operators.joins import lookup_join
from tepalkit.operators.ordering import add_row_index


def index_labels(df: DataFrame, target_col: str) -> DataFrame:
    """Assign each class a zero-based ``label`` by descending ``row_count``, breaking ties in code point order."""
    counts_df = (
        df.dropna(subset=target_col)
        .groupBy(target_col)
        .agg(F.count("*").alias("row_count"))
    )
    index_df = add_row_index(counts_df, [F.desc("row_count"), target_col], "label")
    return index_df.select(target_col, F.col("label").cast("double"), "row_count")


def apply_labels(df: DataFrame, index_df: DataFrame, target_col: str) -> DataFrame:
    """Add ``label`` and ``known`` columns. Nulls and unseen classes all map to the next unused label."""
    unknown_label = float(index_df.count())
    joined_df = lookup_join(
        df, index_df.select(target_col, "label"), [target_col], "left"
    )
    return joined_df.withColumn("known", F.isnotnull("label")).fillna(
        {"label": unknown_label}
    )
