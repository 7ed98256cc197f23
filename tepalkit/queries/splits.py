"""Strategies for splitting ``flowers`` into TRAIN and TEST sets and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.operators.splitting import (
    BY_ID,
    Split,
    assign_folds,
    class_balance,
    add_duplicate_count,
)
from tepalkit.queries.inputs import usable_flowers
from tepalkit.sources.tables import read_table
from tepalkit.task import FLOWERS


def split_train_test(spark: SparkSession, tables: str) -> DataFrame:
    """Split flowers 70:30 into TRAIN and TEST based only on each flower's ID."""
    return BY_ID.assign(read_table(spark, tables, "flowers"), FLOWERS).select(
        *FLOWERS.columns, "dataset_type"
    )


def split_seeded_random(spark: SparkSession, tables: str) -> DataFrame:
    """Split flowers 70:30 at random; the seed determines the split, making it reproducible."""
    flowers = Split("random", seed=42).assign(
        read_table(spark, tables, "flowers"), FLOWERS
    )
    return flowers.select("flower_id", "species", "dataset_type")


def split_by_content(spark: SparkSession, tables: str) -> DataFrame:
    """Split flowers 70:30, keeping duplicate records together to prevent train/test leakage."""
    flowers = Split("content").assign(
        add_duplicate_count(usable_flowers(spark, tables), FLOWERS), FLOWERS
    )
    return flowers.select("flower_id", "copies", "dataset_type")


def kfold_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each TRAIN flower to the cross-validation fold in which it is held out."""
    return assign_folds(usable_flowers(spark, tables), FLOWERS).select(
        "flower_id", "fold"
    )


def split_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the class distribution of TRAIN, TEST and each fold to detect missing species."""
    return class_balance(usable_flowers(spark, tables), FLOWERS).withColumnRenamed(
        "row_count", "flower_count"
    )
