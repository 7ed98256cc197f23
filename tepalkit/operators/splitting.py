"""Shuffle-free train/test splits and cross-validation folds that are deterministic across task retries."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import constant_array, explode_records
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint
from tepalkit.task import Task

TRAIN, TEST = "TRAIN", "TEST"
SPLIT_RULES = ("id", "content", "random", "none")
HASH_RANGE = 16**7


@dataclass(frozen=True)
class Split:
    """Hash-based split: the last decimal digit of a row's hash selects TRAIN or TEST, and the rest the fold.

    ``id`` uses the first seven hex digits of the key's MD5, which is reproducible in other tools.
    ``content`` hashes the features and class, so duplicate records end up in the same subset.
    ``random`` hashes the key with the seed, so each seed gives a different split.
    ``none`` assigns every row to TRAIN, for training a model for deployment.
    """

    by: str = "id"
    train_tenths: int = 7
    folds: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.by not in SPLIT_RULES:
            raise InputError(
                f"unknown split rule {self.by!r}; choose from {', '.join(SPLIT_RULES)}"
            )
        if not 0 < self.train_tenths <= 10 or self.folds < 2:
            raise InputError(
                "a split needs 1 to 10 tenths for training and at least 2 folds"
            )

    def assign(self, df: DataFrame, task: Task) -> DataFrame:
        """Add ``dataset_type`` (TRAIN or TEST) and ``fold``, which is null for TEST rows."""
        # An array lookup references the hash once, so filtering on dataset_type or fold evaluates it only once.
        fold_lookup = [
            fold if digit < self.train_tenths else None
            for fold in range(self.folds)
            for digit in range(10)
        ]
        fold = F.get(
            constant_array(fold_lookup, "int"),
            (self._draw(task) % len(fold_lookup)).cast("int"),
        )
        return df.withColumn("fold", fold).withColumn(
            "dataset_type", F.nvl2("fold", F.lit(TRAIN), F.lit(TEST))
        )

    def require_folds(self, present_folds: Iterable[int | None]) -> None:
        if empty_folds := sorted(set(range(self.folds)) - set(present_folds)):
            raise InputError(
                f"fold {', '.join(map(str, empty_folds))} is empty: "
                f"too few usable training rows for {self.folds}-fold cross-validation"
            )

    def _draw(self, task: Task) -> Column:
        if self.by == "none":
            return F.lit(0)
        if self.by == "content":
            return F.pmod(
                F.xxhash64(F.lit(self.seed), *task.features, task.target), HASH_RANGE
            )
        if task.key is None:
            raise InputError("rows without a key can only be split by content")
        if self.by == "random":
            return F.pmod(F.xxhash64(F.lit(self.seed), task.key), HASH_RANGE)
        return F.expr(f"bigint(conv(substr(md5(string(`{task.key}`)), 1, 7), 16, 10))")


BY_ID = Split()
ALL_TRAIN = Split("none")


def assign_folds(df: DataFrame, task: Task, split: Split = BY_ID) -> DataFrame:
    """Return TRAIN rows with their ``fold``, raising if any fold is empty. The check needs only one row per fold."""
    train_df = split.assign(df, task).filter(F.col("dataset_type") == TRAIN)
    split.require_folds(
        fold
        for fold in range(split.folds)
        if not train_df.filter(F.col("fold") == fold).isEmpty()
    )
    return train_df


def add_duplicate_count(df: DataFrame, task: Task) -> DataFrame:
    """Add ``copies``, the number of rows with the same features and class, including the row itself."""
    content_cols = [*task.features, task.target]
    duplicates_df = (
        df.groupBy(*content_cols).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return lookup_join(df, checkpoint(duplicates_df), content_cols, "left").fillna(
        {"copies": 1}
    )


def class_balance(df: DataFrame, task: Task, split: Split = BY_ID) -> DataFrame:
    """Compute ``row_count``, ``share`` and ``missing`` per class and subset (TRAIN, TEST, FOLD0, ...)."""
    filters = {subset: F.col("dataset_type") == subset for subset in (TRAIN, TEST)}
    filters.update(
        {f"FOLD{fold}": F.col("fold") == fold for fold in range(split.folds)}
    )
    per_class_df = (
        split.assign(df, task)
        .groupBy(task.target)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in filters.items())
        )
    )
    counts_df = per_class_df.select(
        task.target,
        explode_records(
            [{"subset": F.lit(name), "row_count": F.col(name)} for name in filters]
        ),
    )
    # Safe to broadcast: one row per subset, regardless of input size.
    totals_df = F.broadcast(
        counts_df.groupBy("subset").agg(F.sum("row_count").alias("total"))
    )
    return counts_df.join(totals_df, "subset").select(
        task.target,
        "subset",
        "row_count",
        F.try_divide("row_count", "total").alias("share"),
        (F.col("row_count") == 0).alias("missing"),
    )
