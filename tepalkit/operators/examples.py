"""Labelled datasets for model training, with summary statistics computed in a single pass."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import constant_array
from tepalkit.operators.moments import Moments
from tepalkit.operators.scaling import Scaler
from tepalkit.operators.splitting import BY_ID, Split
from tepalkit.operators.validation import filter_usable_rows
from tepalkit.runtime import (
    MAX_CONCURRENT_JOBS,
    Result,
    SharedResultCache,
    collect_at_most,
    persisted,
)
from tepalkit.task import Task

# Every model stores parameters per class, so a target with higher cardinality is treated as an input error.
MAX_CLASSES = 100_000

# Iterative fits incur task overhead on every iteration, so partition size grows with partition count: n partitions
# hold n times this many rows each, up to the maximum.
ROWS_PER_PARTITION_STEP = 6_000
MAX_ROWS_PER_PARTITION = 2_000_000

# In-flight tasks needed to keep a core busy while concurrent fits plan their next step.
TASKS_PER_CORE = 5
# Fits with more tasks still wait for stragglers on every pass, so a few run concurrently if the data size allows.
MAX_CONCURRENT_LARGE_FITS = 3

COPIES = "_copies"


def compute_class_moments(df: DataFrame, task: Task) -> DataFrame:
    """Compute feature moments per class name and fold from rows that are already validated and split."""
    class_name = F.col(task.target).cast("string").alias("class_name")
    return df.groupBy(class_name, "fold").agg(Moments.aggregate(task.features))


def _pool_moments(group_moments: Mapping[tuple, Moments], task: Task) -> Moments:
    return (
        Moments.pooled(group_moments.values())
        if group_moments
        else Moments.empty(len(task.features))
    )


def choose_partition_count(row_count: int) -> int:
    return max(
        1,
        math.isqrt(row_count // ROWS_PER_PARTITION_STEP),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )


@dataclass(frozen=True)
class Examples:
    """Validated rows with ``label``, ``dataset_type`` and ``fold``, and their moments per label and fold.

    Labels are indexed from 0 by descending class frequency, with ties in code point order. The label order,
    both scalers, subset sizes and each fold's naive Bayes model are all derived from the moments without
    rescanning the data. Subsets such as ``train`` inherit the classes and scaling statistics of their
    parent dataset.
    """

    rows: DataFrame
    task: Task
    split: Split
    classes: tuple[str, ...]
    cells: dict[tuple[int, int | None], Moments]
    scaling_basis: Moments
    # Upper bound on the partition count, set only while the rows are ``cached``.
    partitions: int | None = None
    # Results of ``derived``, shared between fits while the rows are ``cached``.
    shared: SharedResultCache | None = None

    @classmethod
    def of(cls, df: DataFrame, task: Task, split: Split = BY_ID) -> Examples:
        """Filter ``df`` to usable rows, split them, and compute their moments in one aggregation."""
        df = split.assign(filter_usable_rows(df, task), task)
        return cls.from_summary(df, compute_class_moments(df, task), task, split)

    @classmethod
    def from_summary(
        cls, df: DataFrame, summary_df: DataFrame, task: Task, split: Split
    ) -> Examples:
        """Label validated, split rows using their ``compute_class_moments`` output, which a stream may maintain."""
        summary_rows = collect_at_most(
            summary_df,
            MAX_CLASSES * (split.folds + 1),
            f"pairs of {task.target} and fold: is {task.target} really the class column?",
        )
        counts = Counter()
        for name, _, moments in summary_rows:
            counts[name] += moments["count"]
        classes = tuple(sorted(counts, key=lambda name: (-counts[name], name)))
        label_by_name = {name: label for label, name in enumerate(classes)}
        # Sort the groups so that their pooled floating-point statistics are exactly reproducible.
        summary_rows.sort(key=lambda row: (row[0], str(row[1])))
        group_moments = {
            (label_by_name[name], fold): Moments.from_row(moments)
            for name, fold, moments in summary_rows
        }
        label = (
            F.array_position(constant_array(classes), F.col(task.target).cast("string"))
            - 1
        )
        return cls(
            df.withColumn("label", label.cast("double")),
            task,
            split,
            classes,
            group_moments,
            _pool_moments(group_moments, task),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def count(self) -> int:
        return sum(moments.count for moments in self.cells.values())

    @property
    def copies(self) -> Column:
        """The number of examples a row represents, which is 1 unless duplicates have been merged."""
        return F.col(COPIES) if COPIES in self.rows.columns else F.lit(1)

    @property
    def train(self) -> Examples:
        return self._subset("fold IS NOT NULL", range(self.split.folds))

    @property
    def test(self) -> Examples:
        return self._subset("fold IS NULL", [None])

    def in_fold(self, fold: int) -> Examples:
        return self._subset(f"fold = {fold}", [fold])

    def other_folds(self, fold: int) -> Examples:
        return self._subset(
            f"fold != {fold}",
            [other for other in range(self.split.folds) if other != fold],
        )

    def first_folds(self, count: int) -> Examples:
        return self._subset(f"fold < {count}", range(count))

    def with_features(self, features: Sequence[str]) -> Examples:
        """Return a copy whose task and statistics are restricted to ``features``."""
        indices = [self.task.features.index(name) for name in features]
        return replace(
            self,
            task=replace(self.task, features=tuple(features)),
            cells={
                key: moments.of_features(indices) for key, moments in self.cells.items()
            },
            scaling_basis=self.scaling_basis.of_features(indices),
        )

    def scaled_on_train(self) -> Examples:
        """Return a copy with scaling statistics from the TRAIN split only, to avoid leaking TEST data."""
        return replace(self, scaling_basis=_pool_moments(self.train.cells, self.task))

    def by_label(self) -> dict[int, Moments]:
        """Return the pooled moments of each label present in this dataset, in label order."""
        moments_by_label = defaultdict(list)
        for (label, _), moments in self.cells.items():
            moments_by_label[label].append(moments)
        return {
            label: Moments.pooled(moments_by_label[label])
            for label in sorted(moments_by_label)
        }

    def scaler(self, method: str) -> Scaler:
        return Scaler.fit(method, self.scaling_basis)

    def require_rows(self, description: str) -> None:
        if not self.cells:
            raise InputError(f"there are no {description} rows")

    def require_folds(self) -> None:
        self.split.require_folds(fold for _, fold in self.cells)

    @contextmanager
    def cached(self, merge_copies: bool = False) -> Iterator[Examples]:
        """Cache only the columns needed for repeated training passes, reusing a matching cache if there is one.

        ``merge_copies`` deduplicates examples into weighted rows, for learners that support sample weights.
        Measurements have low precision, so larger tables contain proportionally more duplicates.

        Rows are hash-partitioned by key and sorted within partitions, and the partition count depends only on the row
        count. This keeps seeded sampling deterministic on any cluster, even after an executor is lost.
        """
        if self.partitions and (COPIES in self.rows.columns) == merge_copies:
            yield self
            return
        with self.derived(
            ("rows", merge_copies), lambda: self._held_rows(merge_copies)
        ) as (df, num_partitions, cache):
            yield replace(self, rows=df, partitions=num_partitions, shared=cache)

    def derived(
        self, key: Hashable, factory: Callable[[], AbstractContextManager[Result]]
    ) -> AbstractContextManager[Result]:
        """Return a context manager for the result of ``factory``, memoised per ``key`` while ``cached``."""
        if self.shared is None:
            return factory()
        cache_key = (
            key,
            tuple(self.task.features),
            tuple(self.cells),
            self.rows.semanticHash(),
        )
        return nullcontext(self.shared.get(cache_key, factory))

    @contextmanager
    def _held_rows(
        self, merge_copies: bool
    ) -> Iterator[tuple[DataFrame, int, SharedResultCache]]:
        columns = [*self.task.features, "label", "fold"]
        num_partitions = choose_partition_count(self.count)
        if merge_copies:
            df = (
                self.rows.groupBy(*columns)
                .agg(F.count("*").alias(COPIES))
                .repartition(num_partitions, *columns)
            )
        else:
            df = self.rows.repartition(num_partitions, *self.task.keys).select(*columns)
        with persisted(
            df.sortWithinPartitions(F.xxhash64(*columns))
        ) as df, SharedResultCache() as cache:
            target_partitions = choose_partition_count(df.count())
            yield (
                df.coalesce(target_partitions)
                if target_partitions < num_partitions
                else df
            ), target_partitions, cache

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits. Each caches its own vectors, so a fit that fills the cluster runs alone."""
        tasks_per_fit = self.partitions or choose_partition_count(self.count)
        cores = self.spark.sparkContext.defaultParallelism
        large_fit_limit = min(
            MAX_CONCURRENT_LARGE_FITS,
            MAX_CONCURRENT_LARGE_FITS
            * cores
            * MAX_ROWS_PER_PARTITION
            // max(self.count, 1),
        )
        return max(
            1,
            large_fit_limit,
            min(MAX_CONCURRENT_JOBS, TASKS_PER_CORE * cores // tasks_per_fit),
        )

    def _subset(self, condition: str, folds: Sequence[int | None]) -> Examples:
        group_moments = {
            key: moments for key, moments in self.cells.items() if key[1] in folds
        }
        return replace(self, rows=self.rows.filter(condition), cells=group_moments)
