"""Mergeable per-feature statistics, so one aggregation can be reused for any subset of groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_AGGREGATES = {"mean": "avg", "variance": "var_pop", "minimum": "min", "maximum": "max"}


@dataclass(frozen=True)
class Moments:
    """Row count and per-feature mean, population variance, minimum and maximum."""

    count: int
    mean: np.ndarray
    variance: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @staticmethod
    def aggregate(features: Sequence[str]) -> Column:
        """Build the ``moments`` aggregate expression that ``from_row`` parses. Features must be finite."""
        fields = ["count(*) AS count"]
        for field, agg_func in _AGGREGATES.items():
            agg_sql = ", ".join(f"{agg_func}(double(`{name}`))" for name in features)
            fields.append(f"array({agg_sql}) AS {field}")
        return F.expr(f"struct({', '.join(fields)}) AS moments")

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        return cls.exact(row["count"], *(np.array(row[field]) for field in _AGGREGATES))

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> Moments:
        """Compute the moments of a DataFrame in a single pass."""
        row = df.agg(cls.aggregate(features)).first()["moments"]
        return cls.from_row(row) if row["count"] else cls.empty(len(features))

    @classmethod
    def empty(cls, num_features: int) -> Moments:
        """Return the moments of an empty dataset, where every feature is treated as constant."""
        return cls(0, *np.zeros((len(_AGGREGATES), num_features)))

    @classmethod
    def pooled(cls, groups: Iterable[Moments]) -> Moments:
        """Merge the moments of disjoint groups."""
        groups = list(groups)
        counts = [group.count for group in groups]
        mean = np.average([group.mean for group in groups], axis=0, weights=counts)
        mean_squared_deviations = [
            group.variance + (group.mean - mean) ** 2 for group in groups
        ]
        return cls.exact(
            sum(counts),
            mean,
            np.average(mean_squared_deviations, axis=0, weights=counts),
            np.min([group.minimum for group in groups], axis=0),
            np.max([group.maximum for group in groups], axis=0),
        )

    @classmethod
    def exact(
        cls,
        count: int,
        mean: np.ndarray,
        variance: np.ndarray,
        minimum: np.ndarray,
        maximum: np.ndarray,
    ) -> Moments:
        """Build moments, removing floating-point error from the mean and variance of constant features."""
        is_constant = minimum == maximum
        return cls(
            count,
            np.where(is_constant, minimum, mean),
            np.where(is_constant, 0.0, variance),
            minimum,
            maximum,
        )

    @property
    def sample_deviation(self) -> np.ndarray:
        """Sample standard deviation (divisor n - 1), or 0 for a single row."""
        return np.sqrt(self.variance * (self.count / max(self.count - 1, 1)))

    def of_features(self, indices: Sequence[int]) -> Moments:
        return Moments(
            self.count, *(getattr(self, field)[list(indices)] for field in _AGGREGATES)
        )
