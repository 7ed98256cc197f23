"""Feature scaling with native arithmetic expressions, which stay within Spark's whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import all_finite, explode_features
from tepalkit.operators.moments import Moments

UNSCALED = "unscaled"
STANDARD = "standard"
MINMAX = "minmax"


@dataclass(frozen=True)
class Scaler:
    """Scales feature j to ``(value - offsets[j]) / spreads[j]``, or to ``constant`` if its spread is zero."""

    method: str
    offsets: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, method: str, moments: Moments) -> Scaler:
        """Fit a ``standard`` (mean 0, sample stddev 1), ``minmax`` (range 0 to 1) or ``unscaled`` scaler."""
        offsets, spreads = {
            UNSCALED: (np.zeros_like(moments.mean), np.ones_like(moments.mean)),
            STANDARD: (moments.mean, moments.sample_deviation),
            MINMAX: (moments.minimum, moments.maximum - moments.minimum),
        }[method]
        if not np.isfinite([offsets, spreads]).all():
            raise InputError(
                f"the {method} scaler overflows; some feature values are absurdly large"
            )
        return cls(method, offsets.tolist(), spreads.tolist())

    @property
    def constant(self) -> float:
        """Output value for features that were constant during fitting: the midpoint of the scale."""
        return 0.5 if self.method == MINMAX else 0.0

    def expressions(self, features: Sequence[str]) -> list[str]:
        return [
            (
                f"(double(`{name}`) - {offset!r}D) / {spread!r}D"
                if spread
                else f"{self.constant!r}D"
            )
            for name, offset, spread in zip(
                features, self.offsets, self.spreads, strict=True
            )
        ]

    def columns(self, features: Sequence[str]) -> dict[str, Column]:
        return dict(zip(features, map(F.expr, self.expressions(features))))

    def array(self, features: Sequence[str]) -> Column:
        return F.expr(f"array({', '.join(self.expressions(features))})")

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Scale a NumPy array whose last axis is the feature axis."""
        spreads = np.array(self.spreads)
        scaled = np.full(values.shape, self.constant)
        return np.divide(values - self.offsets, spreads, out=scaled, where=spreads > 0)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` array column, dropping rows with any null or non-finite feature."""
    feature_array = F.array(*features).cast("array<double>")
    return df.filter(all_finite(*features)).withColumn("features", feature_array)


def rescale(df: DataFrame, features: Sequence[str], method: str) -> DataFrame:
    """Fit a scaler on ``df`` and replace the feature columns with scaled values. Features must be finite."""
    return df.withColumns(
        Scaler.fit(method, Moments.of(df, features)).columns(features)
    )


def scale_unseen(
    df: DataFrame, key: str, features: Sequence[str], moments: Moments
) -> DataFrame:
    """Apply standard and min-max scaling using previously fitted moments, returning one row per finite value.

    Values are not clipped; ``out_of_range`` flags those outside the fitted range. The result is
    empty if ``moments`` was computed from an empty dataset.
    """
    df = df.filter(F.lit(moments.count > 0))
    standard_cols = Scaler.fit(STANDARD, moments).columns(features)
    minmax_cols = Scaler.fit(MINMAX, moments).columns(features)
    ranges = dict(
        zip(features, zip(moments.minimum.tolist(), moments.maximum.tolist()))
    )

    def scale_feature(name: str) -> dict[str, Column]:
        return {
            "standardised": standard_cols[name],
            "minmax": minmax_cols[name],
            "out_of_range": ~F.col(name).between(*ranges[name]),
            "_finite": all_finite(name),
        }

    return (
        df.select(key, explode_features(features, scale_feature))
        .filter("_finite")
        .drop("_finite")
    )
