"""Numeric and array expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TOLERANCE = 1e-6


def all_finite(*col_names: str) -> Column:
    """Check that none of the given columns is null, NaN or infinite. Never returns null.

    The comparisons alone would exclude NaN, but column statistics ignore it. Without ``isnan``, a
    pushed-down filter for non-finite rows would skip row groups whose only invalid values are NaN.
    """
    predicate = "`{0}` IS NOT NULL AND NOT isnan(`{0}`) AND `{0}` > double('-inf') AND `{0}` < double('inf')"
    return F.expr(" AND ".join(predicate.format(col_name) for col_name in col_names))


def finite_or_null(col_name: str) -> Column:
    return F.when(all_finite(col_name), F.col(col_name))


def int_or_null(col_name: str) -> Column:
    """Cast the column to int, returning null for non-integer values."""
    value = F.col(col_name)
    truncated = value.try_cast("int")
    return F.when(truncated == value, truncated)


def element_or_null(array_col: str, index_col: str) -> Column:
    """Return the element at a zero-based index, or null if the index is non-integer or out of bounds."""
    return F.get(array_col, int_or_null(index_col))


def is_distribution(array_col: str) -> Column:
    """Check that all elements are in [0, 1] and sum to 1. Never true if any element is null."""
    total = F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
    return F.forall(array_col, lambda x: x.between(0, 1)) & (
        F.abs(total - 1) <= SUM_TOLERANCE
    )


def argmax(array_col: str) -> Column:
    """Return the zero-based index of the first occurrence of the array's maximum."""
    return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")


def constant_array(values: Sequence, element_type: str = "string") -> Column:
    """Build a constant array, passed to Spark as a single JSON literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_features(
    features: Sequence[str], fields_fn: Callable[[str], dict[str, Column]]
) -> Column:
    """Explode into one row per feature, with a ``feature`` column followed by the ``fields_fn(feature)`` columns."""
    return explode_records(
        [{"feature": F.lit(name), **fields_fn(name)} for name in features]
    )


def struct_array(records: Sequence[dict[str, Column]]) -> Column:
    """Build an array with one struct per record. All records must have the same schema."""
    return F.array(
        *(
            F.struct(*(value.alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Sequence[dict[str, Column]]) -> Column:
    """Explode into one row per record."""
    return F.inline(struct_array(records))
