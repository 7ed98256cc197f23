"""A helper for building complex column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda item: func(item))[0]
