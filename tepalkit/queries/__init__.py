"""Predefined queries over a directory of flower tables.

Each query takes a session and the directory containing ``<table>.parquet``, and returns a DataFrame.
Intermediate output goes to a new directory under ``spark.checkpoint.dir``. Queries expressible in SQL
have a DuckDB reference in the corresponding ``*_sql`` module, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tepalkit.queries import (
    deployed,
    features,
    results,
    searches,
    splits,
    streams,
    studies,
    uploads,
)


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            uploads,
            features,
            splits,
            searches,
            studies,
            results,
            deployed,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
