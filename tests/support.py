"""Helpers for building small test tables and comparing query results."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tepalkit import MEASUREMENTS

NAN, INF = math.nan, math.inf

_MEASUREMENTS = dict.fromkeys(MEASUREMENTS, pa.float64())
_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_REAL = pa.float64()
_INT = pa.int32()
_PARAMS = {
    "reg_param": _REAL,
    "elastic_net": _REAL,
    "max_depth": _INT,
    "impurity": _TEXT,
    "min_leaf_rows": _INT,
    "num_trees": _INT,
    "subsampling_rate": _REAL,
    "smoothing": _REAL,
    "hidden_layers": pa.list_(_INT),
}
SCHEMAS = {
    "flowers": {"flower_id": _ID, **_MEASUREMENTS, "species": _TEXT, "site_id": _ID},
    "csv_lines": {"file_id": _ID, "line_no": _ID, "line": _TEXT},
    "readings": {
        "reading_id": _ID,
        "flower_id": _ID,
        **_MEASUREMENTS,
        "site_id": _ID,
        "measured_at": _TIME,
        "received_at": _TIME,
    },
    "determinations": {
        "determination_id": _ID,
        "flower_id": _ID,
        "species": _TEXT,
        "determined_at": _TIME,
    },
    "runs": {
        "run_id": _ID,
        "study_id": _ID,
        "model": _TEXT,
        "finished_at": _TIME,
        "classes": pa.list_(_TEXT),
        "params": pa.struct(_PARAMS),
    },
    "run_results": {
        "run_id": _ID,
        "sample_id": _ID,
        **_MEASUREMENTS,
        "label": _REAL,
        "prediction": _REAL,
        "probability": pa.list_(_REAL),
        "dataset_type": _TEXT,
    },
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32()), "label": _INT},
}


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Sequence]) -> str:
    """Append ``rows`` to a table in ``data_dir`` as one Parquet file and return the table's path."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    file_name = f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path / file_name
    )
    return str(path)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Callable[[Callable], pa.Table]:
    """Run queries concurrently and return a function that looks up each query's result.

    On small tables, running one query at a time would leave most cores idle.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact-valued fields first, so floating-point error cannot reorder rows that have a key."""
    exact_fields = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_fields, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(found: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = sorted(to_tuples(found), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    found: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> None:
    expected = run_sql(data_dir, sql)
    assert found.schema.names == expected.column_names
    assert_rows(found, to_tuples(expected))


def draw(key: int) -> int:
    return int(hashlib.md5(str(key).encode()).hexdigest()[:7], 16)


def get_ids_in_fold(fold: int | None, count: int) -> list[int]:
    """Return the first ``count`` ids that the id-based split assigns to ``fold``, or to TEST if ``fold`` is None."""
    assignments = (
        (key, draw(key) // 10 % 3 if draw(key) % 10 < 7 else None)
        for key in range(100 * count + 100)
    )
    return [key for key, assigned_fold in assignments if assigned_fold == fold][:count]


def read_report(output_dir: Path | str) -> dict:
    return json.loads((Path(output_dir) / "report.json").read_text())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
