from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import run_queries_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the sample tables at the smallest scale factor."""
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write multi-file tables of edge-case values and return their directory."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module", params=["small", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answer(
    spark: SparkSession, tables: str, request: pytest.FixtureRequest
) -> Callable[[Callable], pa.Table]:
    """Run the test module's ``QUERIES`` on ``tables``; the returned callable gets a query's result or raises its error."""
    return run_queries_concurrently(spark, tables, request.module.QUERIES)
