"""Session helpers: shared scratch space, checkpointing, bounded collects and concurrent jobs."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tepalkit.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tepalkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tepalkit/{prefix}-{uuid.uuid4().hex}"


def digest(value: object) -> str:
    """Return a stable hash of a JSON-serializable value, used as a cache key for completed work."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:24]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class SharedResultCache(ExitStack):
    """Thread-safe cache scoped to a ``with`` block. The first caller for a key builds its value while others wait."""

    def __init__(self) -> None:
        super().__init__()
        self._locks, self._results = {}, {}

    def get(
        self, key: Hashable, factory: Callable[[], AbstractContextManager[Result]]
    ) -> Result:
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = self.enter_context(factory())
            return self._results[key]


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Streams started in the block keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``InputError`` instead of truncating if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InputError(f"more than {limit} {description}")
    return collected


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. It needs no Python workers to read and writes as one file, in order."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so the resulting Spark jobs run concurrently.

    Results preserve the order of ``items``. After a failure, items not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent job steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
