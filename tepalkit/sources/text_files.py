"""Write lines to a large number of small text files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.sources.files import mounted_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_lines(
    rows: DataFrame, path: str, partition_cols: Sequence[str], line_end: str
) -> None:
    """Append each ``line`` to a partitioned text table. ``rows`` must be sorted within partitions by ``partition_cols``.

    On a mounted file system, Hadoop may spawn a process to set permissions on each directory, file and checksum, which
    costs far more than writing a small file. In that case tasks write the files directly. Each file is renamed from a
    hidden temporary path once complete, and a retried task writes the same final file names.
    """
    local_root = mounted_path(rows.sparkSession, path)
    write_id = uuid.uuid4().hex
    if local_root is None:
        rows.select(*partition_cols, "line").write.mode("append").partitionBy(
            *partition_cols
        ).text(path, lineSep=line_end)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, file_count = TaskContext.get(), 0
        file_name = f"part-{task_context.partitionId():05}-{write_id}.txt"
        for partition_dir, chunks in groupby(
            _concat_lines_by_partition(batches), itemgetter(0)
        ):
            temp_path = Path(
                local_root,
                partition_dir,
                f".{file_name}.{task_context.taskAttemptId()}",
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("xb") as file:
                file.writelines(chunk for _, chunk in chunks)
            temp_path.replace(temp_path.with_name(file_name))
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    Path(local_root).mkdir(parents=True, exist_ok=True)
    path_segments = (
        F.expr(
            f"'{name}=' || coalesce(url_encode(string(`{name}`)), '{NULL_PARTITION}')"
        )
        for name in partition_cols
    )
    terminated_line = F.concat_ws("", "line", F.lit(line_end)).cast("binary")
    rows.select(
        F.concat_ws("/", *path_segments).alias("folder"), terminated_line.alias("line")
    ).mapInArrow(write_partition, "files long").collect()


def _concat_lines_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        lines = batch["line"].to_numpy(zero_copy_only=False)
        for partition_dir, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield partition_dir, b"".join(lines[start:end])
