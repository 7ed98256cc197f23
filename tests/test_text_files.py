"""Tests for writing many small text files, using synthetic input lines."""

from __future__ import annotations

from tepalkit.sources import text_files
from tepalkit.sources.uploads import write_uploads
from tests.support import session_settings


def test_direct_write_to_mounted_path_matches_spark_writer_without_extra_files(
    spark, tmp_path, monkeypatch
):
    texts = ["\ufeffhead", "", "a\rb", "é × \x00", None, '"1",2']
    rows = [
        (file_id, n, texts[(file_id + n) % 6])
        for file_id in range(-1, 5)
        for n in range(4 * file_id + 5)
    ]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")

    def write_and_read_back(name, pattern):
        write_uploads(lines, str(tmp_path / name), lines_per_piece=10)
        files = [path for path in (tmp_path / name).rglob(pattern) if path.is_file()]
        return sorted(
            (path.parent.relative_to(tmp_path / name), path.read_bytes())
            for path in files
        )

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        direct_output = write_and_read_back("by tasks", "*")
    monkeypatch.setattr(text_files, "mounted_path", lambda spark, path: None)
    assert len(direct_output) > 6 and direct_output == write_and_read_back(
        "by spark", "part-*"
    )
