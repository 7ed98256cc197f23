"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or a failure before commit."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tepalkit.models import Classifier
from tepalkit.queries import deployed_sql, streams_sql, uploads_sql
from tepalkit.queries.inputs import restore_uploads, train_and_save_bayes
from tepalkit.sources.tables import table_path
from tepalkit.sources.uploads import LINE_END, write_uploads
from tepalkit.streaming.ingest import ingest_uploads
from tepalkit.streaming.late_labels import track_confusion
from tepalkit.streaming.learning import update_bayes
from tepalkit.streaming.monitoring import check_daily_ranges, track_run_metrics
from tepalkit.streaming.runner import LARGE_STATE_SETTINGS, TriggerConfig
from tepalkit.streaming.scoring import score_readings
from tests.awkward_tables import HEADER
from tests.support import add_file, assert_matches_sql, assert_rows, run_sql, to_tuples

NOON = datetime(2025, 3, 1, 12)


class FailAfterSecondBatch(TriggerConfig):
    """Fails after the second micro-batch is written but before it is committed, so a restart replays it."""

    def run(self, stream, output_path, on_batch, **options):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        super().run(stream, output_path, write_then_fail, **options)


def run_with_restart(job, files_per_batch=1):
    with pytest.raises(Exception, match="stopped by the test"):
        job(FailAfterSecondBatch(files_per_batch=files_per_batch))
    return job(TriggerConfig(files_per_batch=files_per_batch))


@pytest.fixture(scope="module")
def model(spark, awkward):
    return train_and_save_bayes(spark, awkward)


def test_readings_are_scored_exactly_once(spark, awkward, model, tmp_path):
    readings_path = table_path(awkward, "readings")
    actual = run_with_restart(
        lambda trigger: score_readings(
            spark, model, readings_path, str(tmp_path), trigger
        )
    )
    assert_matches_sql(actual, awkward, streams_sql.COMPLETE_READINGS_CLASSIFIED)
    unscorable_sql = f"SELECT reading_id FROM ({deployed_sql.ALL_READINGS_CLASSIFIED}) WHERE confidence IS NULL"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "unscorable")).select("reading_id"),
        awkward,
        unscorable_sql,
    )
    assert all(spark.conf.get(name, None) is None for name in LARGE_STATE_SETTINGS)


def test_uploads_are_ingested_exactly_once(spark, awkward, tmp_path):
    path = restore_uploads(spark, awkward)
    actual = run_with_restart(
        lambda trigger: ingest_uploads(
            spark, path, str(tmp_path), trigger, line_end=LINE_END
        ),
        6,
    )
    assert_matches_sql(actual, awkward, streams_sql.LOADED_ROWS_PER_SPECIES)
    lines = spark.read.parquet(str(tmp_path / "lines"))
    accepted = lines.where("outcome = 'accepted'").select(*HEADER.split(","))
    assert_matches_sql(
        accepted, awkward, f"SELECT * EXCLUDE (file_id) FROM ({uploads_sql.TYPED_ROWS})"
    )
    status_counts = run_sql(awkward, uploads_sql.LINE_STATUS_COUNTS).to_pandas()
    expected = status_counts.drop(columns=["file_id", "header_ok", "accepted"]).sum()
    assert_rows(
        lines.where("outcome = 'quarantined'").groupBy("verdict").count(),
        expected.items(),
    )


def test_upload_is_not_split_across_batches(spark, tmp_path):
    rows = [
        (file_id, n, f"1,2,3,4,kind {file_id}" if n else HEADER)
        for file_id in range(3)
        for n in range(21)
    ]
    write_uploads(
        spark.createDataFrame(rows, "file_id long, line_no long, line string"),
        str(tmp_path / "in"),
        3,
    )
    ingest_uploads(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        TriggerConfig(files_per_batch=1),
    )
    accepted = spark.read.parquet(str(tmp_path / "out" / "lines")).where(
        "outcome = 'accepted'"
    )
    assert_rows(
        accepted.groupBy("batch", "species").count().drop("species"),
        [(0, 20), (1, 20), (2, 20)],
    )


def test_run_metrics_count_each_row_exactly_once(spark, awkward, tmp_path):
    results_path = table_path(awkward, "run_results")
    actual = run_with_restart(
        lambda trigger: track_run_metrics(spark, results_path, str(tmp_path), trigger)
    )
    assert_matches_sql(actual, awkward, streams_sql.METRICS_PER_SPLIT)


def test_streaming_model_matches_batch_model(spark, awkward, model, tmp_path):
    flowers_path = table_path(awkward, "flowers")
    actual = run_with_restart(
        lambda trigger: update_bayes(spark, flowers_path, str(tmp_path), trigger)
    )
    assert_matches_sql(
        actual.withColumnRenamed("row_count", "flower_count"),
        awkward,
        streams_sql.BAYES_OF_ALL_FLOWERS,
    )
    readings = spark.read.parquet(table_path(awkward, "readings"))
    streaming_model, batch_model = (
        Classifier.load(spark, path) for path in (str(tmp_path / "model"), model)
    )
    assert_rows(
        streaming_model.classify(readings), to_tuples(batch_model.classify(readings))
    )


def test_daily_ranges_count_each_reading_exactly_once(spark, awkward, tmp_path):
    inputs = table_path(awkward, "flowers"), table_path(awkward, "readings")
    actual = run_with_restart(
        lambda trigger: check_daily_ranges(spark, *inputs, str(tmp_path), trigger)
    )
    assert_matches_sql(actual, awkward, streams_sql.DAILY_RANGES)


def test_confusion_matrix_counts_each_flower_exactly_once(
    spark, awkward, model, tmp_path
):
    inputs = (
        model,
        table_path(awkward, "readings"),
        table_path(awkward, "determinations"),
    )
    actual = run_with_restart(
        lambda trigger: track_confusion(spark, *inputs, str(tmp_path), trigger)
    )
    assert_matches_sql(actual, awkward, streams_sql.CURRENT_CONFUSION)


def test_confusion_matrix_reflects_latest_reading_and_label(spark, tmp_path):
    long_sepals = (9.0, 9.0, 1.0, 1.0)
    long_petals = (1.0, 1.0, 9.0, 9.0)
    add_file(
        tmp_path,
        "flowers",
        [(1, *long_sepals, "alba", 1), (2, *long_petals, "rubra", 1)],
    )
    source_paths = [
        add_file(tmp_path, table, []) for table in ("readings", "determinations")
    ]
    inputs = train_and_save_bayes(spark, str(tmp_path)), *source_paths

    def ingest(table, *rows):
        add_file(tmp_path, table, rows)
        return to_tuples(track_confusion(spark, *inputs, str(tmp_path / "out")))

    later = NOON + timedelta(microseconds=1)
    years_ago = NOON - timedelta(days=900)
    assert ingest("determinations", (5, 77, "alba", NOON)) == []
    assert ingest("readings", (5, 77, *long_sepals, 1, NOON, NOON)) == [
        ("alba", "alba", 1)
    ]
    assert ingest("readings", (4, 77, *long_petals, 1, NOON, later)) == [
        ("alba", "rubra", 1)
    ]
    assert ingest(
        "determinations", (9, 77, "stale", years_ago), (6, 77, "rubra", NOON)
    ) == [("rubra", "rubra", 1)]
    assert ingest("determinations", (1, 77, None, later)) == []


def test_late_label_batch_writes_only_affected_flowers(spark, awkward, model, tmp_path):
    inputs = (
        model,
        table_path(awkward, "readings"),
        add_file(tmp_path, "determinations", []),
    )
    assert track_confusion(spark, *inputs, str(tmp_path / "out")).isEmpty()
    files_before = set(tmp_path.glob("out/flowers/*/*/*.parquet"))
    add_file(tmp_path, "determinations", [(1, 7, "alba", NOON)])
    assert (
        track_confusion(spark, *inputs, str(tmp_path / "out")).first()["flower_count"]
        == 1
    )
    files_after = set(tmp_path.glob("out/flowers/*/*/*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 1
    )


def test_backlog_is_split_into_batches_when_every_file_exceeds_batch_size(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("tepalkit.streaming.runner.BATCH_BYTES_PER_CORE", 1)
    actual = track_run_metrics(spark, table_path(awkward, "run_results"), str(tmp_path))
    assert_matches_sql(actual, awkward, streams_sql.METRICS_PER_SPLIT)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3


def test_ingests_plain_files_from_initially_empty_source_directory(spark, tmp_path):
    uploads_dir = tmp_path / "uploads"
    output_path = str(tmp_path / "out")
    uploads_dir.mkdir()
    assert to_tuples(ingest_uploads(spark, str(uploads_dir), output_path)) == []
    (uploads_dir / "first.csv").write_bytes(
        f"{HEADER}\r\n1,2,3,4,alba\r\n1,,3,4,alba".encode("utf-8-sig")
    )
    assert to_tuples(ingest_uploads(spark, str(uploads_dir), output_path)) == [
        ("alba", 2, 1)
    ]
    (uploads_dir / "second one.csv").write_text(f"{HEADER}\n5,6,7,8,alba\n")
    assert to_tuples(ingest_uploads(spark, str(uploads_dir), output_path)) == [
        ("alba", 3, 2)
    ]
