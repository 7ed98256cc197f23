"""Tests for job outputs: CSV files, validated and prepared data, result partitions and published tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tepalkit import FLOWERS
from tepalkit.plans.ingest import load_job
from tepalkit.plans.preparation import (
    FROM_CSV,
    FROM_PARQUET,
    TuningConfig,
    preparation_job,
    screen,
)
from tepalkit.plans.saved_results import export_job, publish_job
from tepalkit.queries import features_sql, results_sql, uploads_sql
from tepalkit.sources.changelog import ChangeLog
from tepalkit.sources.csv_tables import (
    CORRUPT_RECORD_COLUMN,
    read_csv,
    read_examples,
    write_csv,
)
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.tables import read_table, table_path
from tepalkit.sources.uploads import LINE_END, upload_id, write_uploads
from tests import brute_force
from tests.awkward_tables import HEADER
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    read_report,
    run_sql,
    session_settings,
    to_tuples,
)


def test_csv_round_trip_preserves_values_with_reordered_columns(
    spark, awkward, tmp_path
):
    flowers = read_table(spark, awkward, "flowers").select(*reversed(FLOWERS.columns))
    write_csv(flowers, str(tmp_path))
    actual = read_examples(spark, str(tmp_path), FLOWERS, multi_line=True).drop(
        CORRUPT_RECORD_COLUMN
    )
    assert actual.dtypes == flowers.dtypes
    assert sorted(map(repr, to_tuples(actual))) == sorted(map(repr, to_tuples(flowers)))


@pytest.mark.parametrize("line_breaks", [[], ["\r", "a\rb", "\n", "a\r\n", '"\n"']])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        '\\"',
        "#x",
        ",",
        "\t",
        "\0",
        "a\0",
        "\ufeffx",
        "\u2028",
        "\x85",
        "null",
        "\\N",
    ]
    rows = [(text, index, text) for index, text in enumerate(texts + line_breaks)]
    schema = "first string, number int, last string"
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), schema, multi_line=bool(line_breaks)), rows
    )


def test_csv_is_read_in_multiple_partitions_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    # Synthetic malformed lines: an unclosed quote, a decimal comma, an invalid id and a missing field.
    malformed = [
        '100,"5.1,3.5,1.4,0.2,alba,x',
        "101,5,1,3.5,1.4,0.2,alba,x",
        "1o2,1,2,3,4,alba,x",
        "103,1,2,3,4,alba",
    ]
    lines = [
        f"{key},1,2,3,{key % 7},{('alba', 'rubra')[key % 2]},x" for key in range(1000)
    ]
    lines[100:105] = [*malformed, '104,1,2,3,4,alba,"unclosed']
    (tmp_path / "in.csv").write_text("\n".join([f"flower_id,{HEADER},remark", *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert FROM_CSV.read(spark, str(tmp_path / "in.csv")).rdd.getNumPartitions() > 1
        examples, counts = FROM_CSV.load(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert (sum(counts.values()), counts["unusable_rows"], examples.classes) == (
        1000,
        4,
        ("alba", "rubra"),
    )
    quarantined = spark.read.parquet(f"{tmp_path}/input/screening=quarantined")
    assert_rows(
        quarantined.select(CORRUPT_RECORD_COLUMN), [(line,) for line in malformed]
    )


@pytest.mark.parametrize("input_format", ["csv", "csv-inferred"])
def test_unclosed_quote_in_class_column_does_not_span_lines(
    spark, tmp_path, input_format
):
    # Synthetic input with one malformed line.
    lines = [f"{key},1,2,3,4," + ('"alba' if key == 9 else "alba") for key in range(50)]
    (tmp_path / "in.csv").write_text("\n".join([f"flower_id,{HEADER}", *lines]))
    examples, _ = TuningConfig(input_format=input_format).load(
        spark, str(tmp_path / "in.csv"), str(tmp_path)
    )
    assert (examples.count, examples.classes) == (50, ("alba",))


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    # Synthetic input with one malformed line.
    (tmp_path / "in.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).collect()


def test_screen_writes_each_row_to_exactly_one_partition(spark, awkward, tmp_path):
    flowers = read_table(spark, awkward, "flowers")
    screen(flowers, FLOWERS, str(tmp_path))
    usable, quarantined = (
        spark.read.parquet(f"{tmp_path}/screening={name}")
        for name in ("usable", "quarantined")
    )
    assert_rows(usable.union(quarantined), to_tuples(flowers))
    assert (
        sorted(row[0] for row in to_tuples(usable))
        == brute_force.examples(awkward).index.tolist()
    )


def test_screen_raises_on_missing_or_non_numeric_columns(spark, awkward, tmp_path):
    flowers = read_table(spark, awkward, "flowers")
    with pytest.raises(ValueError, match="missing column species"):
        screen(flowers.drop("species"), FLOWERS, str(tmp_path))
    with pytest.raises(ValueError, match="sepal_width is string"):
        screen(
            flowers.withColumn("sepal_width", flowers["species"]),
            FLOWERS,
            str(tmp_path),
        )


def test_preparation_partitions_by_split_and_saves_labels_and_statistics(
    spark, awkward, tmp_path
):
    preparation_job(spark, table_path(awkward, "flowers"), str(tmp_path), FROM_PARQUET)
    flowers = brute_force.examples(awkward)
    report = read_report(tmp_path)
    train = spark.read.parquet(f"{tmp_path}/examples/dataset_type=TRAIN")
    assert train.count() == report["train_rows"] == flowers["is_train"].sum()
    assert report["unusable_rows"] == len(brute_force.read(awkward, "flowers")) - len(
        flowers
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/labels"),
        to_tuples(run_sql(awkward, features_sql.SPECIES_LABELS)),
    )
    stddevs = flowers[brute_force.FEATURES].std().tolist()
    assert report["scalers"]["standard_features"]["spreads"] == pytest.approx(stddevs)


def test_multipart_upload_loads_as_single_file(spark, awkward, tmp_path):
    lines = read_table(spark, awkward, "csv_lines")
    write_uploads(lines, str(tmp_path / "in"), lines_per_piece=4)
    assert len(list(tmp_path.glob("in/_pieces/upload=-1/part-*"))) > 1
    table = load_job(spark, str(tmp_path / "in"), str(tmp_path), line_end=LINE_END)
    with_file_id = table.select(upload_id("file").alias("file_id"), *table.columns[1:])
    assert_matches_sql(with_file_id, awkward, uploads_sql.TYPED_ROWS)
    counts = read_report(tmp_path)["lines"]
    assert (sum(counts.values()), counts["header"]) == (
        lines.count(),
        lines.select("file_id").distinct().count(),
    )
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert stored.select("file").distinct().count() == counts["header"]
    assert (
        stored.select(upload_id("file"), "line")
        .dropna()
        .exceptAll(lines.select("file_id", "line"))
        .isEmpty()
    )


def test_file_split_across_tasks_has_one_header_and_correct_line_counts(
    spark, tmp_path
):
    # Synthetic input that includes malformed lines.
    block = [HEADER, "1,2,3,4,alba", "", "1,x,3,4,alba", "1,2"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.csv").write_text("\n".join(block * 300) + "\n")
    (tmp_path / "in" / "headless.csv").write_text(
        "\n".join(block[1:] + block * 99) + "\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        table = load_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rejected = {
        "repeated_header": 299,
        "blank": 300,
        "bad_number": 300,
        "malformed": 300,
        "under_bad_header": 498,
    }
    assert read_report(tmp_path / "out")["lines"] == {
        "header": 2,
        "accepted": 300,
        **rejected,
    }
    assert_rows(table.drop("file"), [(1.0, 2.0, 3.0, 4.0, "alba")] * 300)
    quarantined = spark.read.parquet(f"{tmp_path}/out/lines/outcome=quarantined")
    assert_rows(quarantined.groupBy("verdict").count(), rejected.items())


def test_republish_overwrites_or_clears_only_affected_partition(spark, tmp_path):
    def publish(name, *runs):
        rows = [
            (run_id, 1, model, datetime(2025, 1, run_id), ["alba"], None)
            for run_id, model in runs
        ]
        published = publish_job(
            spark,
            add_file(tmp_path / name, "runs", rows),
            results_path,
            str(tmp_path / "out"),
        )
        return sorted(to_tuples(published.select("model", "run_id")))

    results_path = add_file(
        tmp_path,
        "run_results",
        [(run_id, 1, *[None] * 7, "TEST") for run_id in (1, 2, 3, 3)],
    )
    assert publish("first", (1, "tree"), (2, "Tree")) == [("Tree", 2), ("tree", 1)]
    assert publish("rerun", (3, "tree")) == [("Tree", 2), ("tree", 3), ("tree", 3)]
    assert publish("again", (3, "tree")) == [("Tree", 2), ("tree", 3), ("tree", 3)]
    assert publish("empty", (4, "tree")) == [("Tree", 2)]


def test_failed_publish_preserves_existing_partitions(spark, tmp_path):
    rows = [
        (run_id, 1, "tree", datetime(2025, 1, run_id), [], None) for run_id in (1, 2)
    ]
    run_paths = [add_file(tmp_path / str(row[0]), "runs", [row]) for row in rows]
    results_path = add_file(
        tmp_path, "run_results", [(run_id, 1, *[None] * 7, "TEST") for run_id in (1, 2)]
    )
    publish_job(spark, run_paths[0], results_path, str(tmp_path / "out"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "run_results.parquet" / "part-999.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="part-999"):
        publish_job(spark, run_paths[1], results_path, str(tmp_path / "out"))
    assert to_tuples(spark.read.parquet(str(tmp_path / "out")).select("run_id")) == [
        (1,)
    ]


def test_export_overwrites_previous_export(spark, small, awkward, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for tables in (small, awkward):
            actual = export_job(
                spark,
                table_path(tables, "runs"),
                table_path(tables, "run_results"),
                str(tmp_path),
            )
    assert_matches_sql(actual, awkward, results_sql.NAMED_RESULTS)
    assert len(list(tmp_path.glob("export/run_id=*"))) == 9


def test_published_table_reads_latest_committed_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "id bigint")
    assert table.latest() is None and table.read().isEmpty()
    for version in range(5):
        table.publish(spark.range(version), version, source=f"load {version}")
    assert (table.read().count(), table.read(before=4).count()) == (4, 3)
    with pytest.raises(Exception, match="stopped by the test"):
        table.publish(
            spark.range(9).filter("raise_error('stopped by the test') IS NULL"), 5
        )
    assert (table.read().count(), table.latest().notes) == (4, {"source": "load 4"})
    assert len(list(tmp_path.iterdir())) == 3


def test_changelog_preserves_active_files_and_compacts_periodically(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    table = ChangeLog(
        spark, str(tmp_path), "key bigint, value bigint", get_max_per_key, fan_in=3
    )
    expected = {}
    for batch_id in range(11):
        mtimes_before = get_file_mtimes()
        delta = spark.sql(f"SELECT {batch_id % 4}L AS key, {batch_id}L AS value")
        table.append(delta, batch_id, source=batch_id)
        assert batch_id > 5 or mtimes_before.items() <= get_file_mtimes().items()
        if batch_id % 3 == 2:
            table.append(delta, batch_id, source=batch_id)
        expected[batch_id % 4] = batch_id
        assert_rows(table.read(), expected.items())
    with pytest.raises(Exception, match="stopped by the test"):
        table.append(delta.filter("raise_error('stopped by the test') IS NULL"), 11)
    assert (
        table.committed() == (11, {"source": 10})
        and len(table.read().inputFiles()) == 3
    )
    assert_rows(table.read(), expected.items())
