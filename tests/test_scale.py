"""Test operator scalability: skew handling, scan pruning and shuffle-free scoring."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tepalkit import FLOWERS, Task
from tepalkit.models import FOREST
from tepalkit.operators import joins
from tepalkit.operators.examples import Examples
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.ordering import add_row_index, running_counts
from tepalkit.plans.ingest import load_job, parse_uploads
from tepalkit.queries import features, results
from tepalkit.queries.inputs import flower_examples
from tepalkit.sources.uploads import scan_text
from tepalkit.streaming.deliveries import deduplicate_stream
from tests.awkward_tables import HEADER
from tests.support import assert_rows, get_executed_plan, session_settings, to_tuples

# Disable AQE and automatic broadcast joins so that planned shuffles are kept, as they would be on large data.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(
    spark, how, monkeypatch
):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 7 WHEN id < 4000 THEN id END AS key"
    )
    lookup_df = spark.range(3500).selectExpr("nullif(id, 0) AS key", "id * 10 AS found")
    expected = [
        (n, key, (key or 0) * 10 if (key or 0) < 3500 else None)
        for n, key in to_tuples(df)
    ]
    expected = [row for row in expected if how == "left" or row[2] is not None]
    with session_settings(spark, LARGE_SCALE_CONF):
        broadcast_df = lookup_join(df, lookup_df, ["key"], how)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
        salted_df = lookup_join(df, lookup_df, ["key"], how)
        assert "hashpartitioning" not in get_executed_plan(broadcast_df)
        assert "SortMergeJoin" in get_executed_plan(salted_df)
        assert get_max_partition_fraction(salted_df) < 0.25
        assert_rows(broadcast_df, expected)
        assert_rows(salted_df, expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_counts_are_exact_across_range_buckets(spark, descending):
    df = spark.range(6000).selectExpr(
        "if(id % 10 < 8, 0, id % 3) AS key", "pow(id % 1500 - 200, 3) AS value"
    )
    expected = []
    for key, group in df.toPandas().groupby("key"):
        counts = group["value"].value_counts().sort_index(ascending=not descending)
        count_rows = zip(
            counts.index, [*counts.index[1:], None], counts, accumulate(counts)
        )
        expected += [(key, *row, len(group)) for row in count_rows]
    with session_settings(spark, LARGE_SCALE_CONF):
        actual = running_counts(df, ["key"], "value", {"n": F.count("*")}, descending)
        assert_rows(actual, expected)
        assert get_max_partition_fraction(actual) < 0.4


def test_row_index_is_exact_across_partitions(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        actual = add_row_index(
            spark.range(5000).repartition(3), [F.desc("id")], "number"
        )
        assert_rows(actual, [(n, 4999 - n) for n in range(5000)])
        assert get_max_partition_fraction(actual) < 0.25


def test_skewed_upload_loads_in_parallel_without_shuffling_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_index, size in enumerate([4000, *[5] * 20]):
        (tmp_path / "in" / f"{file_index}.csv").write_text(
            "\n".join([HEADER, *["1,2,3,4,alba"] * size])
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        table = load_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    sizes = [
        size
        for _, size in to_tuples(
            table.select(F.input_file_name().alias("part")).groupBy("part").count()
        )
    ]
    assert sum(sizes) == 4100 and max(sizes) < 4100 / 4
    plan = get_executed_plan(
        parse_uploads(
            scan_text(spark.read, str(tmp_path / "in")), str(tmp_path / "in"), FLOWERS
        )
    )
    assert [
        "partial_count" in child_node
        for child_node in re.findall(r"- Exchange .*\n(.*)", plan)
    ] == [True]


@pytest.mark.parametrize("merge_copies", [False, True])
def test_large_table_is_cached_in_bounded_partitions_and_fitted_sequentially(
    spark, monkeypatch, merge_copies
):
    monkeypatch.setattr("tepalkit.operators.examples.MAX_ROWS_PER_PARTITION", 10)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100 * cores, numPartitions=cores).selectExpr(
        "id", "id / 7 AS x", "id % 3 AS y"
    )
    with Examples.of(df, Task(("x",), "y", "id")).cached(merge_copies) as cached:
        assert (
            cached.rows.count(),
            cached.rows.rdd.getNumPartitions(),
            cached.fits_at_once,
        ) == (100 * cores, 10 * cores, 1)


@pytest.mark.parametrize("limit", ["ROWS_PER_PARTITION_STEP", "MAX_ROWS_PER_PARTITION"])
def test_seeded_forest_is_deterministic_after_cache_eviction_and_repartitioning(
    spark, awkward, monkeypatch, limit
):
    monkeypatch.setattr(f"tepalkit.operators.examples.{limit}", 25)
    examples = flower_examples(spark, awkward)
    with FOREST.prepared(examples) as cached:
        expected = FOREST.fit(cached, num_trees=3).model.importances
        spark.catalog.clearCache()
        assert FOREST.fit(cached, num_trees=3).model.importances == expected
    assert (
        FOREST.train(
            replace(examples, rows=examples.rows.repartition(11)), num_trees=3
        ).model.importances
        == expected
    )


def test_duplicate_deliveries_are_merged_before_shuffle(spark):
    duplicates = spark.range(3000, numPartitions=3).selectExpr("id % 2 AS reading_id")
    assert_rows(deduplicate_stream(duplicates), [(0,), (1,)])
    assert (
        "partial_min"
        in get_executed_plan(deduplicate_stream(duplicates)).partition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "query", [results.results_preview, results.most_confident_errors]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward, query):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", get_executed_plan(query(spark, awkward))
    )


def test_metrics_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(results.per_class_metrics(spark, small))
    assert "EqualTo(dataset_type,TEST)" in plan
    assert (
        "ReadSchema: struct<run_id:bigint,label:double,prediction:double,dataset_type:string>"
        in plan
    )


def test_small_table_with_many_partitions_allows_concurrent_fits(spark):
    examples = Examples.of(
        spark.range(100).selectExpr("id", "id / 7 AS x", "id % 3 AS y"),
        Task(("x",), "y", "id"),
    )
    assert (
        replace(
            examples, partitions=4 * spark.sparkContext.defaultParallelism
        ).fits_at_once
        == 3
    )
