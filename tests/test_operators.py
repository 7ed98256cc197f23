"""Test core operators on small tables and against MLlib's transformers and evaluators."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import (
    MinMaxScaler,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tepalkit import MEASUREMENTS, Task
from tepalkit.operators.labels import index_labels
from tepalkit.operators.metrics import evaluate
from tepalkit.operators.roc import roc_areas
from tepalkit.operators.scaling import MINMAX, STANDARD, rescale
from tepalkit.operators.validation import fingerprint
from tepalkit.queries.inputs import flower_examples, usable_flowers
from tepalkit.runtime import (
    collect_at_most,
    map_concurrently,
    get_shared_dir,
    new_work_dir,
)
from tests.support import assert_rows, to_tuples


def test_label_indexing_matches_mllib(spark, small):
    flowers = usable_flowers(spark, small)
    expected = StringIndexer(inputCol="species", outputCol="label").fit(flowers).labels
    assert [
        row["species"]
        for row in index_labels(flowers, "species").orderBy("label").collect()
    ] == expected
    assert list(flower_examples(spark, small).classes) == expected


@pytest.mark.parametrize("method", [STANDARD, MINMAX])
def test_scaling_matches_mllib_including_constant_column(spark, awkward, method):
    flowers = usable_flowers(spark, awkward).withColumn("sepal_width", F.lit(0.1))
    vectors = VectorAssembler(inputCols=list(MEASUREMENTS), outputCol="raw").transform(
        flowers
    )
    scaler = StandardScaler(withMean=True) if method == STANDARD else MinMaxScaler()
    expected = (
        scaler.setParams(inputCol="raw", outputCol="scaled")
        .fit(vectors)
        .transform(vectors)
    )
    actual = rescale(flowers, MEASUREMENTS, method).select(
        "flower_id", F.array(*MEASUREMENTS)
    )
    assert_rows(
        actual, to_tuples(expected.select("flower_id", vector_to_array("scaled")))
    )


@pytest.mark.parametrize("method", [STANDARD, MINMAX])
def test_scaling_is_shift_and_scale_invariant(spark, method):
    df = spark.range(0, 1000, numPartitions=3).selectExpr(
        "id % 17 AS plain", "id % 17 * 0.25 + 1e9 AS moved"
    )
    scaled = rescale(df, ["plain", "moved"], method).toPandas()
    assert scaled["moved"].tolist() == pytest.approx(scaled["plain"].tolist(), abs=1e-6)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 0), (0, 0), (1, 0), (2, 2)], (4, 0.75, 0.65, 7 / 12, 0.75)),
        ([(0, 0), (0, 3), (1, 1)], (3, 2 / 3, 7 / 9, 1.0, 2 / 3)),
    ],
    ids=["class never predicted", "class only predicted"],
)
def test_weighted_metrics_match_mllib(spark, pairs, expected):
    scored = spark.createDataFrame(
        [tuple(map(float, pair)) for pair in pairs], "label double, prediction double"
    )
    assert_rows(evaluate(scored), [expected])
    metric_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    mllib_metrics = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        for name in metric_names
    ]
    assert mllib_metrics == pytest.approx(expected[1:])


def test_roc_auc_matches_mllib(spark):
    scored = spark.range(3000).selectExpr(
        "double(id % 2) AS label", "(hash(id) % 50 + 50 + 20 * label) / 120 AS score"
    )
    auc_df = roc_areas(
        scored.selectExpr("label", "array(1 - score, score) AS probability"), []
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    assert [row["auc"] for row in auc_df.collect()] == pytest.approx([expected] * 2)


def test_fingerprint_depends_on_values_and_duplicates_but_not_partitioning(spark):
    df = spark.range(100)
    assert fingerprint(df) == fingerprint(df.repartition(7))
    variants = [df, df.selectExpr("id + 1"), df.union(df), df.limit(0)]
    assert len({fingerprint(variant) for variant in variants}) == len(variants)


@pytest.mark.parametrize(
    ("features", "target", "message"),
    [
        ((), "y", "at least one feature"),
        (("x", "x"), "y", "named twice"),
        (("sepal.length",), "y", "letters, digits"),
        (("label",), "y", "clashes"),
    ],
)
def test_invalid_task_raises_descriptive_error(features, target, message):
    with pytest.raises(ValueError, match=message):
        Task(features, target)


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first = new_work_dir(spark, "trial")
    second = new_work_dir(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")


def test_map_concurrently_runs_in_parallel_preserves_order_and_inherits_job_tags(spark):
    barrier = threading.Barrier(3, timeout=30)

    def worker(item):
        barrier.wait()
        return item, set(spark.sparkContext.getJobTags())

    spark.sparkContext.addJobTag("trial")
    try:
        assert map_concurrently(spark, worker, "abc") == [
            (item, {"trial"}) for item in "abc"
        ]
    finally:
        spark.sparkContext.removeJobTag("trial")
