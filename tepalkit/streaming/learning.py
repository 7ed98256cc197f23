"""Incrementally update a naive Bayes model from a stream of labelled flowers, without rereading old rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import BAYES
from tepalkit.models.export import bayes_schema, bayes_table
from tepalkit.operators.examples import Examples, compute_class_moments
from tepalkit.operators.splitting import ALL_TRAIN
from tepalkit.operators.validation import filter_usable_rows
from tepalkit.sources.published import PublishedTable
from tepalkit.sources.tables import FLOWERS_SCHEMA
from tepalkit.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tepalkit.task import FLOWERS


def update_bayes(
    spark: SparkSession,
    flowers_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    smoothing: float = 1.0,
) -> DataFrame:
    """Save the classifier to ``model`` and publish the ``parameters`` table after each micro-batch.

    The streaming state holds unscaled moments per species. Labels and scaling are recomputed from
    them on each batch, so a wider feature range also applies to earlier rows.
    """
    parameters_table = PublishedTable(
        spark, f"{output_path}/parameters", bayes_schema(FLOWERS.target)
    )
    flowers = ALL_TRAIN.assign(
        filter_usable_rows(pace.parquet(spark, flowers_path, FLOWERS_SCHEMA), FLOWERS),
        FLOWERS,
    )

    def publish_model(summary_df: DataFrame, batch_id: int) -> None:
        examples = Examples.from_summary(flowers, summary_df, FLOWERS, ALL_TRAIN)
        if examples.count:
            BAYES.fit(examples, smoothing=smoothing).save(spark, f"{output_path}/model")
        parameters_table.publish(bayes_table(examples, smoothing), batch_id)

    pace.run(
        compute_class_moments(flowers, FLOWERS),
        output_path,
        publish_model,
        mode="complete",
    )
    return parameters_table.read()
