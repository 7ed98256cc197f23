"""Per-group multinomial naive Bayes models, stored in a DataFrame to support high-cardinality group keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tepalkit.models import BAYES
from tepalkit.operators.examples import Examples
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.scaling import MINMAX


def fit_per_group(train: Examples, group: str, smoothing: float = 1.0) -> DataFrame:
    """Return ``train_rows``, ``log_prior`` and ``log_weights`` for each observed (group, class) pair.

    All models are fitted in one aggregation, so a large group costs no more than its share of the scan.
    Label encoding and scaling come from the full dataset. Null keys form their own group.
    """
    scaled_cols = train.scaler(MINMAX).columns(train.task.features).values()
    totals_df = train.rows.groupBy(group, "label", train.task.target).agg(
        F.count("*").alias("train_rows"),
        F.array(*(F.sum(column) + smoothing for column in scaled_cols)).alias("sums"),
    )
    smoothed_count = F.col("train_rows") + smoothing
    feature_total = F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x)
    return totals_df.select(
        group,
        "label",
        train.task.target,
        "train_rows",
        F.log(
            smoothed_count / F.sum(smoothed_count).over(Window.partitionBy(group))
        ).alias("log_prior"),
        F.transform("sums", lambda x: F.log(x / feature_total)).alias("log_weights"),
    )


def compare_with_global(
    models: DataFrame, examples: Examples, group: str, smoothing: float = 1.0
) -> DataFrame:
    """Return ``train_rows``, ``test_rows`` and the number of correct test predictions for each group.

    ``group_correct`` is for the group's own model, ``global_correct`` for a single model fitted on all
    TRAIN rows. A model with no training rows has zero correct predictions.
    """
    test = examples.test
    models_df = models.groupBy(group).agg(
        F.collect_list(F.struct("label", "log_prior", "log_weights")).alias("model")
    )
    score_sql = " + ".join(
        f"_scaled[{i}] * c.log_weights[{i}]" for i in range(len(test.task.features))
    )
    group_prediction = F.expr(
        f"array_min(transform(model, c -> struct(-({score_sql} + c.log_prior), c.label))).label"
    )
    test_df = test.rows.select(group, *test.task.keys, *test.task.features, "label")
    if examples.train.count:
        test_df = (
            BAYES.fit(examples.train, smoothing=smoothing)
            .score(test_df)
            .drop("probability")
        )
    else:
        test_df = test_df.withColumn("prediction", F.lit(None).cast("double"))
    test_df = test_df.withColumn(
        "_scaled", test.scaler(MINMAX).array(test.task.features)
    )
    evaluated_df = lookup_join(test_df, models_df, [group], "left").select(
        group,
        F.lit(1).alias("test_rows"),
        (group_prediction == F.col("label")).cast("int").alias("group_correct"),
        (F.col("prediction") == F.col("label")).cast("int").alias("global_correct"),
    )
    combined_df = models.select(group, "train_rows").unionByName(
        evaluated_df, allowMissingColumns=True
    )
    count_cols = combined_df.columns[1:]
    return (
        combined_df.groupBy(group)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0, count_cols)
    )
