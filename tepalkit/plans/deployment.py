"""Train on all labelled rows, save the model, and classify new readings with the saved model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tepalkit.functions.numeric import all_finite
from tepalkit.models import LEARNERS, Classifier, Learner
from tepalkit.models.learner import Settings
from tepalkit.operators.examples import Examples
from tepalkit.operators.field_data import READING_IDS, deduplicate_readings
from tepalkit.operators.run_reports import get_latest_finished_runs
from tepalkit.operators.splitting import ALL_TRAIN
from tepalkit.plans.preparation import FROM_PARQUET, SourceConfig
from tepalkit.plans.reports import write_report
from tepalkit.runtime import map_concurrently, run_concurrently
from tepalkit.sources.tables import replace_table
from tepalkit.task import FLOWERS

log = logging.getLogger(__name__)


def training_job(
    spark: SparkSession,
    learner: Learner,
    input_path: str,
    model_path: str,
    settings: Settings | None = None,
    source: SourceConfig = FROM_PARQUET,
) -> Classifier:
    """Fit on every usable row, and save the model with its scaler and class names."""
    examples = Examples.of(source.read(spark, input_path), source.task, ALL_TRAIN)
    classifier = learner.train(examples, **(settings or {}))
    classifier.save(spark, model_path)
    log.info(
        "saved %s of %d rows with %s to %s",
        learner.name,
        examples.count,
        classifier.settings,
        model_path,
    )
    return classifier


def scoring_job(
    spark: SparkSession,
    model_path: str,
    readings_path: str,
    output_path: str,
    keep_unscorable: bool = False,
    ids: Sequence[str] = READING_IDS,
) -> DataFrame:
    """Deduplicate readings, classify them with a saved model, and write ``<output_path>/predictions``.

    Readings with a non-finite feature are counted and quarantined in ``unscorable``. With
    ``keep_unscorable``, they stay in the output with null predictions instead.
    """
    classifier = Classifier.load(spark, model_path)
    readings = deduplicate_readings(
        spark.read.parquet(readings_path), classifier.features, ids
    )

    def classify(df: DataFrame) -> DataFrame:
        return classifier.classify(df).select(
            *ids, classifier.predicted_column, "confidence"
        )

    if keep_unscorable:
        return replace_table(classify(readings), f"{output_path}/predictions")
    return _classify_scorable(readings, classifier.features, classify, output_path)


def retraining_job(
    spark: SparkSession,
    runs_path: str,
    flowers_path: str,
    readings_path: str,
    output_path: str,
) -> DataFrame:
    """Refit each learner with the settings of its latest finished run, and classify readings with every model.

    Missing or invalid settings fall back to their defaults; learners without a finished run are
    skipped. Models are saved to ``models/<learner>``. The readings are read once for all models.
    """
    runs = spark.read.parquet(runs_path).filter(F.col("model").isin(*LEARNERS))
    # Safe to collect: at most one row per learner.
    latest_runs = get_latest_finished_runs(
        runs.select("model", "run_id", "finished_at", "params"), ["model"]
    ).collect()
    examples = Examples.of(spark.read.parquet(flowers_path), FLOWERS, ALL_TRAIN)

    def refit(run: Row) -> Classifier:
        learner = LEARNERS[run["model"]]
        classifier = learner.train(
            train, **learner.applicable(run["params"].asDict() if run["params"] else {})
        )
        classifier.save(spark, f"{output_path}/models/{learner.name}")
        return classifier

    with examples.cached() as train:
        classifiers = map_concurrently(spark, refit, latest_runs, train.fits_at_once)

    def predict_for_run(df: DataFrame, run: Row, classifier: Classifier) -> DataFrame:
        model = F.lit(run["model"]).alias("model")
        run_id = F.lit(run["run_id"]).cast("bigint").alias("run_id")
        return classifier.classify(df).select(
            model, *READING_IDS, run_id, "predicted_species", "confidence"
        )

    def classify(df: DataFrame) -> DataFrame:
        if not latest_runs:
            fields = "0L AS run_id", "'' AS predicted_species", "0D AS confidence"
            return df.limit(0).selectExpr("'' AS model", *READING_IDS, *fields)
        # Union one branch per model: chaining the models generates code that is too large for the JVM to compile.
        return reduce(
            DataFrame.union,
            (predict_for_run(df, *pair) for pair in zip(latest_runs, classifiers)),
        )

    readings = deduplicate_readings(spark.read.parquet(readings_path), FLOWERS.features)
    return _classify_scorable(readings, FLOWERS.features, classify, output_path)


def _classify_scorable(
    readings: DataFrame,
    features: Sequence[str],
    classify: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    is_scorable = all_finite(*features)
    spark = readings.sparkSession
    predictions, unscorable_count = run_concurrently(
        spark,
        lambda: replace_table(
            classify(readings.filter(is_scorable)), f"{output_path}/predictions"
        ),
        lambda: replace_table(
            readings.filter(~is_scorable), f"{output_path}/unscorable"
        ).count(),
    )
    write_report(spark, output_path, {"unscorable_readings": unscorable_count})
    return predictions
