"""Feature preparation for ``flowers``: validation, label indexing, vector assembly, scaling and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.operators.field_data import deduplicate_readings
from tepalkit.operators.labels import apply_labels, index_labels
from tepalkit.operators.moments import Moments
from tepalkit.operators.profiling import class_profile, correlations, separability
from tepalkit.operators.scaling import MINMAX, STANDARD, assemble, rescale, scale_unseen
from tepalkit.plans.preparation import FROM_PARQUET, preparation_job, validation_job
from tepalkit.queries.inputs import train_flowers, usable_flowers
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import read_table, table_path
from tepalkit.task import FLOWERS, MEASUREMENTS


def validate_flowers(spark: SparkSession, tables: str) -> DataFrame:
    """Split flowers into usable and quarantined rows, and list every value that is invalid for training."""
    return validation_job(
        spark,
        table_path(tables, "flowers"),
        new_work_dir(spark, "validation"),
        FROM_PARQUET,
    )


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a label index to each species in descending order of frequency."""
    return index_labels(usable_flowers(spark, tables), "species").withColumnRenamed(
        "row_count", "flower_count"
    )


def label_index_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the training label index to expert determinations; unseen species share one extra label."""
    determinations = (
        read_table(spark, tables, "determinations")
        .select("determination_id", "species")
        .distinct()
    )
    return apply_labels(
        determinations,
        index_labels(usable_flowers(spark, tables), "species"),
        "species",
    )


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble a feature vector for each flower with complete measurements."""
    return assemble(read_table(spark, tables, "flowers"), MEASUREMENTS).select(
        "flower_id", "features"
    )


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise the usable flowers' measurements to zero mean and unit standard deviation."""
    return rescale(usable_flowers(spark, tables), MEASUREMENTS, STANDARD).drop(
        "species"
    )


def minmax_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Min-max scale the usable flowers' measurements to [0, 1]."""
    return rescale(usable_flowers(spark, tables), MEASUREMENTS, MINMAX).drop("species")


def scale_new_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Scale readings with both scalers fitted on TRAIN only, flagging values outside the training range."""
    readings = deduplicate_readings(
        read_table(spark, tables, "readings"), MEASUREMENTS, ["reading_id"]
    )
    return scale_unseen(
        readings,
        "reading_id",
        MEASUREMENTS,
        Moments.of(train_flowers(spark, tables), MEASUREMENTS),
    )


def prepare_model_input(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the input shared by all classifiers: label, split, fold and three feature vectors."""
    return preparation_job(
        spark,
        table_path(tables, "flowers"),
        new_work_dir(spark, "prepared"),
        FROM_PARQUET,
    )


def species_measurement_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each measurement per species: row count, finite count, mean, standard deviation and range."""
    return class_profile(
        read_table(spark, tables, "flowers"), FLOWERS
    ).withColumnRenamed("row_count", "flower_count")


def feature_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise feature correlations to check the naive Bayes independence assumption."""
    return correlations(
        read_table(spark, tables, "flowers"), FLOWERS
    ).withColumnRenamed("row_count", "flower_count")


def class_separability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well each feature separates each pair of species."""
    return separability(read_table(spark, tables, "flowers"), FLOWERS)
