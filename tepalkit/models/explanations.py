"""Explain a linear model's predictions as per-feature contributions to the margin over the runner-up class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import constant_array, all_finite
from tepalkit.models.classifier import Classifier
from tepalkit.models.softmax import Network

EXPLANATION_SCHEMA = (
    "runner_up string, baseline double, contributions array<double>, log_odds double"
)


def explain(classifier: Classifier, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Decompose the ``log_odds`` of each row's top two classes into a ``baseline`` and per-feature ``contributions``.

    Ties are broken by class name. Rows with a non-finite feature are dropped. A single-class model returns no rows.
    """
    model = classifier.model
    if not isinstance(model, Network) or len(model.weights) > 1:
        raise InputError(
            f"only linear models can be explained, not {classifier.learner}"
        )
    class_names = constant_array(classifier.classes)
    weights = constant_array(model.weights[0], "array<double>")
    biases = constant_array(model.biases[0], "double")
    inputs = [F.expr(expr) for expr in classifier.input_expressions()]

    def build_sort_key(name: Column, label: Column) -> Column:
        logit = sum(
            (weights[label][index] * value for index, value in enumerate(inputs)),
            biases[label],
        )
        return F.struct(
            (-logit).alias("loss"), name.alias("name"), label.alias("label")
        )

    valid_df = df.filter(
        all_finite(*classifier.features) & F.lit(len(classifier.classes) > 1)
    )
    first = F.get("_ranking", 0)
    second = F.get("_ranking", 1)
    contributions = (
        (weights[first["label"]][index] - weights[second["label"]][index]) * value
        for index, value in enumerate(inputs)
    )
    return valid_df.withColumn(
        "_ranking", F.sort_array(F.transform(class_names, build_sort_key))
    ).select(
        *id_cols,
        first["name"].alias(classifier.predicted_column),
        second["name"].alias("runner_up"),
        (biases[first["label"]] - biases[second["label"]]).alias("baseline"),
        F.array(*contributions).alias("contributions"),
        (second["loss"] - first["loss"]).alias("log_odds"),
    )
