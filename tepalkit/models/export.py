"""Export fitted classifiers as tables for inspection or for inference in other systems."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import BAYES, Classifier
from tepalkit.models.softmax import MIN_LOGIT
from tepalkit.models.tree_model import LEAF
from tepalkit.operators.examples import Examples
from tepalkit.runtime import local_frame

BIAS_SOURCE = -1


def _linear_terms(classifier: Classifier) -> Iterator[tuple[int, float, list[float]]]:
    """Yield the label, bias and weights of each class that a linear model was trained on."""
    (biases,), (weights,) = classifier.model.biases, classifier.model.weights
    return (
        (label, bias, weights[label])
        for label, bias in enumerate(biases)
        if bias != MIN_LOGIT
    )


def coefficient_table(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return logistic regression coefficients per class: the ``intercept`` and one term per standardised feature."""
    rows = [
        (classifier.classes[label], term, coefficient)
        for label, bias, weights in _linear_terms(classifier)
        for term, coefficient in zip(
            ["intercept", *classifier.features], [bias, *weights]
        )
    ]
    return local_frame(
        spark, rows, f"{classifier.target} string, term string, coefficient double"
    )


def bayes_schema(target: str) -> str:
    return f"{target} string, feature string, label double, row_count bigint, log_prior double, log_weight double"


def bayes_table(examples: Examples, smoothing: float) -> DataFrame:
    """Fit multinomial naive Bayes and return the row count, log prior and log weight per class and feature."""
    class_moments = examples.by_label()
    terms = (
        _linear_terms(BAYES.fit(examples, smoothing=smoothing)) if class_moments else []
    )
    rows = [
        (
            examples.classes[label],
            feature,
            float(label),
            class_moments[label].count,
            log_prior,
            log_weight,
        )
        for label, log_prior, log_weights in terms
        for feature, log_weight in zip(examples.task.features, log_weights)
    ]
    return local_frame(examples.spark, rows, bayes_schema(examples.task.target))


def weight_table(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return network weights by layer (1-based), unit and source (both 0-based). Source -1 is the bias."""
    network = classifier.model
    rows = [
        (layer, unit, source, weight)
        for layer, (weights, biases) in enumerate(
            zip(network.weights, network.biases), start=1
        )
        for unit, bias in enumerate(biases)
        for source, weight in enumerate([bias, *weights[unit]], start=BIAS_SOURCE)
    ]
    return local_frame(spark, rows, "layer int, unit int, source int, weight double")


def rule_table(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per node of a tree or forest.

    Node i sends rows whose ``feature`` is at most ``threshold`` to node 2i, and the others to
    2i + 1. Both columns are null for leaves. ``train_rows`` and ``probability`` (class proportions
    in label order) describe the sampled rows that reached the node. A forest's probability for a
    row is the mean over the leaves that the row reaches.
    """
    nodes = classifier.model.nodes(spark)
    probabilities = nodes.shares
    rows = []
    for tree in range(len(nodes.roots)):
        for node_id, node in nodes.heap_numbers(tree).items():
            feature = nodes.feature[node]
            split = (
                (None, None)
                if feature == LEAF
                else (classifier.features[feature], nodes.threshold[node])
            )
            train_rows = int(nodes.class_counts[node].sum())
            gini = 1 - (probabilities[node] ** 2).sum()
            majority_class = classifier.classes[probabilities[node].argmax()]
            rows.append(
                (
                    tree,
                    node_id,
                    *split,
                    train_rows,
                    gini,
                    majority_class,
                    probabilities[node].tolist(),
                )
            )
    return local_frame(
        spark,
        rows,
        "tree int, node_id int, feature string, threshold double, train_rows bigint, gini double, "
        f"majority_{classifier.target} string, probability array<double>",
    )


def importance_table(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each feature's ``importance`` and rank (``place``) in a tree or forest, breaking ties by column order."""
    ranked = sorted(
        zip(classifier.features, classifier.model.importances),
        key=lambda pair: -pair[1],
    )
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return local_frame(spark, rows, "feature string, importance double, place int")
