"""Evaluate any number of fitted candidates in a single pass over the held-out rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tepalkit.models.learner import Predictor
from tepalkit.operators.batch_sums import sum_over_batches
from tepalkit.operators.examples import Examples

# A candidate's metrics keyed by name, plus the ``row_count`` of the held-out rows.
Scores = dict[str, float]


def evaluate_candidates(held_out: Examples, predictor: Predictor) -> list[Scores]:
    """Return the scores of the predictor's candidates in order, or an empty list if there are no rows."""
    return judge_parts(held_out, F.lit(0), [predictor])[0] if held_out.count else []


def judge_parts(
    held_out: Examples, part: Column, predictors: Sequence[Predictor]
) -> list[list[Scores]]:
    """Return scores by subset and candidate. ``predictors[i]`` scores rows where ``part`` is i; no subset may be empty."""
    class_count = len(held_out.classes)

    def count_classes(
        subset_ids: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        *features: np.ndarray,
    ) -> np.ndarray:
        feature_matrix = np.column_stack(features)
        counts = []
        for subset_id, predictor in enumerate(predictors):
            mask = subset_ids == subset_id
            y_true = labels[mask]
            sample_weight = weights[mask]
            for y_pred in predictor(feature_matrix[mask]):
                counts.append(np.bincount(y_true, sample_weight, class_count))
                counts.append(np.bincount(y_pred, sample_weight, class_count))
                counts.append(
                    np.bincount(y_true, sample_weight * (y_pred == y_true), class_count)
                )
        return np.array(counts, dtype=float)

    eval_df = held_out.rows.select(
        part,
        F.col("label").cast("int"),
        held_out.copies.cast("double"),
        *(F.col(name).cast("double") for name in held_out.task.features),
    )
    totals = sum_over_batches(eval_df, count_classes, held_out.partitions).reshape(
        len(predictors), -1, 3, class_count
    )
    return [
        [_scores_from_counts(*counts) for counts in subset_counts]
        for subset_counts in totals
    ]


def _scores_from_counts(
    support: np.ndarray, predicted_counts: np.ndarray, true_positives: np.ndarray
) -> Scores:
    """Compute the same metrics as ``weighted_metrics`` from class counts already on the driver."""

    def compute_weighted_ratio(numerator: np.ndarray, denominator: np.ndarray) -> float:
        return float(
            np.average(numerator / np.maximum(denominator, 1), weights=support)
        )

    accuracy = float(true_positives.sum() / support.sum())
    return {
        "row_count": int(support.sum()),
        "accuracy": accuracy,
        "f1": compute_weighted_ratio(2 * true_positives, support + predicted_counts),
        "weighted_precision": compute_weighted_ratio(true_positives, predicted_counts),
        "weighted_recall": accuracy,
    }
