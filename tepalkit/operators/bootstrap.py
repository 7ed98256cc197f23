"""Bootstrap confidence intervals for accuracy and weighted F1.

Both metrics depend only on the confusion matrix, and resampling rows with replacement is equivalent to a multinomial
draw over its cells. The input is therefore scanned once, regardless of the number of resamples.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tepalkit.operators.metrics import confusion_counts

RESAMPLES = 4000

_CELLS_PER_DRAW = 1 << 20


def score_intervals(
    scored_df: DataFrame,
    keys: Sequence[str],
    level: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return ``row_count``, the observed ``score`` and a reproducible percentile interval per group and ``metric``."""

    def compute_intervals(confusion: pa.Table) -> pa.Table:
        confusion = confusion.sort_by(
            [("label", "ascending"), ("prediction", "ascending")]
        )
        labels, predictions, counts = (
            confusion[name].to_numpy() for name in ("label", "prediction", "row_count")
        )
        class_ids = np.unique([labels, predictions], return_inverse=True)[1].reshape(
            2, -1
        )
        rng = np.random.default_rng(seed)
        total = counts.sum()
        batch_size = max(1, _CELLS_PER_DRAW // len(counts))
        bootstrap_scores = [
            _compute_metrics(
                rng.multinomial(
                    total, counts / total, min(batch_size, resamples - offset)
                ).T,
                *class_ids,
            )
            for offset in range(0, resamples, batch_size)
        ]
        lower, upper = np.quantile(
            np.hstack(bootstrap_scores), [(1 - level) / 2, (1 + level) / 2], axis=1
        )
        result = {"metric": ["accuracy", "f1"], "row_count": [total] * 2}
        result |= {
            "score": _compute_metrics(counts[:, None], *class_ids)[:, 0],
            "lower_bound": lower,
            "upper_bound": upper,
        }
        return pa.table({key: confusion[key].take([0, 0]) for key in keys} | result)

    metrics_ddl = "metric string, row_count bigint, score double, lower_bound double, upper_bound double"
    schema = f"{scored_df.select(*keys).schema.toDDL()}, {metrics_ddl}"
    return (
        confusion_counts(scored_df, keys)
        .groupBy(*keys)
        .applyInArrow(compute_intervals, schema)
    )


def _compute_metrics(
    counts: np.ndarray, labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Compute accuracy and weighted F1 for each column of ``counts``.

    Each row is a confusion matrix cell, identified by the class indices in ``labels`` and ``predictions``.
    """
    support, predicted, true_positives = np.zeros(
        (3, max(labels.max(), predictions.max()) + 1, counts.shape[1])
    )
    np.add.at(support, labels, counts)
    np.add.at(predicted, predictions, counts)
    true_positives[labels[labels == predictions]] = counts[labels == predictions]
    f1 = 2 * true_positives / np.maximum(support + predicted, 1)
    return np.stack(
        [true_positives.sum(axis=0), (support * f1).sum(axis=0)]
    ) / counts.sum(axis=0)
