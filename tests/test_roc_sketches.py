"""Test that approximate ROC results are within 0.005 of the exact values, even for tightly clustered scores."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tepalkit.queries import results
from tests import brute_force
from tests.support import add_file, run_sql, to_tuples

CLASS_SCORES_SQL = """
SELECT run_id, class_index, label = class_index, list(score)
FROM (SELECT *, generate_subscripts(probability, 1) - 1 AS class_index, unnest(probability) AS score FROM run_results)
WHERE dataset_type = 'TEST' AND isfinite(label) AND isfinite(score) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write runs large enough to trigger sketch compression, with scores near 0 and 1, near 0.5, or tied."""
    tables_dir = tmp_path_factory.mktemp("crowded")
    rng = np.random.default_rng(3)
    for file_index in range(4):
        labels = rng.integers(2, size=15_000)
        signal = rng.normal(labels, 1.0)
        scores = {
            1: 1 / (1 + np.exp(-12 * signal)),
            2: 0.5 + 1e-9 * signal,
            3: np.clip(signal.round() / 4, 0, 1),
        }
        rows = [
            (
                run_id,
                4 * sample_index + file_index,
                *[None] * 4,
                float(label),
                0.0,
                [1 - score, score],
                "TEST",
            )
            for run_id, run_scores in scores.items()
            for sample_index, (label, score) in enumerate(zip(labels, run_scores))
        ]
        add_file(tables_dir, "run_results", rows)
    return str(tables_dir)


@pytest.fixture(params=["small", "awkward", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_scores_by_class(tables_dir):
    """Return the scores of the positive and negative examples for each run and class."""
    scores_by_class = defaultdict(lambda: [[], []])
    for run_id, class_index, is_positive, scores in to_tuples(
        run_sql(tables_dir, CLASS_SCORES_SQL)
    ):
        scores_by_class[run_id, class_index][not is_positive] = scores
    return scores_by_class


def test_downsampled_roc_curves_are_within_tolerance(spark, tables):
    expected = {
        key: scores
        for key, scores in get_scores_by_class(tables).items()
        if all(scores)
    }
    curves = results.roc_curve_thinned(spark, tables).toPandas().sort_values("point_no")
    curves = dict(list(curves.groupby(["run_id", "class_index"])))
    assert set(curves) == set(expected)
    for key, curve in curves.items():
        fpr = curve["fpr"].to_numpy()
        tpr = curve["tpr"].to_numpy()
        assert fpr.tolist() == [point / 100 for point in range(101)]
        assert (np.diff([0, *tpr, 1]) >= 0).all()
        assert (brute_force.best_tpr(*expected[key], fpr - 0.005) - 0.005 <= tpr).all()
        assert (tpr <= brute_force.best_tpr(*expected[key], fpr + 0.005) + 0.005).all()


def test_approximate_auc_is_within_tolerance(spark, tables):
    scores_by_run = defaultdict(list)
    for (run_id, _), scores in get_scores_by_class(tables).items():
        scores_by_run[run_id].append(scores)
    actual = {
        row[0]: row[1:]
        for row in results.auc_run_summary_approx(spark, tables).collect()
    }
    assert set(actual) == set(scores_by_run)
    for run_id, class_scores in scores_by_run.items():
        aucs = [brute_force.roc_area(*scores) for scores in class_scores if all(scores)]
        positives, negatives = (
            np.concatenate(score_lists) for score_lists in zip(*class_scores)
        )
        micro_auc = (
            brute_force.roc_area(positives, negatives)
            if len(positives) and len(negatives)
            else None
        )
        expected = (
            len(positives) + len(negatives),
            len(aucs),
            np.mean(aucs) if aucs else None,
            micro_auc,
        )
        assert actual[run_id] == pytest.approx(expected, abs=0.003)
