"""Tests that compare reports on a small set of saved results with hand-calculated values."""

from __future__ import annotations

from math import log

import pytest

from tepalkit.queries import results, studies
from tests.support import (
    add_file,
    assert_rows,
    get_ids_in_fold,
    run_queries_concurrently,
)

# Run 2 uses the reverse label encoding.
RUNS = [
    (1, 1, "logreg", None, ["a", "b"], None),
    (2, 1, "tree", None, ["b", "a"], None),
    (3, 1, "bayes", None, ["a", "b"], None),
]

# Columns: run, sample, label, prediction, probability, split. Samples 10 and 11 are species a; sample 12 is species b.
SCORED_ROWS = [
    (1, 10, 0.0, 1.0, [0.25, 0.75], "TEST"),
    (1, 11, 0.0, 1.0, [0.05, 0.95], "TEST"),
    (1, 12, 1.0, 1.0, [0.25, 0.75], "TEST"),
    (1, 13, 0.0, 0.0, [1.0, 0.0], "TRAIN"),
    (1, 13, 0.0, 0.0, [1.0, 0.0], "TRAIN"),
    (2, 10, 1.0, 0.0, [0.55, 0.45], "TEST"),
    (2, 11, 1.0, 0.0, [0.85, 0.15], "TEST"),
    (2, 12, 0.0, 1.0, [0.75, 0.25], "TEST"),
    (3, 11, None, 0.0, [0.7, 0.7], "TEST"),
]

EXPECTED_ROWS = {
    # Runs 1 and 2 predict b for samples 10 and 11. Run 3 disagrees on 11, which excludes it despite the null label.
    results.suspected_mislabels: [(1, 10, "a", "b", 2, 0.65)],
    results.run_probability_scores: [
        (1, 3, -log(0.25 * 0.05 * 0.75) / 3, 2 * (0.75**2 + 0.95**2 + 0.25**2) / 3),
        (2, 3, -log(0.45 * 0.15 * 0.75) / 3, 2 * (0.55**2 + 0.85**2 + 0.25**2) / 3),
    ],
    results.confidence_calibration: [
        (1, 7, 2, 0.75, 0.5),
        (1, 9, 1, 0.95, 0.0),
        (2, 2, 1, 0.25, 0.0),
        (2, 5, 1, 0.55, 0.0),
        (2, 8, 1, 0.85, 0.0),
    ],
    results.confusion_matrix: [
        (1, 0.0, 0.0, "a", "a", 0, 0.0),
        (1, 0.0, 1.0, "a", "b", 2, 1.0),
        (1, 1.0, 0.0, "b", "a", 0, 0.0),
        (1, 1.0, 1.0, "b", "b", 1, 1.0),
        (2, 0.0, 0.0, "b", "b", 0, 0.0),
        (2, 0.0, 1.0, "b", "a", 1, 1.0),
        (2, 1.0, 0.0, "a", "b", 2, 1.0),
        (2, 1.0, 1.0, "a", "a", 0, 0.0),
        (3, 0.0, 0.0, "a", "a", 0, None),
        (3, 0.0, 1.0, "a", "b", 0, None),
        (3, 1.0, 0.0, "b", "a", 0, None),
        (3, 1.0, 1.0, "b", "b", 0, None),
    ],
    results.results_integrity_check: [
        (1, 5, 1, 3, 0, 0, 0, 0),
        (2, 3, 0, 3, 0, 0, 0, 1),
        (3, 1, 0, 1, 1, 0, 1, 0),
    ],
    results.model_pair_disagreement: [(1, 1, 2, 0, 1, 0, 2)],
    results.most_confident_errors: [
        (1, 1, 11, 0.0, 1.0, 0.95),
        (1, 2, 10, 0.0, 1.0, 0.75),
        (2, 1, 11, 1.0, 0.0, 0.85),
        (2, 2, 10, 1.0, 0.0, 0.55),
        (2, 3, 12, 0.0, 1.0, 0.25),
    ],
    results.train_test_gap: [
        (1, 2, 3, 1.0, 1 / 3, 2 / 3),
        (2, 0, 3, None, 0.0, None),
        (3, 0, 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    add_file(tables_dir, "runs", RUNS)
    add_file(
        tables_dir,
        "run_results",
        [(*row[:2], *[None] * 4, *row[2:]) for row in SCORED_ROWS],
    )
    return run_queries_concurrently(spark, str(tables_dir), EXPECTED_ROWS)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_report_matches_hand_calculated_rows(found, query):
    assert_rows(found(query), EXPECTED_ROWS[query])


def test_bayes_variants_misclassify_only_sample_with_other_species_features(
    spark, tmp_path
):
    features = {"a": (9.0, 9.0, 1.0, 1.0), "b": (1.0, 1.0, 9.0, 9.0)}
    train = [
        (key, *features[label], label, 1)
        for fold in range(3)
        for key, label in zip(get_ids_in_fold(fold, 4), "aabb")
    ]
    test = [
        (key, *features[species], label, 1)
        for key, species, label in zip(get_ids_in_fold(None, 4), "aabb", "aaab")
    ]
    add_file(tmp_path, "flowers", train + test)
    cells = [
        ("a", "a", 2, 2 / 3),
        ("a", "b", 1, 1 / 3),
        ("b", "a", 0, 0.0),
        ("b", "b", 1, 1.0),
    ]
    expected = [
        (model, *cell) for model in ("bayes", "gaussian_bayes") for cell in cells
    ]
    assert_rows(studies.bayes_variants_confusion(spark, str(tmp_path)), expected)
