"""Tests for the license scan against a plain regex reference. All license notices are synthetic."""

from __future__ import annotations

import re
from random import Random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tepalkit.llm import queries
from tepalkit.llm.license_rules import MAX_RULE_WORDS, RULES, LicenseRule
from tepalkit.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import assert_rows, get_executed_plan, to_tuples

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "Permit license holders to submit licenses; mit freundlichen Grüßen": [],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "CC BY-NC-SA 4.0, otherwise all rights reserved": [
        "all-rights-reserved",
        "cc-by-nc-sa-4.0",
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "licensed under the MIT License": ["mit"],
    "Apache License Version 2.0 or BSD 3-Clause": ["apache-2.0", "bsd-3-clause"],
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def detect_without_prefilter(text):
    normalized = " ".join(split_words(text))
    detections = []
    for priority, rule in enumerate(RULES):
        for match in re.finditer(f"(?<![^ ]){rule.pattern}(?![^ ])", normalized):
            detections.append(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()),
                    priority,
                )
            )
    outermost = [
        a
        for a in detections
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in detections)
    ]
    return sorted(
        a
        for a in outermost
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in outermost)
    )


def base_digest(doc_id, text):
    words = split_words(text)
    ngrams = (
        (start, words[start : start + size])
        for size in (2, 3)
        for start in range(len(words) - size + 1)
    )
    matches = [
        (start, BASE_LICENSE_PHRASES[" ".join(ngram)])
        for start, ngram in ngrams
        if " ".join(ngram) in BASE_LICENSE_PHRASES
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matching_phrases(rule):
    examples = set()

    @settings(
        max_examples=4,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern, fullmatch=True))
    def collect(phrase):
        examples.add(phrase)

    collect()
    return sorted(examples)


@pytest.fixture(scope="module")
def phrases():
    """Return (rule, phrase) pairs with a few matching phrases for each rule."""
    return [(rule, phrase) for rule in RULES for phrase in matching_phrases(rule)]


def test_rules_are_unique_and_matches_contain_their_keywords(phrases):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 300
    for rule, phrase in phrases:
        assert (
            phrase.split(" ") == split_words(phrase)
            and len(phrase.split()) <= MAX_RULE_WORDS
        )
        assert rule.keywords and set(rule.keywords) <= set(phrase.split()), rule


def test_prefilter_and_overlap_suppression_match_brute_force(spark, phrases):
    shuffled = Random(3).sample([phrase for _, phrase in phrases], len(phrases))
    texts = [
        ", ".join(shuffled[start : start + 6]) for start in range(0, len(shuffled), 4)
    ]
    for row in scan_licenses(make_documents(spark, enumerate(texts))).collect():
        assert [
            tuple(detection[:3]) for detection in row.detections
        ] == detect_without_prefilter(texts[row.doc_id])


def test_assigns_most_specific_labels_to_notices(spark):
    result_df = scan_licenses(make_documents(spark, enumerate(NOTICES)))
    expected = [
        (doc_id, labels, bool(labels)) for doc_id, labels in enumerate(NOTICES.values())
    ]
    assert_rows(result_df.selectExpr("doc_id", "labels", "score > 0"), expected)


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        LicenseRule("inner", "b", 1.0),
        LicenseRule("left", "a b", 0.9),
        LicenseRule("twin", "a b", 0.8),
        LicenseRule("right", "b c", 0.7),
    ]
    result_df = scan_licenses(
        make_documents(spark, enumerate(["b", "a b", "a b c", "b c", "a b x b c"])),
        rules,
    )
    expected = [
        (["inner"], 1.0),
        (["left"], 0.9),
        (["left"], 0.9),
        (["right"], 0.7),
        (["left", "right"], 0.9),
    ]
    assert to_tuples(result_df.orderBy("doc_id").select("labels", "score")) == expected


def test_query_counts_base_phrase_matches_in_sample_and_edge_case_texts(
    spark, small, tmp_path
):
    sample_pdf = pd.read_parquet(f"{small}/documents.parquet")
    rows = [
        *zip(sample_pdf.doc_id, sample_pdf.text),
        *make_edge_case_rows(),
        *enumerate([*NOTICES, "MIT license " * 5000], 20_000),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    assert_rows(result_df.drop("labels", "score"), [base_digest(*row) for row in rows])
    for row in result_df.where("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
    plan = get_executed_plan(result_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("array_intersect") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
