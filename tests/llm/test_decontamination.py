"""Tests for benchmark decontamination: injected leaks, recall against brute force, and helpers. Items are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tepalkit.llm import decontamination, queries
from tepalkit.llm.decontamination import (
    SearchConfig,
    find_benchmark_matches,
    lcs_length,
    flag_contamination,
)
from tepalkit.llm.passages import Passages, fit_latent_axes, compute_idf
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"\w+", text.lower())


def perturb_text(rng, text, edit_rate):
    """Replace, delete or insert a word at each position with probability ``edit_rate``."""
    return " ".join(
        (
            rng.choice([generate_text(rng, 1), "", f"{word} {generate_text(rng, 1)}"])
            if rng.random() < edit_rate
            else word
        )
        for word in text.split()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        lengths[i + 1, j + 1] = max(
            lengths[i, j + 1],
            lengths[i + 1, j],
            lengths[i, j] + (first[i] == second[j]),
        )
    assert lcs_length(first, second) == lengths[-1, -1]


def test_idf_and_latent_axes_match_dense_reference(spark):
    rng = Random(1)
    topics = [generate_text(rng, 25).split() for _ in range(5)]
    texts = [" ".join(rng.choices(topics[n % 5], k=70)) for n in range(100)]
    terms = Passages.of(pa.array(texts)).terms
    vocabulary = np.union1d(0, terms)
    has_term = (terms[:, :, None] == vocabulary).any(axis=1)
    idf, num_passages = compute_idf(make_documents(spark, enumerate(texts)))
    assert num_passages == len(terms) == 400
    assert idf[vocabulary[1:]] == pytest.approx(
        1 + np.log(401 / (1 + has_term.sum(axis=0)[1:]))
    )

    matrix = (
        has_term
        * idf[vocabulary]
        / np.linalg.norm(has_term * idf[vocabulary], axis=1, keepdims=True)
    )
    passages_df = table(
        spark, [(row, 1.0) for row in terms.tolist()], "terms array<int>, weight double"
    )
    projection_norms = np.linalg.norm(
        matrix @ fit_latent_axes(passages_df, vocabulary, idf, rank=5), axis=0
    )
    assert projection_norms == pytest.approx(np.linalg.svd(matrix).S[:5], rel=1e-3)


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=150_000, fit_passages=500)]
)
def test_finds_perturbed_items_with_high_recall_and_no_false_positives(spark, search):
    rng = Random(2)
    items = [generate_text(rng, rng.randint(12, 32)) for _ in range(1500)]
    leaks = [
        perturb_text(rng, item, rng.choice([0, 0.15, 0.3, 0.45]))
        for item in items[:300]
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(99))} {leak} {generate_text(rng, 60)}"
        for leak in [*leaks, *[""] * 300]
    ]
    expected = {
        (n, n)
        for n, (item, leak) in enumerate(
            zip(map(words_of, items), map(words_of, leaks))
        )
        if lcs_length(item, leak)
        >= max(search.min_words, search.min_overlap * len(item))
    }
    matches_df = find_benchmark_matches(
        make_documents(spark, enumerate(texts)),
        table(spark, enumerate(items), ITEMS_SCHEMA),
        search,
    )
    actual = set(to_tuples(matches_df.select("doc_id", "item_id")))
    assert len(expected) > 250 and len(actual & expected) >= 0.97 * len(expected)
    assert all(doc_id == item_id < 300 for doc_id, item_id in actual)


def test_batches_shards_per_corpus_pass_and_searches_all_items(spark, monkeypatch):
    rng = Random(4)
    original_search_pass = decontamination._search_pass
    shard_counts = []

    def search_pass_spy(texts_df, indexes):
        shard_counts.append(len(indexes))
        return original_search_pass(texts_df, indexes)

    monkeypatch.setattr(decontamination, "_search_pass", search_pass_spy)
    items = [generate_text(rng, 30) for _ in range(60)]
    config = SearchConfig(shard_bytes=sum(map(len, items)) // 3 + 1, shards_per_pass=2)
    matches_df = find_benchmark_matches(
        make_documents(spark, enumerate(items)),
        table(spark, enumerate(items), ITEMS_SCHEMA),
        config,
    )
    assert shard_counts == [2, 1] and sorted(
        to_tuples(matches_df.select("doc_id", "item_id"))
    ) == [(n, n) for n in range(60)]


def test_flagging_handles_answers_word_order_and_edge_cases(spark):
    rng = Random(3)
    words = [f"term{n}" for n in range(20)]
    long_item = generate_text(rng, 500)
    partial_match = " ".join(word if n % 2 else "else" for n, word in enumerate(words))
    items = [
        (1, " ".join(words), "Forty-two moons"),
        *[(2, long_item, None)] * 2,
        (3, None, None),
        (4, "?", ""),
    ]
    cases = {
        f"{partial_match}. The answer: forty two MOONS": [1],
        f"{partial_match}. Nobody knows": [],
        " ".join(reversed(words)): [],
        "forty two moons": [],
        " ".join(
            [
                generate_text(rng, 40),
                *long_item.split()[100:113],
                generate_text(rng, 40),
            ]
        ): [2],
        " ".join(long_item.split()[100:112]): [],
        f"{VERY_LONG_TEXT} {', '.join(words).upper()}": [1],
        " ".join([*words, *long_item.split()[200:250]]): [1, 2],
    }
    rows = [
        *enumerate(cases),
        (0, "same id, but clean"),
        (None, " ".join(words)),
        *make_edge_case_rows(),
    ]
    result_rows = flag_contamination(
        make_documents(spark, rows),
        table(spark, items, f"{ITEMS_SCHEMA}, answer string"),
    ).collect()
    expected = [(n, ids) for n, ids in enumerate(cases.values()) if ids] + [(None, [1])]
    assert len(result_rows) == len(rows)
    flagged = [(row.doc_id, row.item_ids) for row in result_rows if row.contaminated]
    assert sorted(flagged, key=str) == sorted(expected, key=str)


def test_finds_exact_13_gram_matches_regardless_of_word_frequency(spark):
    rng = Random(5)
    common_words = [f"common{n}" for n in range(13)]
    ngram = " ".join(common_words)
    items = [
        f"{generate_text(rng, offset)} {ngram} {generate_text(rng, 40 - offset)}"
        for offset in (0, 15, 25, 40)
    ]
    contaminated_texts = [
        f"{generate_text(rng, offset)} {ngram} {generate_text(rng, 50 - offset)}"
        for offset in range(51)
    ]
    # If concatenated, these texts would contain the n-gram across document boundaries.
    clean_texts = [
        " ".join([*common_words[6:], *rng.sample(common_words, 13), *common_words[:6]])
        for _ in range(1000)
    ]
    clean_texts.append(
        " ".join(["other", *common_words[1:], *(f"other{n}" for n in range(30))])
    )
    matches_df = find_benchmark_matches(
        make_documents(spark, enumerate(contaminated_texts + clean_texts)),
        table(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert set(to_tuples(matches_df.select("doc_id", "item_id"))) == set(
        np.ndindex(len(contaminated_texts), len(items))
    )
    assert matches_df.where("overlap < 13 / 32").isEmpty()


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert flag_contamination(
        make_documents(spark, []), table(spark, [(1, "a b c")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        not flag_contamination(
            make_documents(spark, [(1, "a b c")]), table(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_flags_exactly_the_sample_documents_containing_an_item(spark, medium):
    items = [
        " ".join(words_of(text))
        for text in pd.read_parquet(f"{medium}/benchmark.parquet").text
    ]
    corpus_pdf = pd.read_parquet(f"{medium}/documents.parquet")
    normalized_texts = corpus_pdf.text.map(lambda text: " ".join(words_of(text)))
    expected = set(
        corpus_pdf.doc_id[
            normalized_texts.map(lambda text: any(item in text for item in items))
        ]
    )
    flagged = queries.benchmark_leaks(spark, medium).where("contaminated").collect()
    assert expected and {row.doc_id for row in flagged} == expected


def test_latent_space_fit_includes_every_document_in_large_corpus(spark, monkeypatch):
    original_search_pass = decontamination._search_pass
    indexes = []
    monkeypatch.setattr(
        decontamination,
        "_search_pass",
        lambda *args: indexes.extend(args[1]) or original_search_pass(*args),
    )
    items = ["alpha beta", "alpha beta alpha", *(f"rare{n}" for n in range(12))]
    # The first text has over 60,000 passages. Each other text is the only one linking its rare word to the leading axis.
    texts = [" ".join(f"filler{n % 50}" for n in range(1_000_000))]
    texts += [f"alpha beta rare{n} " * 3000 for n in range(12)]
    find_benchmark_matches(
        make_documents(spark, enumerate(texts)),
        table(spark, enumerate(items), ITEMS_SCHEMA),
        SearchConfig(rank=1),
    )
    (index,) = indexes
    loadings = abs(
        index.projection[
            index.places[Passages.of(pa.array(items[2:])).terms.max(axis=1)], 0
        ]
    )
    assert loadings.min() > 0.01 and loadings == pytest.approx(loadings[0], rel=1e-3)
