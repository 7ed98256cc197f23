"""Tests for toxicity scoring and its nearest-neighbour index. The insults are nonsense words made up for the tests."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from tepalkit.llm import queries
from tepalkit.llm.block_max import BlockMaxIndex
from tepalkit.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grxl", "blyq", "snjx", "qwrt"]


@pytest.mark.parametrize("block_vectors", [1, 16, 1000])
def test_index_returns_exact_nearest_neighbours_with_ties_broken_by_id(block_vectors):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_vectors)
    for query in matrix[:80]:
        dot_products = matrix @ query
        expected_ids = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[n] > 0
        ]
        actual_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert actual_ids.tolist() == expected_ids and scores == pytest.approx(
            dot_products[expected_ids]
        )


def test_scores_and_evidence_for_injected_insults_and_edge_cases(spark):
    rng = Random(2)
    insults = {
        n: rng.choices(INSULTS, k=rng.randint(1, 4)) if n % 5 == 0 else []
        for n in range(400)
    }
    insults |= {1000: ["grxl"], 1001: ["blyq"]}
    inflected = {
        n: [word + rng.choice("aeiou") for word in insults[n]] for n in range(400)
    }
    rows = [
        (n, " ".join([generate_text(rng, 80), *words]))
        for n, words in inflected.items()
    ]
    rows += [
        (1000, VERY_LONG_TEXT + " GRXL!"),
        (1001, "such blyqishness"),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (301, None),
        (10_000, 0),
    ]
    scored = score_toxicity(
        make_documents(spark, rows), table(spark, labels, LABELS_SCHEMA), neighbours=3
    ).collect()
    assert len(scored) == len(rows)
    assert {row.doc_id for row in scored if row.score >= 0.7} == {
        doc_id for doc_id, words in insults.items() if words
    }
    assert all(
        row.score < 0.05 and row.evidence == []
        for row in scored
        if not insults.get(row.doc_id)
    )

    counts = pd.DataFrame(
        {
            doc_id: [words.count(word) for word in INSULTS]
            for doc_id, words in insults.items()
            if words
        }
    ).T
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum()))
    vectors = (1 + np.log(counts.where(counts > 0))).fillna(0) * idf
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    labelled_vectors = vectors.loc[counts[counts.index < 300].drop_duplicates().index]
    for row in (row for row in scored if row.evidence):
        cosines = labelled_vectors @ vectors.loc[row.doc_id]
        assert [hit.cosine for hit in row.evidence] == pytest.approx(
            cosines.nlargest(3).tolist()
        )
        assert [hit.cosine for hit in row.evidence] == pytest.approx(
            [cosines[hit.doc_id] for hit in row.evidence]
        )
        assert {term.rstrip("*") for term in row.terms} == set(insults[row.doc_id])


def test_mild_terms_flag_a_document_only_when_several_co_occur(spark):
    rng = Random(3)
    mild_terms = [f"{letter}xqz" for letter in "abcdefghijkl"]
    toxic = [
        " ".join([generate_text(rng, 60), *rng.sample(mild_terms, 4)])
        for _ in range(120)
    ]
    clean = [
        " ".join([generate_text(rng, 200), *rng.sample(mild_terms, n % 12 == 0)])
        for n in range(480)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    single_term = [
        (1000 + n, f"{generate_text(rng, 1500)} {word}")
        for n, word in enumerate(mild_terms)
    ]
    multi_term = [
        (2000 + n, " ".join([generate_text(rng, 60), *rng.sample(mild_terms, 5)]))
        for n in range(12)
    ]
    scored = score_toxicity(
        make_documents(spark, [*enumerate(toxic + clean), *single_term, *multi_term]),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert {
        row.doc_id for row in scored.where("doc_id >= 1000 AND score >= 0.7").collect()
    } == set(dict(multi_term))


def test_no_labels_give_neutral_scores_and_empty_input_gives_no_rows(spark):
    empty_labels = table(spark, [], LABELS_SCHEMA)
    scored = score_toxicity(make_documents(spark, [(1, "a"), (2, None)]), empty_labels)
    assert [row.score for row in scored.collect()] == [0.5, 0.5]
    assert score_toxicity(make_documents(spark, []), empty_labels).isEmpty()


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium, tmp_path
):
    labels = pd.read_parquet(f"{medium}/labels.parquet")
    held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(toxic=labels["toxic"].mask(held_out, 1 - labels["toxic"])).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{medium}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    scored = labels.merge(
        queries.toxicity_scores(spark, str(tmp_path)).toPandas(), on="doc_id"
    )
    assert (
        scored["held_out"].equals(held_out)
        and (scored["predicted"] == (scored["score"] >= 0.7)).all()
    )
    positive_rate = scored[held_out].groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.7 and positive_rate[0] < 0.03
