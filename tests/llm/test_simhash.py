"""Tests for SimHash fingerprints, similar pairs and near-duplicate groups against brute force."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
import xxhash

from tepalkit.llm import queries
from tepalkit.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_similar_fingerprints,
    near_duplicate_groups,
)
from tepalkit.runtime import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    connected_components,
)
from tests.support import assert_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint(" Two\tWörds ".encode())
        == spark.sql("SELECT xxhash64('two wörds')").first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(spark, max_distance):
    rng, unsigned = Random(max_distance), set()
    for center in (0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)):
        bits = [0, 1, 2, 3, 30, 31, 45, 62, 63]
        unsigned.update(
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            for _ in range(25)
        )
    signed = sorted(value - 2**64 * (value >> 63) for value in unsigned)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_rows(
        find_similar_fingerprints(
            local_frame(spark, zip(signed), "fingerprint bigint"), max_distance
        ),
        expected,
    )


def test_query_matches_brute_force_on_sample_edge_case_and_mutated_texts(
    spark, small, tmp_path
):
    rng = Random(1)
    words = generate_text(rng, 1500).split()
    mutated_texts = []
    for _ in range(120):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        mutated_texts.append(" ".join(words))
    texts = [
        *pd.read_parquet(f"{small}/documents.parquet").text,
        *EDGE_CASE_TEXTS,
        "a b c d",
        *mutated_texts,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    make_documents(spark, texts_by_id.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in texts_by_id.items()
    }
    roots = connected_components(
        list(texts_by_id),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in texts_by_id
    ]
    assert_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_keeps_one_row_per_group_with_duplicates_and_null_ids(spark):
    rows = [
        (5, "a b c", "y"),
        (5, "a b c", "x"),
        (5, "a b c", "x"),
        (7, "A  b c", "x"),
        (None, "a b c", "x"),
    ]
    rows += [
        (5, "other words", "x"),
        (None, "no id", "x"),
        (None, "no id", "x"),
        (9, None, "x"),
        (8, "", "x"),
    ]
    corpus_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [rows[1], rows[5], rows[6], rows[9]],
    )
    expected_component_ids = [5, 5, 5, 5, 5, 5, None, None, 8, 8]
    groups_df = near_duplicate_groups(corpus_df).select("doc_id", "component_id")
    assert_rows(groups_df, zip((row[0] for row in rows), expected_component_ids))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
