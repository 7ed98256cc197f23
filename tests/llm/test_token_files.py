"""Tests for token files: range coder round trips, word cache parity with the tokenizer, and end-to-end runs."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tepalkit import InputError
from tepalkit.llm import queries, tokenizing
from tepalkit.llm.range_coder import ID_LIMIT, decode_block, encode_block
from tepalkit.llm.token_files import read_token_files, write_token_files
from tepalkit.llm.tokenizing import TextEncoder, WordCachingEncoder
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import assert_rows, session_settings, to_tuples

RANDOM = np.random.default_rng(0)
SEQUENCES = {
    "one": np.array([0]),
    "constant": np.full(70_000, 7),
    "extremes": RANDOM.choice([0, ID_LIMIT - 1], 513),
    "uniform": RANDOM.integers(0, ID_LIMIT, 600_000),
    "skewed": RANDOM.zipf(1.3, 2_000_001) % 50_000,
    "surprises": np.where(
        RANDOM.random(500_000) < 0.001, RANDOM.integers(0, 9000, 500_000), 3
    ),
}
CHARACTERS = "aBJzΣé×日1'.,!$(-<|> \t\n\x0b\x1c\x85\u00a0\u0301\u030cİ\0"
TEXT_FRAGMENTS = [*CHARACTERS, "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "The"]


def tokenizer_file(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def caching():
    return WordCachingEncoder(tokenizer_file())


@pytest.mark.parametrize("name", SEQUENCES)
def test_blocks_round_trip(name):
    assert np.array_equal(decode_block(encode_block(SEQUENCES[name])), SEQUENCES[name])


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.integers(0, 5) | st.integers(0, 60_000), min_size=1, max_size=1200))
def test_arbitrary_short_blocks_round_trip(token_ids):
    assert decode_block(encode_block(np.array(token_ids))).tolist() == token_ids


def test_each_context_order_improves_compression():
    def bits_per_token(token_ids):
        return 8 * len(encode_block(np.array(token_ids))) / len(token_ids)

    rng = np.random.default_rng(1)
    # Each token has 30 possible successors, but each pair of tokens has only one.
    second_order_ids = [
        i * stride % 61 for stride in range(1, 31) for i in range(61)
    ] * 110
    assert bits_per_token(rng.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125])) < 2.0
    assert bits_per_token(np.tile(rng.permutation(1000), 200)) < 1.0
    assert bits_per_token(second_order_ids) < 1.0


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(40) % 7)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(InputError, match="damaged"):
                decode_block(corrupted)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_cache_matches_tokenizer_ids(caching, texts):
    expected = [
        encoding.ids
        for encoding in caching.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert caching.encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_matches_uncached_encoder_for_letters_at_word_boundaries(caching):
    texts = pa.array(f"{letter}a{letter}" for letter in sorted(caching.letters))
    assert len(texts) > 900 and caching.encode(texts) == TextEncoder(
        tokenizer_file()
    ).encode(texts)


def test_full_cache_preserves_output_and_incompatible_tokenizer_is_rejected(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 3)
    encoder = WordCachingEncoder(tokenizer_file())
    texts = pa.array(["the quick brown fox", "a quick word"])
    assert (
        encoder.encode(texts)
        == encoder.encode(texts)
        == TextEncoder(tokenizer_file()).encode(texts)
    )
    with pytest.raises(InputError, match="one by one"):
        WordCachingEncoder(tokenizer_file("byte_bpe_50k.json"))


def test_query_matches_sequential_tokenization(spark, small, tmp_path):
    sample_pdf = pd.read_parquet(f"{small}/documents.parquet")
    corpus_df = make_documents(
        spark, [*zip(sample_pdf.doc_id - 50, sample_pdf.text), *make_edge_case_rows()]
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    doc_ids, texts = zip(
        *to_tuples(
            corpus_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).select(
                "doc_id", "text"
            )
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(queries.token_stream(spark, str(tmp_path)), expected)


def test_multi_block_round_trip_preserves_input_order_with_byte_bpe_tokenizer(
    spark, tmp_path
):
    texts = [f"Text  number {n}:\n é" for n in range(60)]
    path = str(tmp_path / "tokens")
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    corpus_pdf = pd.DataFrame({"doc_id": range(60), "text": texts})[::-1]
    (tmp_path / "in").mkdir()
    for filename, part_pdf in {
        "part-9": corpus_pdf[:10],
        "part-10": corpus_pdf[10:50],
        "part-11": corpus_pdf[50:],
    }.items():
        part_pdf.to_parquet(tmp_path / "in" / filename, row_group_size=7)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        write_token_files(
            spark.read.parquet(f"{tmp_path}/in"),
            path,
            encoder,
            50256,
            keep_order=True,
            block_ids=30,
        )
    assert spark.read.parquet(path).count() > 10
    result_rows = read_token_files(spark, path).orderBy("start").collect()
    token_sequences = [np.frombuffer(row.ids, "<u4").tolist() for row in result_rows]
    assert [
        encoder.tokenizer.decode(token_ids[:-1]) for token_ids in token_sequences
    ] == texts[::-1]
    assert {token_ids[-1] for token_ids in token_sequences} == {50256}


def test_empty_input_returns_no_rows(spark):
    assert queries.token_file_digest(make_documents(spark, [])).isEmpty()
