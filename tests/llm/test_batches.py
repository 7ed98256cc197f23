"""Tests for vectorized word splitting and size-bounded batch slicing."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tepalkit.llm.batches import Words, slice_text_batches

WORD_PATTERN = "[^\x00-\x2f\x3a-\x60\x7b-\xbf\u2000-\u203f\u3000-\u303f]+"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaaaaB1é日 .\n\0\u00a0“。\U0001f33c", max_size=60), min_size=1)
)
def test_words_match_regex_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    strings = words.strings().to_pylist()
    words_per_text = [
        strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


def test_slices_preserve_rows_and_exceed_size_limit_only_by_last_row():
    texts = ["abc", "", "a" * 50, "abcd", "abcd", "abcd", ""]
    batches = [
        pa.record_batch({"text": texts}),
        pa.record_batch({"text": pa.array([], pa.string())}),
    ]
    slices = [batch["text"].to_pylist() for batch in slice_text_batches(batches, 8)]
    assert sum(slices, []) == texts and all(
        len("".join(rows[:-1])) <= 8 for rows in slices
    )
