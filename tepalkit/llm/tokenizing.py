"""Encode Arrow text arrays as token ids using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tepalkit.errors import InputError
from tepalkit.llm.batches import (
    Words,
    sizes_to_offsets,
    concat_text_bytes,
    translate_bytes,
)

CACHE_SLOTS = 600_000

# Maximum word length in bytes and maximum number of token ids per cache slot.
_SLOT_BYTES, _SLOT_IDS = 20, 10
_END_OF_CYRILLIC = 0x500
# Punctuation that always ends a run of letters and does not appear in special tokens.
_PUNCTUATION = '.,!?;:"()#$%&*-'
_SPACE, _CAPITAL, _SMALL_LETTER, _STOP, _OTHER = range(5)
_CHARACTER_CLASSES = (
    string.whitespace,
    string.ascii_uppercase,
    string.ascii_lowercase,
    _PUNCTUATION,
)
_BYTE_CLASSES = bytes(
    next(
        (kind for kind, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars),
        _OTHER,
    )
    for byte in range(256)
)
_PROBE_TEXT = "The word, the  Word.\nIt's\tÉté: 12.5 e.g., (New York)... unheardofword "


class TextEncoder:
    """Encodes whole texts without special tokens, padding or truncation."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text."""
        return _encode_to_id_lists(texts, self._encode_text)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordCachingEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by tokenizing each distinct word once.

    Requires a tokenizer that lowercases, drops whitespace and splits letters from punctuation. Raises ``InputError`` if
    the tokenizer fails this check on a probe text. The fixed-size cache keeps the first short words it sees, which
    include the frequent ones. Uncached words are encoded once per call.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__(tokenizer_file)
        self.spellings = _normalized_letter_map(self.tokenizer)
        self.letters = frozenset(map(chr, self.spellings))
        probe = pa.array([_PROBE_TEXT])
        if not self.encode(probe).equals(super().encode(probe)):
            raise InputError(
                f"{tokenizer_file} does not encode words one by one; use a TextEncoder"
            )
        del self.cache

    @cached_property
    def cache(self) -> _WordCache:
        """The word cache, created lazily so that it is not serialised with the encoder."""
        return _WordCache()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words = _pre_tokenize(texts)
        dict_encoded = words.strings().dictionary_encode()
        id_lists, list_indices = self.cache.ids_of(
            dict_encoded.dictionary, self._encode_word
        )
        ids_per_word = id_lists.take(list_indices.take(dict_encoded.indices.to_numpy()))
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain-letter words skip normalisation and pre-tokenization, which dominate the runtime."""
        if self.letters.issuperset(word):
            return [
                token.id
                for token in self.tokenizer.model.tokenize(
                    word.translate(self.spellings)
                )
            ]
        return self._encode_text(word)


class _WordCache:
    """A fixed-size hash table in which each slot stores one space-padded word and its token ids."""

    def __init__(self) -> None:
        self.slots = np.zeros(
            CACHE_SLOTS,
            [("word", f"V{_SLOT_BYTES}"), ("count", "i4"), ("ids", "u4", _SLOT_IDS)],
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[str], list[int]]
    ) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return token id lists and, for each of the distinct ``words``, the index of its list."""
        slot_indices = (Words.whole(words).hashes() % len(self.slots)).view(np.int64)
        fits_slot = pc.binary_length(words).to_numpy() <= _SLOT_BYTES
        padded = pc.binary_slice(
            pc.ascii_rpad(words, _SLOT_BYTES).cast(pa.large_binary()), 0, _SLOT_BYTES
        )
        keys = np.frombuffer(padded.buffers()[2], f"V{_SLOT_BYTES}", len(words))

        slots = self.slots.take(slot_indices)
        is_hit = fits_slot & (slots["count"] > 0) & (slots["word"] == keys)
        cached = pa.LargeListArray.from_arrays(
            sizes_to_offsets(slots["count"]), slots["ids"][_slot_mask(slots["count"])]
        )
        encoded_misses = _encode_to_id_lists(words.filter(~is_hit), encode)

        token_counts = encoded_misses.value_lengths().to_numpy()
        cacheable = (fits_slot & (slots["count"] == 0))[~is_hit] & (
            token_counts <= _SLOT_IDS
        )
        entries = np.zeros(cacheable.sum(), self.slots.dtype)
        entries["word"], entries["count"] = (
            keys[~is_hit][cacheable],
            token_counts[cacheable],
        )
        entries["ids"][_slot_mask(entries["count"])] = (
            encoded_misses.filter(cacheable).flatten().to_numpy()
        )
        self.slots[slot_indices[~is_hit][cacheable]] = entries
        list_indices = np.where(
            is_hit, np.arange(len(words)), len(words) + np.cumsum(~is_hit) - 1
        )
        return pa.concat_arrays([cached, encoded_misses]), list_indices


def _slot_mask(token_counts: np.ndarray) -> np.ndarray:
    return np.arange(_SLOT_IDS) < token_counts[:, None]


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin, Greek or Cyrillic letter that the tokenizer does not split to the form its model receives."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
    normalized = {
        ord(letter): tokenizer.normalizer.normalize_str(letter) for letter in letters
    }
    pre_tokens = {
        code: tokenizer.pre_tokenizer.pre_tokenize_str(text)
        for code, text in normalized.items()
    }
    return {
        code: pieces[0][0]
        for code, pieces in pre_tokens.items()
        if len(pieces) == 1 and normalized[code].isalpha()
    }


def _encode_to_id_lists(
    texts: pa.Array, encode: Callable[[str], Iterable[int]]
) -> pa.LargeListArray:
    token_ids, offsets = array("I"), array("q", [0])
    for text in texts.to_numpy(zero_copy_only=False):
        token_ids.extend(encode(text))
        offsets.append(len(token_ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(token_ids))


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split on whitespace and before ``_PUNCTUATION`` that follows a letter, and lowercase word-initial capitals.

    A capital followed by a non-ASCII character is left unchanged, since a combining mark may compose with only one case.
    """
    data, text_offsets = concat_text_bytes(texts)
    byte_class = translate_bytes(data, _BYTE_CLASSES)
    prev_class = np.roll(byte_class, 1)
    is_split = (byte_class == _STOP) & (
        (prev_class == _SMALL_LETTER) | (prev_class == _CAPITAL)
    )
    # 0xC3 is the UTF-8 lead byte of the accented Latin-1 letters, but also of the multiplication and division signs.
    lead_positions = np.flatnonzero(data == 0xC3)
    after_accent = lead_positions[~np.isin(data[lead_positions + 1], (0x97, 0xB7))] + 2
    is_split[after_accent] = byte_class[after_accent] == _STOP
    starts = np.flatnonzero(
        is_split | ((byte_class != _SPACE) & (prev_class == _SPACE))
    )
    ends = np.flatnonzero(is_split | ((byte_class == _SPACE) & (prev_class != _SPACE)))
    initial_capitals = np.flatnonzero((byte_class == _CAPITAL) & (prev_class == _SPACE))
    data = data.copy()
    data[initial_capitals[data[initial_capitals + 1] < 128]] += ord("a") - ord("A")
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))
