"""Helpers for Arrow text batches: size-bounded slicing, vectorized word tokenization and model broadcasting."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most ``max_bytes`` of ``text``, excluding each slice's last row.

    Arrow's memory pool retains freed memory even while a worker is idle, so it is explicitly released at the end.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup ``table``."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by a space, and the text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    _, offsets_buffer, data = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word i is ``data[starts[i]:ends[i]]``; text j has words ``bounds[j]:bounds[j+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Lowercase texts and split on whitespace and punctuation (ASCII, Latin-1, U+2000-203F, U+3000-303F)."""
        data, text_offsets = concat_text_bytes(pc.utf8_lower(texts))
        is_word_byte = translate_bytes(data, _WORD_BYTES).view(bool)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        two_byte_seps = lead_offsets[data[lead_offsets] == 0xC2]
        three_byte_seps = lead_offsets[
            np.isin(data[lead_offsets], (0xE2, 0xE3)) & (data[lead_offsets + 1] == 0x80)
        ]
        is_word_byte[two_byte_seps[:, None] + np.arange(2)] = False
        is_word_byte[three_byte_seps[:, None] + np.arange(3)] = False
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def whole(cls, texts: pa.Array) -> Words:
        """Treat each text as a single word."""
        data, text_offsets = concat_text_bytes(texts)
        return cls(
            data, text_offsets[:-1], text_offsets[1:] - 1, np.arange(len(text_offsets))
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in eight-byte chunks."""
        byte_windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = _mix_hash_bits(
            byte_windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
        )
        long_words = np.flatnonzero(sizes > 8)
        num_extra_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        offset = 8 * concat_ranges(1, num_extra_chunks)
        chunks = (
            byte_windows[self.starts[word_idx] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            _mix_hash_bits(chunks + offset.view(np.uint64) * _ODD_MULTIPLIER),
        )
        return hashes


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _ODD_MULTIPLIER
        values ^= values >> 32
    return values
