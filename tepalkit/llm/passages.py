"""Overlapping passages of texts as TF-IDF vectors, and their latent space by distributed randomised SVD."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tepalkit.llm.batches import (
    Words,
    broadcast_model,
    concat_ranges,
    slice_text_batches,
)

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
TERM_BITS = 20
# Terms are numbered from 1; 0 fills the places of a passage that hold no new term.
TERM_COUNT = (1 << TERM_BITS) + 1

_ROWS_PER_PRODUCT = 64
_VALUES_PER_CHUNK = 1 << 12
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Passages:
    """Windows of ``PASSAGE_WORDS`` words, ``STRIDE`` apart, that cover several texts; the last of a text ends with it.

    Passage i belongs to text ``owners[i]``, has the words ``hashes[starts[i]:starts[i] + sizes[i]]``, and lists each of
    their hashed terms once in ``terms[i]``. Text j has the words ``hashes[bounds[j]:bounds[j + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        words = Words.of(texts)
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        last_offsets = np.maximum(lengths - PASSAGE_WORDS, 0)
        counts = (lengths > 0) - (-last_offsets // STRIDE)
        owners = np.repeat(np.arange(len(texts)), counts)
        starts = words.bounds[owners] + np.minimum(
            concat_ranges(0, counts) * STRIDE, last_offsets[owners]
        )
        sizes = np.minimum(lengths[owners], PASSAGE_WORDS)

        term_of_word = np.pad(
            (hashes >> 64 - TERM_BITS).astype(np.int32) + 1, (0, PASSAGE_WORDS)
        )
        terms = sliding_window_view(term_of_word, PASSAGE_WORDS)[starts]
        short = np.flatnonzero(sizes < PASSAGE_WORDS)
        terms[short] *= np.arange(PASSAGE_WORDS) < sizes[short, None]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(hashes, words.bounds, owners, starts, sizes, terms)

    def words_of_text(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def words_around(self, passage: int, margin: int = 0) -> np.ndarray:
        """The words of a passage, and up to ``margin`` more of its text on either side."""
        first, end = self.bounds[self.owners[passage] : self.owners[passage] + 2]
        start = self.starts[passage]
        return self.hashes[
            max(first, start - margin) : min(end, start + PASSAGE_WORDS + margin)
        ]

    def passage_at(self, places: np.ndarray) -> np.ndarray:
        """For each place in ``hashes``, the passage that holds that word and the most of those after it."""
        return np.searchsorted(self.starts, places, "right") - 1

    def runs(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of so many consecutive ``words`` of one text: where it starts in ``hashes``, and its own hash."""
        keys = np.zeros(max(len(self.hashes) - words + 1, 0), np.uint64)
        for offset in range(words):
            keys += self.hashes[offset : offset + len(keys)]
            keys *= _NGRAM_HASH_MULTIPLIER
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - words + 1, 0)
        )
        return starts, keys[starts]


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The inverse frequency of every term in all passages of the column ``text``, and the number of those passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERM_COUNT, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, Passages.of(batch["text"]).terms.ravel(), 1)
        return counts

    counts = _sum_partition_arrays(
        texts.select("text"), count, np.zeros(TERM_COUNT, np.int64)
    )
    passages = int(counts.sum()) // PASSAGE_WORDS
    idf = 1 + np.log((1 + passages) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32), passages


def norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The length of each passage's vector, which holds the weight of every term that it has."""
    weights = idf.take(terms)
    return np.sqrt(np.einsum("ij,ij->i", weights, weights))


def sum_selected_rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each list in ``rows``, the sum of those rows of ``matrix``: a sparse times a dense matrix."""
    total = np.zeros((len(rows), matrix.shape[1]), matrix.dtype)
    for column in rows.T:
        total += matrix.take(column, axis=0)
    return total


def fit_latent_axes(
    passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int
) -> np.ndarray:
    """The leading right singular vectors, as columns, of the matrix of unit TF-IDF passages (Halko et al., 2011).

    ``passages`` has ``terms`` and a ``weight`` for each row, and is read a few times. The matrix has the columns of the
    sorted ``vocabulary``, which begins with term 0. Tasks multiply their rows by a thin matrix and back, so only
    matrices of the vocabulary's height are ever added up or factorised.
    """

    def times_gram(thin: np.ndarray) -> np.ndarray:
        shared = broadcast_model(
            passages.sparkSession, (vocabulary, idf, thin * idf[vocabulary, None])
        )
        product = _sum_partition_arrays(
            passages, lambda batches: _gram_product(batches, *shared.value), thin
        )
        shared.destroy()
        return product * idf[vocabulary, None]

    sketch = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(1 + _POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = times_gram(basis)
    return basis @ np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1][:, :rank]


def gram_products(
    texts: DataFrame, spaces: Sequence[tuple[np.ndarray, np.ndarray]], idf: np.ndarray
) -> list[np.ndarray]:
    """For each pair of vocabulary and axes, the axes times the Gram matrix of all unit TF-IDF passages of ``text``.

    The texts are read once for all ``spaces``, and their passages are neither stored nor shuffled.
    """
    vocabularies = [vocabulary for vocabulary, _ in spaces]
    weights = idf[np.concatenate(vocabularies), None]
    ends = np.cumsum([len(own) for own in vocabularies])[:-1]
    width = max(axes.shape[1] for _, axes in spaces)
    stacked = np.vstack(
        [np.pad(axes, [(0, 0), (0, width - axes.shape[1])]) for _, axes in spaces]
    )
    shared = broadcast_model(texts.sparkSession, (vocabularies, idf, stacked * weights))

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vocabularies, idf, thin = shared.value
        total = np.zeros_like(thin)
        parts = list(
            zip(
                map(places_in, vocabularies),
                np.split(total, ends),
                np.split(thin, ends),
            )
        )
        for batch in slice_text_batches(batches):
            terms = Passages.of(batch["text"]).terms
            scales = 1 / norms(terms, idf)
            for places, own_total, own_thin in parts:
                _add_gram_product(own_total, places.take(terms), scales, own_thin)
        return total

    products = _sum_partition_arrays(texts.select("text"), multiply, stacked) * weights
    shared.destroy()
    return [
        product[:, : axes.shape[1]]
        for product, (_, axes) in zip(np.split(products, ends), spaces)
    ]


def places_in(vocabulary: np.ndarray) -> np.ndarray:
    """For every term its place in ``vocabulary``, or 0."""
    places = np.zeros(TERM_COUNT, np.int32)
    places[vocabulary] = np.arange(len(vocabulary))
    return places


def _gram_product(
    batches: Iterator[pa.RecordBatch],
    vocabulary: np.ndarray,
    idf: np.ndarray,
    thin: np.ndarray,
) -> np.ndarray:
    total = np.zeros_like(thin)
    places = places_in(vocabulary)
    for batch in batches:
        terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
        _add_gram_product(
            total,
            places.take(terms),
            batch["weight"].to_numpy() / norms(terms, idf),
            thin,
        )
    return total


def _add_gram_product(
    total: np.ndarray, places: np.ndarray, scales: np.ndarray, thin: np.ndarray
) -> None:
    """Multiply ``thin`` by the rows that hold their entry of ``scales`` at their ``places``, and back."""
    column_of = np.zeros(len(thin), np.intp)
    for first in range(0, len(places), _ROWS_PER_PRODUCT):
        some = slice(first, first + _ROWS_PER_PRODUCT)
        used = np.flatnonzero(np.bincount(places[some].ravel()))
        column_of[used] = np.arange(len(used))
        rows = np.zeros((len(places[some]), len(used)), np.float32)
        np.put_along_axis(
            rows, column_of.take(places[some]), scales[some, None], axis=1
        )
        total[used] += rows.T @ (rows @ thin[used])


def _sum_partition_arrays(
    rows: DataFrame, of_task: Callable[[Iterator], np.ndarray], like: np.ndarray
) -> np.ndarray:
    """Add up the one array that each task makes of its batches, stretch by stretch, and collect only the sum.

    SQL has no sum of arrays, and a row for each number would cost more than the counting itself.
    """
    kind = like.dtype
    total = np.zeros(like.size, like.dtype)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = of_task(batches).ravel()
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            yield pa.record_batch(
                {
                    "start": [start],
                    "part": [values[start : start + _VALUES_PER_CHUNK].tobytes()],
                }
            )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                sums[start] += np.frombuffer(part.as_buffer(), kind)
        for start, part in sums.items():
            yield pa.record_batch({"start": [start], "part": [part.tobytes()]})

    schema = "start bigint, part binary"
    for start, part in (
        rows.mapInArrow(stretches, schema)
        .repartition("start")
        .mapInArrow(added, schema)
        .collect()
    ):
        total[start : start + _VALUES_PER_CHUNK] = np.frombuffer(part, kind)
    return total.reshape(like.shape)
