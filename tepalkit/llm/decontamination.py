"""Find documents that contain a benchmark item, verbatim or paraphrased, using latent semantic retrieval.

Documents and items are split into overlapping passages and weighted by TF-IDF over the whole corpus. A randomised SVD
of the item passages defines a latent space; its last power iteration also includes every corpus passage. Each document
passage is projected into that space and compared with the item passages by cosine similarity, in blocks. Candidates are
verified by exact cosine similarity and then by word order: the longest common subsequence must cover most of the item
passage, with a lower threshold if the document also contains the item's answer. A long verbatim quotation matches
regardless of cosine similarity, so every word n-gram of that length is also looked up in a hash index of the items.
The corpus is scanned in place and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.llm.batches import broadcast_model, slice_text_batches
from tepalkit.llm.documents import DOCUMENT_KEY, document_key, sanitize_text
from tepalkit.llm.passages import (
    PASSAGE_WORDS,
    Passages,
    gram_products,
    fit_latent_axes,
    norms,
    places_in,
    sum_selected_rows,
    compute_idf,
)
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, overlap double, answered boolean"
)
# Words of context on each side of a candidate passage, since the item may extend beyond it.
_MARGIN_WORDS = PASSAGE_WORDS * 3 // 4
_PASSAGES_PER_BLOCK = 512
_FIT_PASSAGES_PER_TASK = 4000
_CANDIDATES_PER_CHECK = 1 << 14
# Length of the hash prefix used to filter out most n-grams before the binary search.
_SCREEN_BITS = 20
# Latent cosine similarity is approximate, so candidates only need to reach this fraction of the threshold.
_LATENT_SLACK = 0.8
# Weight of the corpus in the SVD, relative to the benchmark.
_CORPUS_SHARE = 0.25


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a contamination search.

    A match requires a ``min_overlap`` fraction of an item passage's words to appear in order (or
    ``min_overlap_with_answer`` if the answer also appears), or ``quoted_words`` consecutive words. At least
    ``min_words`` must match, or the whole item if it is shorter. The SVD has ``rank`` dimensions and is fitted on the
    whole corpus, unless ``fit_passages`` sets an approximate sample size. The benchmark is split into shards of about
    ``shard_bytes``, each with its own latent space. Every group of ``shards_per_pass`` shards takes one corpus scan to
    fit and one to search; these two settings bound the broadcast size.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    quoted_words: int = 13
    min_words: int = 8
    answer_words: int = 4
    rank: int = 128
    fit_passages: int | None = None
    shard_bytes: int = 400_000
    shards_per_pass: int = 8


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the document key, ``item_id``, ``overlap`` and ``answered`` for each distinct document-item match.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``; a missing answer defaults to the last
    ``answer_words`` words of the text. Matching ignores case and punctuation, and texts are never truncated. Null
    texts, texts without words and empty tables produce no matches, on either side.
    """
    texts = documents.select(*document_key(), sanitize_text())
    idf, num_passages = compute_idf(texts)
    sample_modulus = (
        max(1, num_passages // config.fit_passages) if config.fit_passages else 1
    )
    corpus = (
        texts.filter(F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(sample_modulus)) == 0)
        if sample_modulus > 1
        else texts
    )

    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(None))
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        sanitize_text(),
        sanitize_text("answer"),
    )
    item_bytes = items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0]
    num_shards = math.ceil((item_bytes or 1) / config.shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shards = [items.filter(shard_id == n).distinct() for n in range(num_shards)]
    matches = []
    for start in range(0, num_shards, config.shards_per_pass):
        group = shards[start : start + config.shards_per_pass]
        matches.append(
            _search_pass(
                texts,
                _build_shard_indexes(
                    group, corpus, num_passages // sample_modulus, idf, config
                ),
            )
        )
    per_item = reduce(DataFrame.union, matches).groupBy(*DOCUMENT_KEY, "item_id")
    return per_item.agg(
        F.max("overlap").alias("overlap"), F.max("answered").alias("answered")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's document key, ``contaminated`` flag, sorted ``item_ids`` and maximum ``overlap``."""
    per_document = find_benchmark_matches(documents, benchmark, config).groupBy(
        *DOCUMENT_KEY
    )
    item_ids = F.sort_array(F.collect_list("item_id")).alias("item_ids")
    contaminated = per_document.agg(item_ids, F.max("overlap").alias("overlap"))
    return lookup_join(
        documents.select(*document_key()),
        checkpoint(contaminated),
        DOCUMENT_KEY,
        "left",
    ).selectExpr(
        *DOCUMENT_KEY,
        "overlap IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap, 0D) AS overlap",
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using one bit per element of ``first`` (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for element in second:
        if matches := unmatched & position_masks.get(element, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


class _NgramIndex:
    """An index of the word n-grams in benchmark items, deduplicated per item and sorted by hash."""

    def __init__(self, passages: Passages, ngram_size: int) -> None:
        self.passages, self.words = passages, ngram_size
        starts, keys = passages.runs(ngram_size)
        item_indices = passages.owners[passages.passage_at(starts)].astype(np.uint64)
        ngrams = np.column_stack(
            [
                keys,
                item_indices,
                passages.hashes[starts[:, None] + np.arange(ngram_size)],
            ]
        )
        _, unique_indices = np.unique(ngrams, axis=0, return_index=True)
        self.starts = starts[unique_indices]
        self.keys = keys[unique_indices]
        self.screen = np.zeros(1 << _SCREEN_BITS, bool)
        self.screen[self.keys >> 64 - _SCREEN_BITS] = True

    def pairs(
        self, doc_passages: Passages, starts: np.ndarray, keys: np.ndarray
    ) -> set[tuple[int, int]]:
        """Look up document n-grams and return the (document passage, item passage) pairs where matches start."""
        is_candidate = self.screen[keys >> 64 - _SCREEN_BITS]
        starts, keys, pairs = starts[is_candidate], keys[is_candidate], set()
        positions, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        # An n-gram can occur in several items; each iteration checks the next one.
        while (remaining := positions < ends).any():
            starts = starts[remaining]
            positions = positions[remaining]
            ends = ends[remaining]
            item_starts = self.starts[positions]
            equal = np.ones(len(starts), bool)
            for offset in range(self.words):
                equal &= (
                    doc_passages.hashes[starts + offset]
                    == self.passages.hashes[item_starts + offset]
                )
            pairs.update(
                zip(
                    doc_passages.passage_at(starts[equal]).tolist(),
                    self.passages.passage_at(item_starts[equal]).tolist(),
                )
            )
            positions += 1
        return pairs


class _ShardIndex:
    """A search index over the item passages of one benchmark shard."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        idf: np.ndarray,
        axes: np.ndarray,
        config: SearchConfig,
    ) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.passages = passages
        self.idf = idf
        self.search = config
        answer_passages = Passages.of(items["answer"].combine_chunks())
        self.answers = [
            answer_passages.words_of_text(item).tobytes()
            or passages.words_of_text(item)[-config.answer_words :].tobytes()
            for item in range(len(items))
        ]
        self.quotations = _NgramIndex(passages, config.quoted_words)
        vocabulary = np.union1d(0, passages.terms)
        self.places = places_in(vocabulary)
        self.projection = axes * idf[vocabulary, None]
        self.norms = norms(passages.terms, idf)
        # A short item covers only part of a document passage, which lowers their cosine similarity.
        self.min_cosines = config.min_cosine * np.sqrt(passages.sizes / PASSAGE_WORDS)
        # The projection is lossy; divide by the retained squared norm so that a verbatim copy still scores 1.
        latent = (
            sum_selected_rows(self.projection, self.places[passages.terms])
            / self.norms[:, None]
        )
        squared_norms = np.maximum((latent**2).sum(axis=1), 1e-12)
        self.probes = (
            latent.T / (squared_norms * self.min_cosines * _LATENT_SLACK)
        ).astype(np.float32)

    def matches(
        self,
        batch: pa.RecordBatch,
        doc_passages: Passages,
        runs: tuple[np.ndarray, np.ndarray],
    ) -> pa.RecordBatch:
        """Return verified matches for the documents in ``batch``, given their passages and n-grams (``runs``)."""
        config, rows = self.search, []
        ngram_pairs = self.quotations.pairs(doc_passages, *runs)
        verbatim_matches = {
            (doc_passages.owners[i], self.passages.owners[j]) for i, j in ngram_pairs
        }

        @cache
        def contains_answer(doc: int, item: int) -> bool:
            return self.answers[item] in doc_passages.words_of_text(doc).tobytes()

        for doc_passage, item_passage in chain(
            ngram_pairs,
            (
                pair
                for pair in self._similar(doc_passages.terms)
                if pair not in ngram_pairs
            ),
        ):
            doc, item = (
                doc_passages.owners[doc_passage],
                self.passages.owners[item_passage],
            )
            item_words = self.passages.words_around(item_passage)
            doc_words = doc_passages.words_around(doc_passage, _MARGIN_WORDS)
            num_matched = lcs_length(item_words.tolist(), doc_words.tolist())
            if num_matched < min(config.min_words, len(item_words)):
                continue
            min_overlap = (
                config.min_overlap_with_answer
                if contains_answer(doc, item)
                else config.min_overlap
            )
            if (
                num_matched >= min_overlap * len(item_words)
                or (doc, item) in verbatim_matches
            ):
                rows.append(
                    (
                        doc,
                        item,
                        num_matched / len(item_words),
                        contains_answer(doc, item),
                    )
                )
        table = np.array(
            rows, [("text", int), ("item", int), ("overlap", float), ("answered", bool)]
        )
        columns = {
            name: batch[name].take(table["text"].copy()) for name in DOCUMENT_KEY
        }
        columns["item_id"] = self.item_ids.take(table["item"].copy())
        return pa.record_batch(
            columns | {name: table[name].copy() for name in ("overlap", "answered")}
        )

    def _similar(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the (document passage, item passage) pairs that pass the latent and then the exact cosine threshold."""
        doc_norms = norms(terms, self.idf)
        for start in range(0, len(terms), _PASSAGES_PER_BLOCK):
            block = slice(start, start + _PASSAGES_PER_BLOCK)
            latent = (
                sum_selected_rows(self.projection, self.places.take(terms[block]))
                / doc_norms[block, None]
            )
            candidates = np.flatnonzero(latent @ self.probes >= 1)
            for offset in range(0, len(candidates), _CANDIDATES_PER_CHECK):
                doc_rows, item_rows = np.divmod(
                    candidates[offset : offset + _CANDIDATES_PER_CHECK], len(self.norms)
                )
                doc_rows += start
                merged_terms = np.sort(
                    np.hstack([terms[doc_rows], self.passages.terms[item_rows]]), axis=1
                )
                dot_products = (
                    norms(
                        merged_terms[:, 1:]
                        * (merged_terms[:, 1:] == merged_terms[:, :-1]),
                        self.idf,
                    )
                    ** 2
                )
                is_similar = (
                    dot_products
                    >= self.min_cosines[item_rows]
                    * doc_norms[doc_rows]
                    * self.norms[item_rows]
                )
                yield from zip(
                    doc_rows[is_similar].tolist(), item_rows[is_similar].tolist()
                )


def _extract_passage_terms(texts: DataFrame) -> DataFrame:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            terms = pa.FixedSizeListArray.from_arrays(
                Passages.of(batch["text"]).terms.ravel(), PASSAGE_WORDS
            )
            yield pa.record_batch({"terms": terms.cast(pa.list_(pa.int32()))})

    return texts.select("text").mapInArrow(extract_terms, "terms array<int>")


def _build_shard_indexes(
    shards: Sequence[DataFrame],
    corpus: DataFrame,
    num_corpus_passages: int,
    idf: np.ndarray,
    config: SearchConfig,
) -> list[_ShardIndex]:
    """Index each shard by fitting latent axes to its items, then refining them on both item and ``corpus`` passages."""
    tables = [items.toArrow() for items in shards]
    spaces = []
    indexes = []
    shard_passages = [Passages.of(table["text"].combine_chunks()) for table in tables]
    for items, passages in zip(shards, shard_passages):
        rows = _extract_passage_terms(items).withColumn("weight", F.lit(1.0))
        vocabulary = np.union1d(0, passages.terms)
        rows = checkpoint(
            rows.repartition(1 + len(passages.terms) // _FIT_PASSAGES_PER_TASK)
        )
        spaces.append((vocabulary, fit_latent_axes(rows, vocabulary, idf, config.rank)))
    corpus_products = gram_products(corpus, spaces, idf)
    for items, table, passages, space, corpus_product in zip(
        shards, tables, shard_passages, spaces, corpus_products
    ):
        (item_product,) = gram_products(items, [space], idf)
        corpus_weight = (
            _CORPUS_SHARE * len(passages.terms) / max(num_corpus_passages, 1)
        )
        indexes.append(
            _ShardIndex(
                table,
                passages,
                idf,
                np.linalg.qr(item_product + corpus_weight * corpus_product).Q,
                config,
            )
        )
    return indexes


def _search_pass(texts: DataFrame, indexes: list[_ShardIndex]) -> DataFrame:
    """Scan and split the texts once to search all ``indexes``, then destroy the broadcast to free executor memory."""
    broadcast_indexes = broadcast_model(texts.sparkSession, indexes)
    ngram_size = indexes[0].search.quoted_words

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passages = Passages.of(batch["text"])
            ngrams = passages.runs(ngram_size)
            for index in broadcast_indexes.value:
                yield index.matches(batch, passages, ngrams)

    matches = checkpoint(texts.mapInArrow(search_partition, _MATCH_SCHEMA))
    broadcast_indexes.destroy()
    return matches
