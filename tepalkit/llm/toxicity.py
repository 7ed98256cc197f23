"""Score toxicity with a k-nearest-neighbour vote over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, but they barely affect cosine similarity over a full vocabulary. Vectors are
therefore limited to discriminative terms selected using the labels (Yang and Pedersen, 1997). A term is a word or its
first four to eight characters, which matches inflected forms. Each word maps to its most discriminative term. Examples
are stored in a block-max index, and votes are weighted by similarity. Cosine similarity cannot distinguish one isolated
term in a long text from sustained abuse, so a vote gets more weight when its terms are unlikely to occur by chance in a
clean text of the same length. Scores are calibrated to probabilities using leave-one-out votes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array
from tepalkit.llm.batches import Words, broadcast_model, slice_text_batches
from tepalkit.llm.block_max import BlockMaxIndex
from tepalkit.llm.documents import (
    DOCUMENT_KEY,
    clean_binary_labels,
    document_key,
    sanitize_text,
)
from tepalkit.llm.logistic import fit_logistic
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

NEIGHBOURS = 10
MAX_TERMS = 20_000
MAX_EXAMPLES = 100_000

_STEM_LENGTHS = range(4, 9)
_EMPTY_STEM = "*"
# Minimum increase of a term's toxic rate over the base rate, as a fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.4
_PRIOR_USES = 2
_SIMILARITY_EXPONENT = 4
# Weight of a clean pseudo-neighbour, which dominates the vote when all real neighbours have low similarity.
_VOTE_SMOOTHING = 0.1
# Expected count in a clean text for a term that appears in no clean example.
_MIN_EXPECTED = 0.01
_MAX_SURPRISE = 10
_COUNTING_BYTES = 4 << 20
_KNN_VOTE_TYPE = pa.struct(
    {
        "vote": pa.float64(),
        "doc_ids": pa.list_(pa.int64()),
        "cosines": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class _ExampleIndex:
    """Deduplicated vectors of labelled texts, each with ``toxic`` and ``clean`` counts and a representative doc id."""

    index: BlockMaxIndex
    idf: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    doc_ids: np.ndarray

    def ballot(
        self, term_ids: tuple[int, ...], neighbours: int, own_label: int | None
    ) -> dict:
        """Return a text's weighted toxic vote share and its neighbours. Pass ``own_label`` to exclude its own vote."""
        unique_ids, counts = np.unique(term_ids, return_counts=True)
        weights = _tf_idf(counts, self.idf[unique_ids])
        nearest, cosines = self.index.nearest(
            unique_ids, weights / np.linalg.norm(weights), neighbours
        )
        votes = np.stack([self.clean[nearest], self.toxic[nearest]])
        if own_label is not None:
            votes[
                own_label,
                np.flatnonzero((cosines > 1 - 1e-9) & (votes[own_label] > 0))[:1],
            ] -= 1
        clean, toxic = votes @ cosines**_SIMILARITY_EXPONENT
        return {
            "vote": toxic / (toxic + clean + _VOTE_SMOOTHING),
            "doc_ids": self.doc_ids[nearest],
            "cosines": cosines,
        }


@dataclass(frozen=True)
class _CleanTermStats:
    """Per-term document frequencies and the total word count of the clean examples."""

    texts_with: np.ndarray
    words: int

    def surprise(self, terms: Column, word_count: Column, own_label: Column) -> Column:
        """Score excess term counts against a clean text of equal length, as sqrt(Poisson log-likelihood ratio)."""

        @F.arrow_udf("double")
        def compute_surprise(
            term_lists: pa.Array, word_counts: pa.Array, own_counts: pa.Array
        ) -> pa.Array:
            row_indices, term_ids, counts = _build_postings(term_lists)
            rates = (
                self.texts_with[term_ids] - own_counts.to_numpy()[row_indices]
            ) / max(self.words, 1)
            expected = np.minimum(
                _MIN_EXPECTED + rates * word_counts.to_numpy()[row_indices], counts
            )
            llr = np.bincount(
                row_indices,
                counts * np.log(counts / expected) - counts + expected,
                len(term_lists),
            )
            return pa.array(np.sqrt(llr.clip(0, _MAX_SURPRISE**2)))

        return compute_surprise(terms, word_count, own_label.eqNullSafe(0).cast("int"))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_terms: int = MAX_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Estimate the probability that each row's full text is toxic. ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).

    Returns the document key, ``score``, the text's discriminative ``terms`` (stems end in ``*``) and ``evidence``: the
    ``doc_id`` and ``cosine`` of its nearest examples. Terms are selected from all labelled texts after deduplication
    and weighted by IDF over all documents. The model keeps at most ``max_terms`` terms and the ``max_examples`` most
    frequent distinct vectors. Identical texts get identical scores, and ties between neighbours are broken by terms.

    A text with no discriminative terms, such as a null or empty one, has no evidence, and its score is the toxic rate
    among such examples, or 0.5 if there are no labels. Empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*document_key(), sanitize_text())
    labelled = lookup_join(
        texts.select(*DOCUMENT_KEY), clean_binary_labels(labels, "toxic"), ["doc_id"]
    )
    labelled = checkpoint(
        labelled.groupBy("text_hash", "label").agg(F.min("doc_id").alias("doc_id"))
    )

    vocabulary = _select_toxic_terms(texts, labelled, max_terms)
    vocabulary_bc = broadcast_model(spark, vocabulary)
    vectors = texts.mapInArrow(
        lambda batches: (
            _with_terms(batch, vocabulary_bc.value)
            for batch in slice_text_batches(batches)
        ),
        "doc_id bigint, text_hash bigint, terms array<int>, words bigint",
    )
    vectors = checkpoint(
        lookup_join(checkpoint(vectors), labelled, DOCUMENT_KEY, "left")
    )
    index_bc = broadcast_model(
        spark, _build_example_index(vectors, len(vocabulary), max_examples)
    )

    @F.arrow_udf("vote double, doc_ids array<bigint>, cosines array<double>")
    def compute_knn_votes(term_lists: pa.Array, own_labels: pa.Array) -> pa.Array:
        vote = lru_cache(None)(index_bc.value.ballot)
        empty_vote = {"vote": 0.0, "doc_ids": [], "cosines": []}
        rows = zip(term_lists.to_pylist(), own_labels.to_pylist())
        return pa.array(
            [
                vote(tuple(ids), neighbours, label) if ids else empty_vote
                for ids, label in rows
            ],
            _KNN_VOTE_TYPE,
        )

    clean_stats = _compute_clean_term_stats(
        vectors.filter("label = 0"), len(vocabulary)
    )

    def with_votes(df: DataFrame, own_label: Column) -> DataFrame:
        surprise = clean_stats.surprise(F.col("terms"), F.col("words"), own_label)
        return df.withColumns(
            {"ballot": compute_knn_votes("terms", own_label), "surprise": surprise}
        )

    log_odds = _calibrated_log_odds(
        with_votes(vectors.filter("label IS NOT NULL"), F.col("label"))
    )
    term_lookup = constant_array(vocabulary.to_pylist())
    evidence = F.arrays_zip("ballot.doc_ids", "ballot.cosines").cast(
        "array<struct<doc_id bigint, cosine double>>"
    )
    return with_votes(vectors, F.lit(None).cast("int")).select(
        *DOCUMENT_KEY,
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        F.transform(
            F.array_distinct("terms"), lambda term_id: term_lookup[term_id]
        ).alias("terms"),
        evidence.alias("evidence"),
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length, with null where a word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, stem_length, (1 << 31) - 1, "*")
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _distinct_pairs(
    row_indices: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << 32 | item_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_postings(term_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and term frequency for each distinct term in each list."""
    row_indices = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths())
    postings, counts = np.unique(
        row_indices << 32 | term_lists.flatten().to_numpy(), return_counts=True
    )
    return postings >> 32, postings & 0xFFFFFFFF, counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency (``texts``) and matching distinct (text, word) pairs (``uses``)."""
    for batch in slice_text_batches(batches, _COUNTING_BYTES):
        words = Words.of(batch["text"])
        labels = batch["label"].to_numpy()
        dict_encoded = words.strings().dictionary_encode()
        row_indices, word_ids = _distinct_pairs(
            words.owners(), dict_encoded.indices.to_numpy()
        )
        empty_stems = pa.repeat(_EMPTY_STEM, len(dict_encoded.dictionary))
        for terms in map(
            pc.dictionary_encode,
            [empty_stems, *_extract_terms(dict_encoded.dictionary)],
        ):
            term_ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
            matched_rows = row_indices[term_ids >= 0]
            matched_terms = term_ids[term_ids >= 0]
            posting_rows, posting_terms = _distinct_pairs(matched_rows, matched_terms)
            yield pa.record_batch(
                {
                    "term": terms.dictionary.cast(pa.string()),
                    "texts": np.bincount(posting_terms),
                    "toxic_texts": np.bincount(
                        posting_terms, labels[posting_rows]
                    ).astype(np.int64),
                    "uses": np.bincount(matched_terms),
                    "toxic_uses": np.bincount(
                        matched_terms, labels[matched_rows]
                    ).astype(np.int64),
                }
            )


def _select_toxic_terms(
    texts: DataFrame, labelled: DataFrame, max_terms: int
) -> pa.Array:
    """Select terms with a significantly high toxic rate after multiple-testing correction, most reliable first."""
    count_cols = ("texts", "toxic_texts", "uses", "toxic_uses")
    counts = lookup_join(texts, labelled, DOCUMENT_KEY).select("label", "text")
    counts = counts.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{name} bigint" for name in count_cols)]),
    )
    counts = checkpoint(
        counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("texts > 2")
    )

    # The base rate is the toxic rate per example, or per word if the toxic examples are longer.
    example_count, toxic_count = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    word_rate_expr = F.when(
        F.col("term") == _EMPTY_STEM, F.expr("(toxic_uses + 1) / (uses + 2)")
    )
    candidate_count, word_rate = counts.agg(F.count("*"), F.max(word_rate_expr)).first()
    base_rate = max((toxic_count + 1) / (example_count + 2), word_rate or 0)

    rate = F.col("toxic_uses") / F.col("uses")
    divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = F.col("uses") * divergence
    # Approximate the p-value of the log-likelihood ratio with a normal tail probability.
    p_value = F.exp(-llr) / F.sqrt(4 * math.pi * llr + 1)
    high_lift_terms = counts.filter("toxic_texts > 1").filter(
        rate >= base_rate + _MIN_LIFT * (1 - base_rate)
    )
    selected_terms = (
        high_lift_terms.filter(p_value * candidate_count <= 1)
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    smoothed_rate = (F.col("toxic_uses") + base_rate * _PRIOR_USES) / (
        F.col("uses") + _PRIOR_USES
    )
    ranked_terms = selected_terms.orderBy(
        smoothed_rate.desc(), F.length("term"), "term"
    ).select("term")
    return ranked_terms.toArrow()["term"].combine_chunks().cast(pa.large_string())


def _with_terms(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Replace ``text`` with ``terms`` (sorted ids of each word's top-ranked term) and ``words`` (the word count)."""
    words = Words.of(batch["text"])
    encoded = words.strings().dictionary_encode()
    ranks = pc.index_in(
        pa.concat_arrays(list(_extract_terms(encoded.dictionary))), vocabulary
    ).fill_null(len(vocabulary))
    term_ids = (
        ranks.to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .min(axis=0)[encoded.indices.to_numpy()]
    )
    matches = np.flatnonzero(term_ids < len(vocabulary))
    sorted_ids = term_ids[matches][
        np.lexsort((term_ids[matches], np.searchsorted(words.bounds, matches, "right")))
    ]
    term_lists = pa.ListArray.from_arrays(
        np.searchsorted(matches, words.bounds).astype(np.int32), sorted_ids
    )
    return (
        batch.drop_columns("text")
        .append_column("terms", term_lists)
        .append_column("words", np.diff(words.bounds))
    )


def _document_frequencies(vectors: DataFrame, vocabulary_size: int) -> np.ndarray:
    frequencies = (
        vectors.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    return np.bincount(
        frequencies["term"].to_numpy(), frequencies["count"].to_numpy(), vocabulary_size
    )


def _compute_clean_term_stats(
    clean_df: DataFrame, vocabulary_size: int
) -> _CleanTermStats:
    return _CleanTermStats(
        _document_frequencies(clean_df, vocabulary_size),
        clean_df.agg(F.sum("words")).first()[0] or 0,
    )


def _build_example_index(
    vectors: DataFrame, vocabulary_size: int, max_examples: int
) -> _ExampleIndex:
    idf = 1 + np.log(
        (1 + vectors.count()) / (1 + _document_frequencies(vectors, vocabulary_size))
    )

    grouped = vectors.filter("label IS NOT NULL AND size(terms) > 0").groupBy("terms")
    grouped = grouped.agg(
        F.count("*").alias("texts"),
        F.sum("label").alias("toxic"),
        F.min("doc_id").alias("doc_id"),
    )
    # Sorting by terms groups similar vectors into the same block, which keeps the other blocks' upper bounds low.
    table = (
        grouped.orderBy(F.desc("texts"), F.xxhash64("terms"))
        .limit(max_examples)
        .orderBy("terms")
        .toArrow()
    )

    row_indices, term_ids, counts = _build_postings(table["terms"].combine_chunks())
    weights = _tf_idf(counts, idf[term_ids])
    index = BlockMaxIndex(
        row_indices,
        term_ids,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )
    text_counts, toxic_counts, doc_ids = (
        table[name].to_numpy() for name in ("texts", "toxic", "doc_id")
    )
    return _ExampleIndex(index, idf, toxic_counts, text_counts - toxic_counts, doc_ids)


def _calibrated_log_odds(votes: DataFrame) -> Column:
    """Fit Platt scaling on binned ``ballot`` and ``surprise`` values and return the log odds of ``label``."""
    bin_keys = F.round("ballot.vote", 3), F.round("surprise", 1)
    bin_counts = (
        votes.groupBy(*bin_keys)
        .agg(F.sum("label"), F.sum(1 - F.col("label")))
        .toArrow()
    )
    vote, surprise, toxic_counts, clean_counts = (
        column.to_numpy() for column in bin_counts.columns
    )
    coefs, intercept = fit_logistic(
        np.column_stack([vote, vote * surprise]), toxic_counts, clean_counts, ridge=0.05
    )
    vote_coef, interaction_coef = coefs.tolist()
    return intercept + F.col("ballot.vote") * (
        vote_coef + interaction_coef * F.col("surprise")
    )
