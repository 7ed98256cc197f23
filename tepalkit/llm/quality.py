"""Score document quality from text features and site-level statistics (hierarchical empirical Bayes).

A logistic classifier on text features scores each document. The scores are aggregated to estimate the fraction of good
documents per corpus, host, and path within a host. Each level is a Beta prior for the next, with a strength estimated
from the between-group variance, so sparse sites shrink toward their parent. A document's posterior combines its text
score with a leave-one-out estimate from the *other* documents on its site.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.llm.batches import (
    Words,
    concat_text_bytes,
    slice_text_batches,
    translate_bytes,
)
from tepalkit.llm.documents import (
    DOCUMENT_KEY,
    clean_binary_labels,
    document_key,
    sanitize_text,
)
from tepalkit.llm.logistic import fit_logistic
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

MAX_EXAMPLES = 100_000
MIN_SCORE = 0.5

_RIDGE = 0.3
_STRENGTH_RANGE = (2.0, 10_000.0)
_BYTE_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_GROUP_OF_BYTE = bytes(
    next(
        (group for group, members in enumerate(_BYTE_GROUPS) if chr(byte) in members),
        255,
    )
    for byte in range(256)
)
# Smoothing terms added to the text length to shrink ratios computed from very short texts.
_PRIOR_WORDS, _PRIOR_BYTES = 4, 20


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return the URL's host (without ``www.``) and first path segment, or nulls if the URL is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = MIN_SCORE,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Estimate each document's probability of being good. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).

    Returns the document key, ``host``, ``path``, ``text_score`` (based only on the full text), the posterior means
    ``host_quality`` and ``path_quality``, the combined ``score``, and ``keep`` (``score >= min_score``). The classifier
    is fitted on at most ``max_examples`` labelled rows, sampled by hash; site statistics use all rows.

    A null host or path forms its own group, and duplicate rows are each counted. Null texts and texts with no words
    score 0 and are excluded from site statistics. All other texts score 0.5 if there are no labels, and are biased
    toward the labelled class if only one class is present. Empty input returns no rows.
    """
    site_cols = [
        column.cast("string").alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    features = documents.select(
        *document_key(), *site_cols, sanitize_text()
    ).mapInArrow(
        _with_text_features,
        "doc_id bigint, text_hash bigint, host string, path string, shape array<float>",
    )
    df = checkpoint(
        lookup_join(
            checkpoint(features),
            clean_binary_labels(labels, "quality"),
            ["doc_id"],
            "left",
        )
    )
    text_logit, prior_logit = _fit_text_classifier(df, max_examples)
    df = df.withColumn("text_logit", text_logit).drop("shape")
    df = df.withColumn(
        "good",
        F.when(
            F.col("text_logit").isNotNull(), F.coalesce("label", _sigmoid("text_logit"))
        ),
    )

    observations = df.filter("good IS NOT NULL")
    paths = observations.groupBy("host", "path").agg(
        F.count("*").alias("path_rows"), F.sum("good").alias("path_good")
    )
    paths = checkpoint(paths)
    hosts = paths.groupBy("host").agg(
        F.sum("path_rows").alias("host_rows"), F.sum("path_good").alias("host_good")
    )
    hosts = checkpoint(hosts)
    global_mean, host_strength, path_strength = _estimate_hyperparameters(
        observations, hosts, paths
    )

    scored = lookup_join(
        df, checkpoint(lookup_join(paths, hosts, ["host"])), ["host", "path"], "left"
    )
    scored = scored.withColumn(
        "host_quality",
        _leave_one_out_posterior_mean("host", F.lit(global_mean), host_strength),
    )
    scored = scored.withColumn(
        "path_quality",
        _leave_one_out_posterior_mean("path", F.col("host_quality"), path_strength),
    )
    site_prob = F.greatest(F.least("path_quality", F.lit(1 - 1e-9)), F.lit(1e-9))
    scored = scored.withColumn(
        "logit", F.col("text_logit") - prior_logit + F.log(site_prob / (1 - site_prob))
    )
    score = F.coalesce(F.round(_sigmoid("logit"), 9), F.lit(0.0))
    return scored.select(
        *DOCUMENT_KEY,
        "host",
        "path",
        F.coalesce(_sigmoid("text_logit"), F.lit(0.0)).alias("text_score"),
        "host_quality",
        "path_quality",
        score.alias("score"),
        (score >= min_score).alias("keep"),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count, plus character class, word length and repetition ratios."""
    data, byte_offsets = concat_text_bytes(texts)
    groups = translate_bytes(data, _GROUP_OF_BYTE)
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(groups == n), byte_offsets))
        for n in range(len(_BYTE_GROUPS))
    ]

    words = Words.of(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (hashes[1:] + 3 * hashes[:-1])[same_text]
    word_counts = [
        np.bincount(indices, minlength=len(texts))
        for indices in (
            text_indices[word_lengths <= 3],
            text_indices[word_lengths >= 6],
            text_indices[word_lengths >= 16],
            text_indices[1:][same_text & (hashes[1:] == hashes[:-1])],
            _duplicate_hash_text_indices(text_indices, hashes),
            _duplicate_hash_text_indices(text_indices[1:][same_text], bigram_hashes),
        )
    ]
    n_words = np.diff(words.bounds)
    byte_features = np.sqrt(byte_counts / (np.diff(byte_offsets) + _PRIOR_BYTES))
    return np.column_stack(
        [np.log1p(n_words), *byte_features, *(word_counts / (n_words + _PRIOR_WORDS))]
    )


def _duplicate_hash_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of each hash that duplicates an earlier hash in the same text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _with_text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = extract_text_features(batch["text"]).astype(np.float32)
        offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
        feature_lists = pa.ListArray.from_arrays(
            offsets, features.ravel(), mask=pa.array(features[:, 0] == 0)
        )
        yield batch.drop_columns("text").append_column("shape", feature_lists)


def _sigmoid(logit: str) -> Column:
    return 1 / (1 + F.exp(-F.col(logit)))


def _fit_text_classifier(df: DataFrame, max_examples: int) -> tuple[Column, float]:
    """Fit a classifier on the ``shape`` features; return its logit expression and the training set's prior log odds."""
    labelled = df.filter("label IS NOT NULL AND shape IS NOT NULL")
    examples = (
        labelled.orderBy(F.xxhash64(*DOCUMENT_KEY))
        .limit(max_examples)
        .select("shape", "label")
        .toArrow()
    )
    if not len(examples):
        return F.when(F.col("shape").isNotNull(), 0.0), 0.0
    labels = examples["label"].to_numpy()
    features = (
        examples["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
        .astype(float)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    weights, intercept = fit_logistic(
        (features - mean) / std, labels, 1 - labels, _RIDGE
    )
    terms = (
        F.col("shape")[i] * weight for i, weight in enumerate((weights / std).tolist())
    )
    prior_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    return sum(terms, F.lit(intercept - float(weights / std @ mean))), prior_logit


def _estimate_hyperparameters(
    observations: DataFrame, hosts: DataFrame, paths: DataFrame
) -> tuple[float, float, float]:
    """Estimate the global fraction of good documents and the host and path prior strengths by the method of moments."""

    def count_and_sum(df: DataFrame, *exprs: str) -> list[float]:
        return [
            value or 0
            for value in df.selectExpr(
                "count(*)", *(f"sum({expr})" for expr in exprs)
            ).first()
        ]

    def estimate_strength(
        ss_between: float, ss_within: float, n_groups: int, n_parents: int
    ) -> float:
        """Estimate prior strength by one-way ANOVA: within-group variance over the variance of the true group means."""
        if n_groups <= n_parents or n_rows <= n_groups:
            return _STRENGTH_RANGE[1]
        noise = ss_within / (n_rows - n_groups)
        signal = (ss_between / (n_groups - n_parents) - noise) * n_groups / n_rows
        return (
            float(np.clip(noise / signal, *_STRENGTH_RANGE))
            if signal > 1e-12
            else _STRENGTH_RANGE[1]
        )

    n_rows, good_sum, row_ss = count_and_sum(observations, "good", "good * good")
    n_hosts, host_ss = count_and_sum(hosts, "host_good * host_good / host_rows")
    n_paths, path_ss = count_and_sum(paths, "path_good * path_good / path_rows")
    return (
        (good_sum + 1) / (n_rows + 2),
        estimate_strength(
            host_ss - good_sum**2 / max(n_rows, 1), row_ss - host_ss, n_hosts, 1
        ),
        estimate_strength(path_ss - host_ss, row_ss - path_ss, n_paths, n_hosts),
    )


def _leave_one_out_posterior_mean(
    level: str, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a site's fraction of good documents, excluding the current row."""
    other_rows = F.coalesce(f"{level}_rows", F.lit(0)) - F.col("good").isNotNull().cast(
        "int"
    )
    other_good = F.coalesce(f"{level}_good", F.lit(0.0)) - F.coalesce(
        "good", F.lit(0.0)
    )
    return (other_good + strength * prior_mean) / (other_rows + strength)
