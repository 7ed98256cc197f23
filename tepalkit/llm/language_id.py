"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space. Characters are hashed to
15 bits, and an n-gram's hash concatenates its character hashes, so masking gives its suffix and shifting gives its
context. Spark counts and smooths the n-grams of all training texts; each model is stored as two sorted hash arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tepalkit.functions.numeric import constant_array
from tepalkit.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    broadcast_model,
    slice_text_batches,
)
from tepalkit.llm.documents import document_key, sanitize_text
from tepalkit.runtime import checkpoint, collect_at_most

UNDETERMINED = "und"
ORDER = 4
MAX_LANGUAGES = 500
MAX_NGRAMS = 3_000_000
REJECTION_RATE = 0.01

_CHARACTER_BITS = 15
_ALPHABET = (1 << _CHARACTER_BITS) - 1
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Costs are rounded to multiples of this so that their sums do not depend on batch boundaries.
_COST_UNIT = 2.0**-16
# N-grams with equal counts are split into this many hash buckets, so that pruning removes little more than necessary.
_PRUNING_BUCKETS = 64
_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURES = (1.0, 0.5, 0.25, 0.12, 0.06, 0.03, 0.01, 0.003, 0.001)


@dataclass(frozen=True)
class SortedTable:
    """A lookup table keyed by hash and sorted for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> SortedTable:
        hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(
            np.append(hashes, np.iinfo(np.int64).max),
            np.append(values[first_indices], 0),
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted conditional n-gram probabilities (``shares``) and per-context backoff weights (``backoffs``)."""

    shares: SortedTable
    backoffs: SortedTable

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, interpolated with the next lower order."""
        return (
            self.shares.get(ngrams, 0)
            + self.backoffs.get(ngrams >> _CHARACTER_BITS, 1) * lower_order_probs
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model per language.

    ``models`` and ``limits`` (cross-entropy rejection thresholds) follow the order of ``languages``. ``sharpness`` is
    the softmax inverse temperature.
    """

    languages: list[str]
    models: list[CharacterModel]
    limits: list[float]
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        rejection_rate: float = REJECTION_RATE,
        max_ngrams: int = MAX_NGRAMS,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of every row with a ``lang`` and at least one letter, without deduplicating.

        Provisional models are trained on 90% of the texts and calibrated on the held-out 10%. Calibration selects the
        inverse temperature with the lowest log loss and, per language, the cross-entropy threshold that
        ``rejection_rate`` of its texts exceed. A language with too few held-out texts to estimate a threshold rejects
        nothing. The final models are trained on all texts.

        Pruning applies only if the combined model size exceeds ``max_ngrams``. The largest models are then capped at a
        common size, dropping the highest-order n-grams first and, within an order, the rarest. Their probability mass
        is added to the backoff weight.
        """
        rows = examples.select(
            F.col("lang").cast("string").alias("lang"), sanitize_text()
        )
        rows = rows.filter(F.col("lang").isNotNull() & _has_letter())
        rows = rows.withColumn(
            "trial", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
        counts = rows.mapInArrow(
            _count_ngrams, "lang string, trial boolean, ngram bigint, count bigint"
        )
        counts = checkpoint(
            counts.groupBy("lang", "trial", "ngram").agg(F.sum("count").alias("count"))
        )

        provisional = _fit_smoothed_models(counts.filter("NOT trial"), max_ngrams)
        inv_temperature, thresholds = provisional._calibrate(
            rows.filter("trial"), rejection_rate
        )
        final = _fit_smoothed_models(counts, max_ngrams)
        return replace(
            final,
            sharpness=inv_temperature,
            limits=[thresholds.get(lang, np.inf) for lang in final.languages],
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each row using only its full text.

        Returns the document key and the prediction. ``lang_pred`` is the language with the lowest ``cross_entropy`` in
        bits per character, with ties broken by name; ``score`` is its calibrated probability among the trained
        languages; ``rejected`` is true if the cross-entropy exceeds that language's threshold. Texts that are null or
        have no letters, and all texts if no language was trained, are ``UNDETERMINED`` and rejected with score 0.
        Empty input returns no rows.
        """
        texts = documents.select(*document_key(), sanitize_text())
        scored = texts.withColumns(
            {"fit": self._fit_of(documents.sparkSession), "lettered": _has_letter()}
        )
        min_bits = F.when(F.col("lettered"), F.array_min("fit.bits"))
        best_index = F.array_position("fit.bits", min_bits).cast("int")
        cross_entropy = min_bits / F.col("fit.length")
        threshold = F.element_at(F.lit(self.limits).cast("array<double>"), best_index)
        language = F.element_at(constant_array(self.languages), best_index)
        return scored.select(
            "doc_id",
            "text_hash",
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.coalesce(_posterior(min_bits, self.sharpness), F.lit(0.0)).alias("score"),
            cross_entropy.alias("cross_entropy"),
            F.coalesce(cross_entropy > threshold, F.lit(True)).alias("rejected"),
        )

    def probabilities(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Return, per language, the probability of each hashed n-gram's last character given its context."""
        if order == 0 or not self.models:
            return np.full((len(self.models), len(ngrams)), 1 / _ALPHABET)
        suffixes, inverse = np.unique(
            ngrams & _ngram_mask(order - 1), return_inverse=True
        )
        lower_order_probs = self.probabilities(suffixes, order - 1)
        return np.array(
            [
                model.interpolate(ngrams, probs[inverse])
                for model, probs in zip(self.models, lower_order_probs)
            ]
        )

    def _measure(self, texts: pa.Array) -> pa.StructArray:
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, text_indices in _hashed_ngrams(
            texts, SLICE_BYTES // (1 + len(self.models) // 16)
        ):
            encoded = pa.array(ngrams).dictionary_encode()
            sort_order = np.argsort(unique_ngrams := encoded.dictionary.to_numpy())
            inverse = np.argsort(sort_order).take(encoded.indices.to_numpy())
            starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            lengths[text_indices[starts]] += np.diff(starts, append=len(text_indices))
            for lang_index, probs in enumerate(
                self.probabilities(unique_ngrams[sort_order])
            ):
                costs = np.round(-np.log2(probs) / _COST_UNIT) * _COST_UNIT
                bits[text_indices[starts], lang_index] += np.add.reduceat(
                    costs.take(inverse), starts
                )
        bits_per_text = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(self.models), bits.ravel()
        )
        return pa.StructArray.from_arrays([bits_per_text, lengths], ["bits", "length"])

    def _fit_of(self, spark: SparkSession) -> Column:
        """Score ``text``, returning its negative log-likelihood per language (``bits``) and normalised ``length``."""
        broadcast_identifier = broadcast_model(spark, self)

        @F.arrow_udf("bits array<double>, length bigint")
        def score_texts(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [broadcast_identifier.value._measure(batch["text"]) for batch in slices]
            )

        return score_texts("text")

    def _calibrate(
        self, holdout: DataFrame, rejection_rate: float
    ) -> tuple[float, dict[str, float]]:
        lang_index = F.array_position(
            constant_array(self.languages), F.col("lang")
        ).cast("int")
        scored = holdout.filter(lang_index > 0).withColumn(
            "fit", self._fit_of(holdout.sparkSession)
        )
        label_bits = F.element_at("fit.bits", lang_index)
        losses = (
            F.sum(-F.log(_posterior(label_bits, inv_temperature) + 1e-9))
            for inv_temperature in _INVERSE_TEMPERATURES
        )
        threshold = F.percentile_approx(
            label_bits / F.col("fit.length"), 1 - rejection_rate
        )
        summary = (
            scored.groupBy("lang")
            .agg(F.array(*losses), threshold, F.count("*"))
            .collect()
        )
        total_losses = sum(
            (np.array(losses) for _, losses, _, _ in summary),
            np.zeros(len(_INVERSE_TEMPERATURES)),
        )
        thresholds = {
            lang: threshold
            for lang, _, threshold, num_texts in summary
            if num_texts * rejection_rate >= 1
        }
        return _INVERSE_TEMPERATURES[int(total_losses.round(6).argmin())], thresholds


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _posterior(bits: Column, inv_temperature: float) -> Column:
    """Return the softmax probability, over ``fit.bits``, of a language with negative log-likelihood ``bits``."""
    odds = F.transform(
        "fit.bits", lambda other_bits: F.pow(2.0, (bits - other_bits) * inv_temperature)
    )
    return F.try_divide(
        F.lit(1.0), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    )


def _ngram_mask(order: int) -> int:
    return (1 << order * _CHARACTER_BITS) - 1


def _hashed_ngrams(
    texts: pa.Array, chunk_size: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and text index of the n-gram ending at each character, in chunks of at most ``chunk_size``."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    lines = [
        " " * (ORDER - 1)
        + b" ".join(text.translate(_LETTER_BYTES).split()).decode()
        + " "
        for text in lowered
    ]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets([len(line) for line in lines])
    text_indices = np.repeat(np.arange(len(lines), dtype=np.int32), np.diff(offsets))
    for start in range(0, len(code_points) - ORDER + 1, chunk_size):
        chunk = slice(start, start + chunk_size + ORDER - 1)
        char_hashes = (code_points[chunk] % _ALPHABET + 1).astype(np.int64)
        chunk_text_indices = text_indices[chunk]
        ngrams = np.zeros(len(char_hashes) - ORDER + 1, np.int64)
        for position in range(ORDER):
            ngrams <<= _CHARACTER_BITS
            ngrams |= char_hashes[position : position + len(ngrams)]
        if (
            same_text := chunk_text_indices[: len(ngrams)]
            == chunk_text_indices[ORDER - 1 :]
        ).any():
            yield ngrams[same_text], chunk_text_indices[: len(ngrams)][same_text]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["trial"].to_pylist())
        ):
            rows = batch.filter(
                pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["trial"], is_holdout)
                )
            )
            chunks = (
                ngrams
                for part in slice_text_batches([rows])
                for ngrams, _ in _hashed_ngrams(part["text"])
            )
            hashes, counts = map(
                np.concatenate,
                zip(*(np.unique(ngrams, return_counts=True) for ngrams in chunks)),
            )
            ngrams, inverse = np.unique(hashes, return_inverse=True)
            columns = {
                "lang": pa.repeat(lang, len(ngrams)),
                "trial": pa.repeat(is_holdout, len(ngrams)),
                "ngram": ngrams,
            }
            yield pa.record_batch(
                columns | {"count": np.bincount(inverse, counts).astype(np.int64)}
            )


def _fit_smoothed_models(counts: DataFrame, max_ngrams: int) -> LanguageIdentifier:
    """Fit uncalibrated Kneser-Ney models from the highest-order n-gram counts."""
    lang_rows = collect_at_most(
        counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in lang_rows)
    model_id = (
        (F.array_position(constant_array(languages), F.col("lang")) - 1)
        .cast("short")
        .alias("model")
    )
    ngrams = checkpoint(
        _add_lower_order_ngrams(
            counts.groupBy(model_id, "ngram").agg(F.sum("count").alias("count"))
        )
    )
    budget = _ngram_budget_per_model(
        [size for _, size in ngrams.groupBy("model").count().collect()], max_ngrams
    )
    # Safe to broadcast: discounts have one row per language and order, and pruning thresholds at most one per language.
    discounted = ngrams.join(
        F.broadcast(_estimate_discounts(ngrams)), ["model", "order"]
    )
    is_retained = F.lit(True)
    if budget is not None:
        discounted = discounted.join(
            F.broadcast(_pruning_thresholds(ngrams, budget)), "model", "left"
        )
        is_retained = F.col("cut").isNull() | (_pruning_rank() < F.col("cut"))

    context_window = Window.partitionBy("model", F.shiftright("ngram", _CHARACTER_BITS))
    prob = (F.col("count") - F.col("discount")) / F.sum("count").over(context_window)
    probs = discounted.select(
        "model", "ngram", F.when(is_retained, prob).alias("share")
    )
    table = (
        probs.withColumn("backoff", 1 - F.sum("share").over(context_window))
        .filter("share IS NOT NULL")
        .toArrow()
    )

    models = []
    for index in range(len(languages)):
        _, hashes, prob, backoff = (
            column.to_numpy()
            for column in table.filter(pc.equal(table["model"], index))
        )
        models.append(
            CharacterModel(
                SortedTable.of(hashes, prob),
                SortedTable.of(hashes >> _CHARACTER_BITS, backoff),
            )
        )
    return LanguageIdentifier(languages, models, [np.inf] * len(languages))


def _add_lower_order_ngrams(highest_order: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (the number of distinct preceding characters)."""

    def suffix_expr(length: str) -> str:
        return f"ngram & (shiftleft(1L, {_CHARACTER_BITS} * ({length})) - 1) AS ngram"

    exploded = highest_order.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1)))
    )
    extended = exploded.selectExpr(
        "model", "order", suffix_expr("order + 1")
    ).distinct()
    lower_order = (
        extended.selectExpr("model", "order", suffix_expr("order"))
        .groupBy("model", "order", "ngram")
        .count()
    )
    return lower_order.unionByName(highest_order.withColumn("order", F.lit(ORDER)))


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    discount = "(count_if(count = 1) + 1) / (count_if(count = 1) + 2 * count_if(count = 2) + 2) AS discount"
    return ngrams.groupBy("model", "order").agg(F.expr(discount))


def _ngram_budget_per_model(sizes: list[int], max_ngrams: int) -> int | None:
    """Return the per-model n-gram cap, or ``None`` if all fit. Large models split the budget unused by small ones."""
    for index, size in enumerate(sorted(sizes)):
        if size > (budget := max_ngrams // (len(sizes) - index)):
            return budget
        max_ngrams -= size
    return None


def _pruning_rank() -> Column:
    """Return a sort key whose largest values are pruned first. Counts are only comparable within an n-gram order."""
    bucket = F.pmod(F.xxhash64("ngram"), F.lit(_PRUNING_BUCKETS))
    return F.struct("order", (-F.col("count")).alias("rarity"), bucket.alias("lot"))


def _pruning_thresholds(ngrams: DataFrame, budget: int) -> DataFrame:
    """Return the lowest rank to prune (``cut``) for each model with more than ``budget`` n-grams."""
    ranks = ngrams.groupBy("model", _pruning_rank().alias("rank")).count()
    ranks = ranks.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy("model").orderBy("rank"))
    )
    return (
        ranks.filter(F.col("so_far") > budget)
        .groupBy("model")
        .agg(F.min("rank").alias("cut"))
    )
