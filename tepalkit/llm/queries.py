"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.llm.chat import format_conversations
from tepalkit.llm.decontamination import flag_contamination
from tepalkit.llm.embedding_dedup import group_similar_embeddings
from tepalkit.llm.language_id import LanguageIdentifier
from tepalkit.llm.licenses import scan_licenses
from tepalkit.llm.mixing import mix_sources, tempered_targets
from tepalkit.llm.quality import score_quality
from tepalkit.llm.simhash import near_duplicate_groups
from tepalkit.llm.token_files import read_token_files, write_token_files
from tepalkit.llm.tokenizing import WordCachingEncoder
from tepalkit.llm.toxicity import score_toxicity
from tepalkit.runtime import checkpoint, new_work_dir
from tepalkit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
TOXIC_SCORE = 0.7
MIX_EPOCHS = 2


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the positions where the three base phrases match."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_matches)) AS n_base",
        "bigint(array_min(base_matches.first_word)) AS first_word",
        "bigint(array_max(base_matches.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base_matches.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base_matches.label, labels)), ',') AS labels",
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality scores and a keep flag. Documents have no URL, so source and language serve as host and path."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(documents, labels, host=F.col("source"), path=F.col("lang"))
    return scored.select(
        "doc_id", "keep", "score", "text_score", "host_quality", "path_quality"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(documents, labels.filter(~held_out))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
        F.to_json("evidence").alias("evidence"),
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text and report the repairs that made its role sequence valid."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files in id order and return each document's offset, length and checksum."""
    return token_file_digest(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mix of document chunks, downsampling large sources and upsampling small ones."""
    documents = read_table(spark, sf_dir, "documents")
    doc_sizes = checkpoint(
        documents.select("doc_id", "source", F.length("text").alias("characters"))
    )
    weights, targets = tempered_targets(
        doc_sizes, F.col("characters"), max_epochs=MIX_EPOCHS
    )
    chunks = mix_sources(
        doc_sizes, weights, F.col("characters"), targets, max_epochs=MIX_EPOCHS
    )
    return chunks.select("document.doc_id", "document.source", "*").drop("document")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity within each label."""
    return group_similar_embeddings(read_table(spark, sf_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "array_join(item_ids, ',') AS items", "overlap"
    )


QUERIES = (
    license_scan,
    quality_scores,
    language_predictions,
    toxicity_scores,
    formatted_chats,
    simhash_groups,
    token_stream,
    source_mix,
    embedding_duplicates,
    benchmark_leaks,
)


def token_file_digest(
    documents: DataFrame,
    keep_order: bool = False,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum.

    ``path`` defaults to a new location in the shared work directory.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    path = path or new_work_dir(documents.sparkSession, "tokens")
    encoder = WordCachingEncoder(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    write_token_files(documents, path, encoder, END_ID, keep_order)
    decoded = read_token_files(documents.sparkSession, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
