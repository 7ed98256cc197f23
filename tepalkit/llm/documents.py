"""Shared helpers that corpus operators use to read, identify and filter documents.

A document table has an integer ``doc_id`` and a ``text`` column. Operators select only the columns they need and return
a narrow result table, so extra columns never cause name collisions. Ids may be null or duplicated, so results are keyed
by ``DOCUMENT_KEY``, a composite of the id and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

DOCUMENT_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def document_key() -> list[Column]:
    return [doc_id(), F.xxhash64("text").alias("text_hash")]


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, values other than 0 or 1, and conflicting labels."""
    parsed = labels.select(doc_id(), F.col(column).try_cast("double").alias("label"))
    averaged = (
        parsed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return checkpoint(
        averaged.filter("label IN (0, 1)").withColumn(
            "label", F.col("label").cast("int")
        )
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``results`` on the document key, nesting the input columns in a ``document`` struct.

    ``results`` must have at most one row per key and be stored or checkpointed.
    """
    keyed_documents = documents.select(*document_key(), F.struct("*").alias("document"))
    return lookup_join(keyed_documents, results, DOCUMENT_KEY, "left")


def drop_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` whose key appears in ``rejected``, preserving all columns."""
    rejected_keys = checkpoint(
        rejected.select(*DOCUMENT_KEY, F.lit(True).alias("rejected")).distinct()
    )
    return (
        join_document_results(documents, rejected_keys)
        .filter(F.col("rejected").isNull())
        .select("document.*")
    )
