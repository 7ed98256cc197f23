"""Corpus pipeline: quality-filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Stage output is written to
the shared directory as Parquet and read back, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.llm.decontamination import find_benchmark_matches
from tepalkit.llm.documents import drop_documents
from tepalkit.llm.mixing import sort_in_mix_order, mix_sources, tempered_targets
from tepalkit.llm.quality import score_quality
from tepalkit.llm.queries import token_file_digest
from tepalkit.llm.simhash import drop_near_duplicates
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using ``source`` as the host and ``lang`` as the path."""
    scored = score_quality(
        docs,
        read_table(spark, sf_dir, "labels"),
        host=F.col("source"),
        path=F.col("lang"),
    )
    return drop_documents(docs, scored.filter("NOT keep"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to temperature-scaled character budgets and interleave sources without upsampling."""
    weights, budgets = tempered_targets(docs, F.length("text"))
    return sort_in_mix_order(mix_sources(docs, weights, F.length("text"), budgets))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokens_path: str | None = None
) -> DataFrame:
    """Write token files in mix order, then read them back and return each document's position and checksum."""
    return token_file_digest(docs, keep_order=True, path=tokens_path)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_id_output", encode),
]


def run(spark: SparkSession, sf_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Token files are written to a new directory at ``tokens_path``, or to the shared directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        options = {"tokens_path": tokens_path} if stage is encode else {}
        stage(spark, docs, sf_dir, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables_path",
        help="the folder that holds the tables documents, labels and benchmark",
    )
    parser.add_argument("tokens_path", help="a new folder for the token files")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.tables_path,
        arguments.tokens_path,
    )
