"""Near-duplicate detection by SimHash, with a grid range join on segment popcounts.

A fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by one, so the
Manhattan distance between two embeddings is a lower bound on the fingerprints' Hamming distance. Two points within
Manhattan distance d share a grid cell within d/2 of each, so an equi-join on those cells finds every candidate pair.
Candidates are then filtered by exact Hamming distance.

Cells span all 32 dimensions, so unrelated fingerprints rarely collide (about two pairs in 10^11), and a large cluster
of near-duplicates spreads over as many cells as it has fingerprints. Fingerprints are deduplicated before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.llm.components import min_per_component
from tepalkit.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    join_document_results,
)
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_SHINGLES_PER_VOTE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text as the bitwise strict majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles are counted each time. A
    text shorter than ``shingle_words`` forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_PER_VOTE), "<u8")).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += chunk.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs ``first < second`` within Hamming distance ``max_distance``.

    Each fingerprint explodes to about 50 cells for distances of 1 or 2, and about 1,100 for 3 or 4.
    """
    if not 0 <= max_distance <= 4:
        raise InputError("the bit distance must lie between 0 and 4")
    left = _explode_neighbour_cells(fingerprints, max_distance // 2).withColumnRenamed(
        "fingerprint", "first"
    )
    right = _explode_neighbour_cells(
        fingerprints, (max_distance + 1) // 2
    ).withColumnRenamed("fingerprint", "second")
    candidates = left.join(right.hint("merge"), "cell").filter("first < second")
    return (
        candidates.filter(F.expr("bit_count(first ^ second)") <= max_distance)
        .select("first", "second")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the document key, ``fingerprint``, ``component_id`` (the group's smallest id) and
    ``kept``, which marks the group's smallest key. Null and empty texts have fingerprint zero and are matched normally.
    Null ids sort last, so ``component_id`` is null only if all ids in the group are null. Rows with the same id and
    text get the same result. Texts are never truncated, and empty input returns no rows.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield batch.select(list(DOCUMENT_KEY)).append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    texts = documents.select(*document_key(), sanitize_text())
    hashed = checkpoint(
        texts.mapInArrow(
            compute_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
        )
    )
    hashed = hashed.withColumn(
        "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    )
    nodes = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min("rank").alias("first"), F.count("*").alias("rows")
        )
    )

    edges = find_similar_fingerprints(nodes.select("fingerprint"), max_distance)
    components = min_per_component(
        nodes.withColumnRenamed("fingerprint", "node"), edges, "first"
    )
    exact_matches = nodes.filter("rows > 1").select("fingerprint", "first")
    min_ranks = checkpoint(
        exact_matches.union(components)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("leader"))
    )
    min_rank = F.coalesce("leader", "rank")
    return lookup_join(hashed, min_ranks, ["fingerprint"], "left").select(
        *DOCUMENT_KEY,
        "fingerprint",
        min_rank["doc_id"].alias("component_id"),
        (min_rank == F.col("rank")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    If several rows share the kept id and text, the smallest JSON string breaks the tie; only those rows are shuffled.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = checkpoint(
        groups.groupBy(*DOCUMENT_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    joined = join_document_results(documents, duplicate_keys)
    unique_rows = joined.filter(F.col("kept").isNull()).select("document.*")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_rows
    deduped = (
        joined.filter("kept")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("document", F.to_json("document")).alias("one"))
    )
    return unique_rows.union(deduped.select("one.*"))


def _popcount_embedding(value: Column) -> Column:
    """Replace each two-bit segment with its popcount."""
    low = value.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(value, 1).bitwiseAND(_LOW_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _explode_neighbour_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint to one row per grid ``cell`` within Manhattan distance ``radius`` of its embedding."""
    new_cell = "(cell & ~shiftleft(3L, 2 * segment)) | shiftleft(count, 2 * segment)"
    counts = (
        "if((shiftrightunsigned(cell, 2 * segment) & 3) = 1, array(0L, 2L), array(1L))"
    )
    adjacent = f"flatten(transform(sequence(0, {_SEGMENTS - 1}), segment -> transform({counts}, count -> {new_cell})))"
    df = fingerprints.select(
        "fingerprint", F.array(_popcount_embedding(F.col("fingerprint"))).alias("cells")
    )
    for _ in range(radius):
        df = df.withColumn(
            "cells",
            F.expr(
                f"array_union(cells, flatten(transform(cells, cell -> {adjacent})))"
            ),
        )
    return df.select("fingerprint", F.explode_outer("cells").alias("cell"))
