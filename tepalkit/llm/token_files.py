"""Write a corpus as one compressed stream of token ids, and read it back.

The stream is split at document boundaries into independently encoded blocks (see ``range_coder``). Each block is a
Parquet row, so Spark handles file commits on any storage backend, including task retries, and reads in parallel:

- ``part``: the key of a stream segment written by one task; keys sort in stream order
- ``offset``: the block's token offset within its part
- ``doc_ids``, ``lengths``: the block's document ids and their token counts, including the end id
- ``n_ids``, ``block``: the block's token count and encoded bytes
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.llm.batches import sizes_to_offsets, broadcast_model, slice_text_batches
from tepalkit.llm.documents import doc_id, sanitize_text
from tepalkit.llm.range_coder import ID_LIMIT, decode_block, encode_block
from tepalkit.llm.tokenizing import TextEncoder
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint, default_settings

BLOCK_SCHEMA = "part string, offset bigint, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, block binary"
BLOCK_IDS = 1 << 20

# Keep batches small: each is buffered several times in transit to a worker, which also needs memory for the tokenizer.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Rows can be megabytes each. By default, Parquet would buffer 100 of them before its first page size check.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# A tokenized document: (part, document id, token ids).
_Document = tuple[str, int | None, np.ndarray]


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    keep_order: bool = False,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to the new directory ``path``.

    Documents are sorted by ``doc_id`` (nulls last), then by text hash. With ``keep_order``, documents read directly
    from files are instead ordered by file path and position within the file, which avoids a shuffle.

    Duplicate rows are preserved. A null or empty text produces only the end id. A block is flushed once it reaches
    ``block_ids`` ids; documents are never split, so a long one makes an oversized block. Empty input writes no blocks.
    """
    if not 0 <= end_id < ID_LIMIT or encoder.tokenizer.get_vocab_size() > ID_LIMIT:
        raise InputError(f"token ids must lie between 0 and {ID_LIMIT - 1}")
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for batch in slice_text_batches(batches):
            encoded = broadcast_encoder.value.encode(batch["text"])
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
            doc_tokens = np.split(
                np.insert(ids, offsets[1:], end_id),
                offsets[1:-1] + np.arange(1, len(batch)),
            )
            yield from zip(
                batch["part"].to_pylist(), batch["doc_id"].to_pylist(), doc_tokens
            )

    split_keys = _file_split_sort_keys(documents) if keep_order else []
    if not split_keys:
        documents = documents.select(doc_id(), "text").orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text")
        )
    part = F.concat_ws(" ", *split_keys, _zero_pad(F.spark_partition_id())).alias(
        "part"
    )
    ordered = documents.select(part, doc_id(), sanitize_text())
    blocks = ordered.mapInArrow(
        lambda batches: _encode_blocks(tokenize(batches), block_ids), BLOCK_SCHEMA
    )
    with default_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        blocks.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    broadcast_encoder.destroy()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify all blocks.

    Returns one row per document with ``doc_id``, ``start`` (its token offset in the stream), ``n_tokens``, and ``ids``
    as little-endian uint32. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    # This unpartitioned window processes only one row per part.
    offsets = parts.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
            "part_start"
        ),
    )
    joined = lookup_join(blocks, checkpoint(offsets), ["part"])
    joined = joined.selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "block"
    )
    return joined.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _file_split_sort_keys(documents: DataFrame) -> list[Column]:
    """Return string sort keys for file splits (part-99999 before part-100000), or [] if the input is not file-based."""
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return []
    return [
        _zero_pad(F.length(metadata["file_path"])),
        metadata["file_path"],
        _zero_pad(metadata["file_block_start"]),
    ]


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 15, "0")


def _group_into_blocks(
    documents: Iterable[_Document], block_ids: int
) -> Iterator[list[_Document]]:
    for _, part_documents in groupby(documents, itemgetter(0)):
        group, size = [], 0
        for document in part_documents:
            group.append(document)
            size += len(document[-1])
            if size >= block_ids:
                yield group
                group, size = [], 0
        if group:
            yield group


def _encode_blocks(
    documents: Iterable[_Document], block_ids: int
) -> Iterator[pa.RecordBatch]:
    part_offsets = Counter()
    for group in _group_into_blocks(documents, block_ids):
        (part, *_), doc_ids, doc_tokens = zip(*group)
        ids = np.concatenate(doc_tokens)
        yield pa.record_batch(
            {
                "part": [part],
                "offset": [part_offsets[part]],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(tokens) for tokens in doc_tokens]],
                "n_ids": [len(ids)],
                "block": [encode_block(ids)],
            }
        )
        part_offsets[part] += len(ids)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(decode_block(block.as_py())),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )
    pa.default_memory_pool().release_unused()
