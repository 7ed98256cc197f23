"""Convert between uploaded text files and DataFrames of lines.

An upload is a file whose first line is its header. A large upload may be written in parallel chunks. Additional chunks
go to ``_pieces/upload=<name>/``, which file discovery ignores, and the header chunk is written last, to a visible
``upload=<name>/`` directory. Writing the header chunk commits the upload, so readers never see a partial one.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tepalkit.functions.numeric import constant_array
from tepalkit.operators.csv_lines import get_file_headers
from tepalkit.operators.joins import lookup_join
from tepalkit.runtime import checkpoint, default_settings, shuffle_partitions
from tepalkit.sources.files import list_names
from tepalkit.sources.text_files import append_lines

BYTE_ORDER_MARK = chr(0xFEFF)
LINE_END = "\n"
LINES_PER_CHUNK = 250_000
CHUNKS_DIR = "_pieces"
BUCKETS_PER_PARTITION = 8
OPEN_COST_BYTES = 256 << 10
LISTING_TASKS_PER_CORE = 4


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for reading many small uploads.

    By default Spark launches one listing task per file in a micro-batch and one read task per 32 small files,
    and each read task then writes tiny output files.
    """
    listing_parallelism = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    return default_settings(spark, settings)


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    line_end: str | None = None,
) -> DataFrame:
    """Read every line under ``paths`` with its source ``file`` and the byte offset of its input split.

    Without ``line_end``, LF, CRLF and CR are all treated as line separators.
    """
    text_df = reader.text(paths, lineSep=line_end, recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def reassemble_uploads(
    text_df: DataFrame, uploads_path: str, line_end: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and headers of the uploads in a ``scan_text`` result, keyed by the header chunk's ``file``."""
    first_splits_df = text_df.filter("split_start = 0").withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    headers_df = checkpoint(get_file_headers(first_splits_df, "file"))
    lines_df = text_df.select("file", "line")
    if not (
        chunked_uploads := list_names(
            text_df.sparkSession, f"{uploads_path}/{CHUNKS_DIR}"
        )
    ):
        return lines_df, headers_df

    header_files_df = headers_df.groupBy(_parent_name("file")).agg(
        F.min("file").alias("file")
    )
    header_files_df = checkpoint(
        header_files_df.filter(
            F.array_contains(constant_array(chunked_uploads), F.col("parent"))
        )
    )
    if not (
        chunk_dirs := [
            f"{uploads_path}/{CHUNKS_DIR}/{name}"
            for name, _ in header_files_df.collect()
        ]
    ):
        return lines_df, headers_df
    chunks_df = scan_text(text_df.sparkSession.read, chunk_dirs, line_end).select(
        _parent_name("file"), "line"
    )
    return (
        lines_df.union(
            lookup_join(chunks_df, header_files_df, ["parent"]).select("file", "line")
        ),
        headers_df,
    )


def write_uploads(
    lines_df: DataFrame, uploads_path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Append ``(file_id, line_no, line)`` rows to ``uploads_path`` as uploads, writing each line exactly once.

    Large uploads are hash-partitioned into chunks written by separate tasks. Header chunks are spread across bucket
    directories (``shelf``) so readers can list them in parallel.
    """
    file_stats_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"), F.count("*").alias("lines")
    )
    lines_df = lookup_join(lines_df, checkpoint(file_stats_df), ["file_id"])
    is_header = F.col("line_no") == F.col("header_no")
    # Readers strip one leading BOM per file, so double the header's BOM and never start another chunk with one.
    in_header_chunk = is_header | F.col("line").startswith(BYTE_ORDER_MARK)
    chunk_id = F.when(in_header_chunk, 0).otherwise(
        F.pmod(F.xxhash64("line_no"), F.ceil(F.col("lines") / lines_per_piece))
    )
    line = F.when(
        is_header, F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "$0$0")
    ).otherwise(F.col("line"))
    chunked_df = lines_df.select(
        F.col("file_id").alias("upload"),
        chunk_id.alias("piece"),
        "line_no",
        line.alias("line"),
    )
    num_partitions = shuffle_partitions(lines_df.sparkSession)

    def write_chunks(
        df: DataFrame, path: str, shuffle_keys: list[str], partition_cols: list[str]
    ) -> None:
        sorted_df = df.repartition(num_partitions, *shuffle_keys).sortWithinPartitions(
            *partition_cols, "line_no"
        )
        append_lines(sorted_df, path, partition_cols, LINE_END)

    write_chunks(
        chunked_df.filter("piece > 0"),
        f"{uploads_path}/{CHUNKS_DIR}",
        ["upload", "piece"],
        ["upload"],
    )
    bucket_id = F.pmod(F.xxhash64("upload"), BUCKETS_PER_PARTITION * num_partitions)
    header_chunks_df = chunked_df.filter("piece = 0").withColumn("shelf", bucket_id)
    write_chunks(header_chunks_df, uploads_path, ["shelf"], ["shelf", "upload"])


def upload_id(path_col: str) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``write_uploads``."""
    return F.substring_index(_parent_name(path_col), "=", -1).cast("bigint")


def _parent_name(path_col: str) -> Column:
    return F.split_part(path_col, F.lit("/"), F.lit(-2)).alias("parent")
