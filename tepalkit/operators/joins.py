"""Join a lookup table to a large table whose join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.runtime import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
HASH_ENTRY_BYTES = 64
ROWS_PER_SALT = 100_000
# Each hot key takes 16 bytes: its hash and its salt count.
MAX_FREQUENT_KEYS = MAX_BROADCAST_BYTES // 16


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per key. Null keys match.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling ``rows``.
    Otherwise, hot keys are salted to spread their rows over several tasks. The lookup is evaluated
    more than once, so it should be cheap to compute, materialised or checkpointed.
    """
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return null_safe_join(rows, F.broadcast(lookup_df), join_keys, how)
    return _salted_join(rows, lookup_df, join_keys, how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size conservatively as each row's string length, plus 8 bytes per field and a hash table entry."""
    row_size = (
        F.octet_length(F.struct("*").cast("string"))
        + 8 * len(rows.columns)
        + HASH_ENTRY_BYTES
    )
    return rows.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    counts_df = checkpoint(
        rows.groupBy(key_hash).count().filter(F.col("count") > ROWS_PER_SALT)
    )
    # Scale the threshold with the table size so the list of hot keys stays small enough to broadcast.
    threshold = max(
        ROWS_PER_SALT,
        (counts_df.agg(F.sum("count")).first()[0] or 0) // MAX_FREQUENT_KEYS,
    )
    hot_keys_df = counts_df.select(
        "_key_hash", F.ceil(F.col("count") / threshold).alias("_salts")
    ).filter("_salts > 1")

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.fillna({"_salts": 1}).drop("_key_hash")

    # Cast rows to strings before hashing, since Spark cannot hash map columns.
    salt = F.pmod(F.xxhash64(F.struct(*rows.columns).cast("string")), "_salts")
    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.when(F.col("_salts") > 1, salt).otherwise(0)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return null_safe_join(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts"),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")
