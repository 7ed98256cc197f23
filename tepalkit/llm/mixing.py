"""Interleave sources in proportion to target weights with Pfair scheduling, using only DataFrame functions.

Each source's documents are shuffled and concatenated into a stream, which is split into fixed-size blocks. Given a
share w of the total weight, a source's block k (zero-based) is released at slot floor(k / w) and due before slot
ceil((k + 1) / w). Each slot is assigned the released block with the earliest deadline. No deadline is ever missed
(Baruah et al., 1996), so after any number of slots each source is less than one block from its target.

Weights are integers, so the schedule repeats with a period equal to their sum. Only one period is computed
sequentially; each block's slot is then derived arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import constant_array
from tepalkit.llm.expressions import evaluate_once
from tepalkit.runtime import checkpoint, shuffle_partitions

BLOCK_SIZE = 4096
MAX_SOURCES = 1000
MAX_PERIOD = 20_000


def tempered_targets(
    documents: DataFrame,
    size: Column,
    exponent: float = 0.5,
    max_epochs: int = 1,
    resolution: int = 2000,
    named_sources: int = 200,
) -> tuple[dict[str | None, int], DataFrame]:
    """Return weights that sum to about ``resolution`` and a DataFrame with the budget (``amount``) per ``source``.

    The total corpus size is allocated in proportion to each source's size raised to ``exponent``, which downweights
    large sources. Each budget is capped at ``max_epochs`` epochs of its source. The weights only control interleaving:
    the ``named_sources`` largest sources get their own streams, and the rest share one with the null source, keyed by
    ``None`` and weighted by their combined budget.
    """
    source_sizes_df = checkpoint(
        documents.groupBy(_source().alias("source")).agg(
            F.sum(_clamp_size(size)).alias("size")
        )
    )
    # Use decimals so the sum does not depend on aggregation order.
    tempered_size = F.pow("size", F.lit(exponent)).cast("decimal(38, 12)")
    total_size, tempered_total = source_sizes_df.agg(
        F.sum("size"), F.sum(tempered_size)
    ).first()
    target_size = F.round(
        tempered_size.cast("double") * ((total_size or 0) / float(tempered_total or 1))
    )
    budgets_df = source_sizes_df.withColumn(
        "amount", F.least(_clamp_size(target_size), max_epochs * F.col("size"))
    )

    top_sources_df = (
        budgets_df.dropna().orderBy(F.desc("size"), "source").limit(named_sources)
    )
    stream_budgets = {row.source: row.amount for row in top_sources_df.collect()}
    total_budget = budgets_df.agg(F.sum("amount")).first()[0] or 0
    if remaining_budget := total_budget - sum(stream_budgets.values()):
        stream_budgets[None] = remaining_budget
    weights = {
        source: max(1, round(resolution * budget / total_budget))
        for source, budget in stream_budgets.items()
    }
    return weights, budgets_df.select("source", "amount")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, int],
    size: Column,
    length: int | DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule ``documents`` into a weighted mix of sources.

    ``documents`` must have ``doc_id`` and ``source`` columns. ``size`` is each document's size, e.g. in tokens.

    Returns one row per document piece in a block, with the input row as the ``document`` struct, its source's
    ``target_share``, the zero-based ``epoch``, ``block``, ``release``, ``deadline``, ``slot``, ``position`` in the
    mix, and ``piece_start`` and ``piece_size`` within the document. A very long document spans several blocks.

    Each source is read up to ``max_epochs`` times. By default the mix ends at the first slot whose source cannot fill
    it, so the target proportions hold throughout. An integer ``length`` sets the size of the mix, rounded up to whole
    blocks, and exhausted sources leave their slots empty.

    ``length`` may also be a DataFrame with one budget (``amount``) per ``source`` to mix. Each source then stops at its
    budget, however many slots that takes, and sources that share a weight are each spread evenly over their stream.

    The null source and sources missing from ``weights`` are treated as one source, weighted by the ``None`` key.
    Sources without a positive weight are excluded. A size that is null or below 1 counts as 1. Duplicate rows are all
    scheduled. Deadline ties are broken by source name, with ``None`` last. Empty input or weights return no rows.
    """
    sources = sorted(
        (name for name in weights if weights[name] > 0),
        key=lambda name: (name is None, name),
    )
    weight_gcd = math.gcd(*(weights[source] for source in sources))
    shares = [weights[source] // weight_gcd for source in sources]
    if len(shares) > MAX_SOURCES or sum(shares) > MAX_PERIOD:
        raise InputError(
            f"give at most {MAX_SOURCES} whole-number weights that add up to at most {MAX_PERIOD}"
        )
    schedule_df = F.broadcast(
        checkpoint(_build_edf_schedule(documents.sparkSession, shares))
    )
    share = constant_array(shares, "bigint")[F.col("stream")]

    def with_slots(blocks_df: DataFrame) -> DataFrame:
        joined_df = blocks_df.withColumn("turn", F.col("block") % share).join(
            schedule_df, ["stream", "turn"]
        )
        period_offset = F.call_function("div", F.col("block"), share) * sum(shares)
        return joined_df.withColumns(
            {
                name: period_offset + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )

    keyed_df = _with_shuffle_key(
        documents, _source_stream_index(weights, sources), size, seed
    )
    if isinstance(length, DataFrame):
        epochs_df = _truncate_to_budgets(keyed_df, length, max_epochs)
        in_mix = F.lit(True)
        if None in sources:
            is_shared = F.col("stream") == sources.index(None)
            epochs_df = epochs_df.filter(~is_shared).unionByName(
                _interleave_sources(epochs_df.filter(is_shared))
            )
    else:
        offsets_df = _range_offsets(keyed_df, ["stream"])
        if length is None:
            streams_df = documents.sparkSession.range(len(sources)).selectExpr(
                "int(id) AS stream"
            )
            streams_df = streams_df.join(
                offsets_df.select("stream", "total").distinct(), "stream", "left"
            )
            first_unfilled_df = streams_df.withColumn(
                "block", F.expr(f"coalesce(total, 0) * {max_epochs} div {block_size}")
            )
            num_slots = with_slots(first_unfilled_df).agg(F.min("slot")).first()[0] or 0
        else:
            num_slots = -(-length // block_size)
        epochs_df = _repeat_for_epochs(
            _with_start_offsets(keyed_df, offsets_df, ["stream"]), max_epochs
        )
        in_mix = F.col("slot") < num_slots

    block_ids = F.expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )
    pieces_df = epochs_df.withColumn("block", F.explode(block_ids))
    pieces_df = pieces_df.withColumn(
        "begin", F.greatest("start", F.col("block") * block_size)
    )
    mix_df = with_slots(pieces_df).filter(in_mix)
    return mix_df.withColumn(
        "target_share", F.col("part_of_stream") * share / sum(shares)
    ).selectExpr(
        "document",
        "target_share",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        f"slot * {block_size} + begin % {block_size} AS position",
        "begin - start AS piece_start",
        f"least(start + size, (block + 1) * {block_size}) - begin AS piece_size",
    )


def sort_in_mix_order(pieces_df: DataFrame) -> DataFrame:
    """Return the full documents in a mix with their original columns, sorted by start position."""
    return pieces_df.filter("piece_start = 0").orderBy("position").select("document.*")


def _clamp_size(size: Column) -> Column:
    return F.greatest(size.cast("bigint"), F.lit(1))


def _source() -> Column:
    return F.col("source").cast("string")


def _source_key() -> Column:
    """Build a unique, non-null join key per source, so an equi-join also matches the null source."""
    return F.coalesce(F.concat(F.lit("="), _source()), F.lit("")).alias("source_key")


def _source_stream_index(
    weights: Mapping[str | None, int], scheduled_sources: list[str | None]
) -> Column:
    """Return the index of each row's source in ``scheduled_sources``, or null if the source is excluded."""
    source_names = [name for name in weights if name is not None]
    stream_indices = [
        scheduled_sources.index(name) if name in scheduled_sources else None
        for name in (None, *source_names)
    ]
    source_position = F.array_position(constant_array(source_names), _source())
    return constant_array(stream_indices, "int")[F.coalesce(source_position, F.lit(0))]


def _with_shuffle_key(
    documents: DataFrame, stream: Column, size: Column, seed: int
) -> DataFrame:
    """Keep documents that have a ``stream`` and add the sort key ``draw``, a seeded hash of their id and size."""
    keyed_df = documents.select(
        F.struct("*").alias("document"),
        stream.alias("stream"),
        _source_key(),
        _clamp_size(size).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", _clamp_size(size)).alias("draw"),
    )
    return keyed_df.filter("stream IS NOT NULL")


def _with_range_bucket(df: DataFrame) -> DataFrame:
    range_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    return df.withColumn("range", F.shiftright("draw", 64 - range_bits))


def _range_offsets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each ``range`` bucket's offset (``before``) within its ``keys`` group, and the group's ``total`` size."""
    group_window = Window.partitionBy(*keys)
    sizes_df = (
        _with_range_bucket(df).groupBy(*keys, "range").agg(F.sum("size").alias("size"))
    )
    offset = F.sum("size").over(group_window.orderBy("range")) - F.col("size")
    return checkpoint(
        sizes_df.withColumns(
            {"before": offset, "total": F.sum("size").over(group_window)}
        ).drop("size")
    )


def _with_start_offsets(
    df: DataFrame, offsets_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join ``offsets_df`` and add each row's ``start`` offset within its ``keys`` group, ordered by ``draw``.

    A running total of sizes is computed per range bucket and shifted by the bucket's offset, so a large source is
    distributed across all tasks.
    """
    # Break ties between rows with the same id and size by content, so ordering is deterministic across task retries.
    content_hash = F.xxhash64(F.col("document").cast("string"))
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy("draw", content_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = _with_range_bucket(df).withColumn(
        "end", F.sum("size").over(running_window)
    )
    cumulative_df = cumulative_df.join(
        offsets_df.hint("shuffle_hash"), [*keys, "range"]
    )
    return cumulative_df.withColumn("start", F.expr("before + end - size")).drop(
        "range", "before", "end"
    )


def _repeat_for_epochs(df: DataFrame, max_epochs: int) -> DataFrame:
    """Repeat each row once per ``epoch``, concatenating each group's epochs into a dedicated stream."""
    epochs_df = df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    return epochs_df.withColumns(
        {"start": F.expr("start + epoch * total"), "part_of_stream": F.lit(1.0)}
    ).drop("total")


def _truncate_to_budgets(
    df: DataFrame, budgets_df: DataFrame, max_epochs: int
) -> DataFrame:
    """Repeat each source independently up to its ``amount``, truncating the document that exceeds the budget."""
    keys = ["stream", "source_key"]
    budgets_df = budgets_df.select(
        _source_key(), F.col("amount").cast("bigint").alias("amount")
    )
    offsets_df = _range_offsets(df, keys).join(budgets_df, "source_key")
    offsets_df = offsets_df.withColumn(
        "amount", F.least("amount", max_epochs * F.col("total"))
    )
    epochs_df = _repeat_for_epochs(
        _with_start_offsets(df, offsets_df, keys), max_epochs
    ).filter("start < amount")
    return epochs_df.withColumn("size", F.expr("least(size, amount - start)"))


def _interleave_sources(epochs_df: DataFrame) -> DataFrame:
    """Merge several sources into one stream, ordered by each document's relative position in its source's budget."""
    # Use a random offset within each document; otherwise every source's first document would cluster at the start.
    jittered_offset = (
        F.col("start")
        + F.col("size")
        * (F.pmod(F.xxhash64("draw", "source_key"), F.lit(1024)) + 0.5)
        / 1024
    )
    sort_key = ((jittered_offset / F.col("amount") - 0.5) * 2.0**63).cast("bigint")
    keyed_df = epochs_df.withColumn("draw", sort_key)
    interleaved_df = _with_start_offsets(
        keyed_df, _range_offsets(keyed_df, ["stream"]), ["stream"]
    )
    return interleaved_df.withColumn("part_of_stream", F.expr("amount / total")).drop(
        "total"
    )


def _build_edf_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Build one period of the earliest-deadline-first (EDF) schedule.

    Returns the ``release``, ``deadline`` and ``slot`` for each ``stream`` and ``turn``.
    """
    period = sum(shares)
    share_array = constant_array(shares, "int")

    def compute_slot_window(turn: Column, stream: Column) -> tuple[Column, Column]:
        return F.floor(turn * period / share_array[stream]), F.ceil(
            (turn + 1) * period / share_array[stream]
        )

    def build_candidate(turn: Column, stream: Column, slot: Column) -> Column:
        release, deadline = compute_slot_window(turn, stream)
        fields = (
            deadline.alias("deadline"),
            stream.alias("stream"),
            turn.alias("turn"),
            release.alias("release"),
        )
        return F.when(release <= slot, F.struct(*fields))

    def update_state(state: Column, selected: Column) -> Column:
        turns = F.transform(
            state["turns"],
            lambda turn, stream: turn + (stream == selected["stream"]).cast("int"),
        )
        return F.struct(
            turns.alias("turns"),
            F.array_append(state["winners"], selected).alias("winners"),
        )

    def fill_slot(state: Column, slot: Column) -> Column:
        earliest_due = F.array_min(
            F.transform(
                state["turns"], lambda turn, stream: build_candidate(turn, stream, slot)
            )
        )
        return evaluate_once(
            earliest_due, lambda selected: update_state(state, selected)
        )

    empty_assignments = F.array().cast(
        "array<struct<deadline bigint, stream int, turn int, release bigint>>"
    )
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(shares)).alias("turns"),
        empty_assignments.alias("winners"),
    )
    slots = F.slice(F.sequence(F.lit(0), F.lit(period)), 1, period)
    assignments = F.aggregate(slots, initial_state, fill_slot)["winners"]
    schedule_df = spark.range(1, numPartitions=1).select(
        F.posexplode(assignments).alias("slot", "winner")
    )
    return schedule_df.select("slot", "winner.*")
