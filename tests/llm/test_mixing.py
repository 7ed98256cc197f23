"""Tests that source mixing matches a sequential scheduler and deviates from its targets by less than one block."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tepalkit import InputError
from tepalkit.llm import queries
from tepalkit.llm.mixing import sort_in_mix_order, mix_sources, tempered_targets
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import assert_rows, get_executed_plan, session_settings, to_tuples


def sequential_schedule(weights, num_slots):
    period = sum(weights.values())
    block_counts = Counter()
    schedule = []
    sources = sorted(
        filter(weights.get, weights), key=lambda source: (source is None, source)
    )
    for slot in range(num_slots):
        released = [
            source
            for source in sources
            if block_counts[source] * period // weights[source] <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: -(
                    -(block_counts[source] + 1) * period // weights[source]
                ),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


def flatten_pieces(pieces_df):
    return (
        pieces_df.select("document.doc_id", "document.source", "*")
        .drop("document")
        .orderBy("position")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    sources = ["hot"] * 6 + ["b", "c", "d", None, "unnamed"]
    rows = [
        (n, "x" * rng.choice([1, 7, 30, 260]), None, rng.choice(sources))
        for n in range(900)
    ]
    return make_documents(spark, rows)


@pytest.mark.parametrize(
    "weights",
    [{"hot": 13, "b": 1, "c": 1, "d": 0, None: 1}, {"hot": 20, "b": 50, "c": 30}],
)
def test_full_blocks_follow_earliest_deadline_first_with_deviation_under_one_block(
    corpus, weights
):
    pieces = flatten_pieces(
        mix_sources(corpus, weights, F.length("text"), block_size=50, max_epochs=2)
    ).collect()
    assert all(
        piece.position + piece.piece_size == next_piece.position
        for piece, next_piece in zip(pieces, pieces[1:])
    )
    assert all(piece.release <= piece.slot < piece.deadline for piece in pieces)
    assert len(
        {(piece.doc_id, piece.epoch, piece.piece_start) for piece in pieces}
    ) == len(pieces)
    assert ("unnamed" in {piece.source for piece in pieces}) == (None in weights)
    schedule = list(
        {
            piece.slot: piece.source if piece.source in weights else None
            for piece in pieces
        }.values()
    )
    assert len(schedule) > 300 and schedule == sequential_schedule(
        weights, len(schedule)
    )
    for num_slots in range(len(schedule)):
        block_counts = Counter(schedule[:num_slots])
        assert all(
            abs(block_counts[source] - num_slots * weight / sum(weights.values())) < 1
            for source, weight in weights.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus):
    def run_mix(df, seed=0):
        return to_tuples(
            flatten_pieces(
                mix_sources(
                    df, {"hot": 2, "b": 1}, F.length("text"), block_size=50, seed=seed
                )
            )
        )

    baseline = run_mix(corpus)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert run_mix(corpus.repartition(5)) == baseline != run_mix(corpus, seed=1)


def test_temperature_sampling_downsamples_large_sources_and_caps_epochs(spark):
    corpus_df = make_documents(
        spark,
        [
            (1, "x" * 900, None, "large"),
            (2, "x" * 60, None, None),
            (3, "x" * 40, None, "small"),
        ],
    )
    compute_targets = partial(
        tempered_targets, corpus_df, F.length("text"), named_sources=1
    )
    # The square roots of the sizes are 30, 7.746 and 6.325, so each is scaled by 22.691 to total 1,000 characters.
    weights, quotas_df = compute_targets(max_epochs=9, resolution=100)
    assert (weights, dict(quotas_df.collect())) == (
        {"large": 68, None: 32},
        {"large": 681, None: 176, "small": 144},
    )
    weights, quotas_df = compute_targets(resolution=85)
    assert (weights, dict(quotas_df.collect())) == (
        {"large": 74, None: 11},
        {"large": 681, None: 60, "small": 40},
    )


def test_many_equal_sized_sources_retain_all_documents(spark):
    corpus_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "string(id % 1000) AS source"
    )
    weights, quotas_df = tempered_targets(corpus_df, F.lit(1000))
    result_rows = sort_in_mix_order(
        mix_sources(corpus_df, weights, F.lit(1000), quotas_df)
    ).collect()
    assert len(result_rows) == len(set(result_rows)) == 10_000


def test_small_source_is_fully_retained_when_weight_rounds_down(spark):
    corpus_df = spark.range(20_014).selectExpr(
        "id AS doc_id", "if(id < 14, 'small', 'large') AS source"
    )
    weights, quotas_df = tempered_targets(corpus_df, F.lit(4096))
    counts_df = (
        sort_in_mix_order(mix_sources(corpus_df, weights, F.lit(4096), quotas_df))
        .groupBy("source")
        .count()
    )
    # Before rounding, the small source's weight is 1.43 and the large source's quota is 19,498.1 documents.
    assert weights == {"large": 1999, "small": 1} and dict(counts_df.collect()) == {
        "large": 19_499,
        "small": 14,
    }


def test_sources_sharing_a_stream_meet_quotas_and_interleave_evenly(spark):
    doc_counts = {"a": 900, "b": 800, "c": 100, "": 30, None: 10, "d": 1}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    corpus_df = make_documents(
        spark, [(n, "x" * 10, None, source) for n, source in enumerate(sources)]
    )
    size_col = F.length("text")
    weights, quotas_df = tempered_targets(
        corpus_df, size_col, max_epochs=2, named_sources=1
    )
    pieces = flatten_pieces(
        mix_sources(
            corpus_df, weights, size_col, quotas_df, block_size=50, max_epochs=2
        )
    ).collect()
    assert all(
        piece.position + piece.piece_size <= next_piece.position
        for piece, next_piece in zip(pieces, pieces[1:])
    )
    assert len(
        {(piece.doc_id, piece.epoch, piece.piece_start) for piece in pieces}
    ) == len(pieces)

    scale = 10 * len(sources) / sum(count**0.5 for count in doc_counts.values())
    expected = {
        source: min(round(scale * count**0.5), 20 * count)
        for source, count in doc_counts.items()
    }
    cumulative_sizes = Counter()
    for piece in pieces:
        cumulative_sizes[piece.source] += piece.piece_size
        assert piece.target_share == pytest.approx(
            expected[piece.source] / sum(expected.values()), rel=1e-3
        )
        assert (
            abs(
                cumulative_sizes[piece.source]
                - piece.target_share * cumulative_sizes.total()
            )
            < 60
        )
    assert cumulative_sizes == expected


def test_schedules_all_edge_case_rows_and_preserves_columns(spark):
    corpus_df = make_documents(spark, make_edge_case_rows())
    weights, quotas_df = tempered_targets(corpus_df, F.length("text"))
    assert_rows(
        sort_in_mix_order(mix_sources(corpus_df, weights, F.length("text"), quotas_df)),
        to_tuples(corpus_df),
    )


def test_empty_mix_returns_no_rows_and_overly_granular_weights_are_rejected(
    spark, corpus
):
    size_col = F.length("text")
    weights, quotas_df = tempered_targets(make_documents(spark, []), size_col)
    assert (
        weights == {}
        and quotas_df.isEmpty()
        and mix_sources(
            make_documents(spark, []), weights, size_col, quotas_df
        ).isEmpty()
    )
    assert (
        mix_sources(make_documents(spark, []), {"a": 1}, size_col).isEmpty()
        and mix_sources(corpus, {"b": 0}, size_col).isEmpty()
    )
    with pytest.raises(InputError, match="whole-number weights"):
        mix_sources(corpus, {"a": 1, "b": 10**6}, size_col)


def test_query_plan_has_no_python_udfs_or_single_partition_stages(spark, small):
    result_df = queries.source_mix(spark, small)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(result_df),
    )
    assert (
        result_df.groupBy("slot")
        .agg(F.count_distinct("source").alias("sources"))
        .agg(F.max("sources"))
        .first()[0]
        == 1
    )
