"""Tests for embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tepalkit.llm import embedding_dedup, queries, queries_sql
from tepalkit.llm.embedding_dedup import group_similar_embeddings
from tests.llm.corpus import connected_components, table
from tests.support import INF, NAN, add_file, assert_matches_sql, assert_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = connected_components(range(len(vectors)), lambda i, j: adjacency[i, j])
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "block_values"), [(3, 30), (4, 10_000), (32, 3000)]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, monkeypatch, dimensions, block_values
):
    rng = np.random.default_rng(dimensions)
    centers = rng.normal(size=(500, dimensions))
    clustered = (
        centers[rng.integers(0, 9, 500)] + rng.normal(size=(500, dimensions)) * 0.14
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centers,
                clustered,
                np.repeat(clustered[:2], 150, axis=0),
                3 * centers[:20],
            ]
        )
    )
    labels = rng.choice([0, 0, 0, 1, 2], len(vectors))

    original_close_blocks = embedding_dedup._close_blocks
    candidate_fractions = []

    def close_blocks_spy(sequence, num_blocks, grid):
        pairs_df = original_close_blocks(sequence, num_blocks, grid)
        candidate_fractions.append(
            pairs_df.count() / (num_blocks * (num_blocks + 1) / 2)
        )
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "_close_blocks", close_blocks_spy)
    embeddings_df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    assert_rows(
        group_similar_embeddings(embeddings_df, block_values=block_values),
        brute_force_dedup(vectors, labels),
    )
    assert dimensions > 3 or candidate_fractions[0] < 0.25


def test_classifies_near_threshold_pairs_correctly_in_large_block(spark):
    threshold_angle = np.arccos(0.98)
    angles = np.concatenate(
        [np.arange(700) * 1e-9, threshold_angle + (np.arange(700) + 0.5) * 1e-9]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(len(angles), int)
    embeddings_df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    assert_rows(
        group_similar_embeddings(embeddings_df), brute_force_dedup(vectors, labels)
    )


def test_isolates_invalid_vectors_and_groups_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [1.0, -INF],
    ]
    singletons = [
        (vector, 1) for vector in [*invalid_vectors, *invalid_vectors, [1.0, 1.0, 0.0]]
    ]
    singletons += [([1.0, 1.0], label) for label in (None, None, 2)]
    duplicates = [
        (100, [1.0, 1.0], 1),
        (100, [1.0, 1.0], 1),
        (101, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    result_df = group_similar_embeddings(
        table(
            spark,
            [(n, *row) for n, row in enumerate(singletons)] + duplicates,
            EMBEDDINGS_SCHEMA,
        )
    )
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (vec_id, 3, 100, vec_id == 100) for vec_id, _, _ in duplicates
    ]
    assert_rows(result_df, expected)


def test_compares_high_dimensional_vectors_on_all_dimensions(spark):
    prefix = [1.0] * 50_000
    vectors = [[*prefix, 0.0], [*prefix, 1.0], [*prefix, 500.0], [1.0, 2.0]]
    result_df = group_similar_embeddings(
        table(
            spark,
            [(n, vector, 0) for n, vector in enumerate(vectors)],
            EMBEDDINGS_SCHEMA,
        )
    )
    assert_rows(
        result_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(1)
    edge_cases = [None, [0.0] * 3, [1.0, NAN, 0.0], [1.0, None, 0.0], [1.0]]
    vectors = [*rng.normal(size=(200, 3)).tolist(), *edge_cases]
    add_file(
        tmp_path,
        "embeddings",
        [(n, vector, [0, 1, 1, None][n % 4]) for n, vector in enumerate(vectors)],
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, str(tmp_path)),
        tmp_path,
        queries_sql.EMBEDDING_GROUPS,
    )
