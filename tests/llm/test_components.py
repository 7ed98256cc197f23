"""Tests for single-task and distributed connected components."""

from __future__ import annotations

from random import Random

import pytest

from tepalkit.llm.components import connected_components
from tepalkit.runtime import local_frame
from tests.support import assert_rows


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_labels_chain_star_and_clique_with_smallest_node(spark, links_per_task):
    nodes = Random(1).sample(range(-1000, 1000), 320)
    chain = nodes[:100]
    star = nodes[100:300]
    clique = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *((a, b) for a in clique for b in clique),
    ]
    result_df = connected_components(
        local_frame(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, clique)
            for node in component
            if node != min(component)
        ],
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(local_frame(spark, [], "a bigint, b bigint")).isEmpty()
