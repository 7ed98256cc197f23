"""Tests for role repair (checked against brute force) and chat rendering. All chat turns are synthetic."""

from __future__ import annotations

import re
from itertools import groupby, product
from random import Random

import pytest

from tepalkit.llm import queries, role_repair
from tepalkit.llm.chat import ChatTemplate, format_conversations
from tepalkit.llm.role_repair import END, START, RepairCosts
from tepalkit.sources.tables import read_table
from tests.llm.corpus import VERY_LONG_TEXT, table
from tests.support import to_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+")
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
# One character per automaton state; the first represents an unknown role.
ROLE_CODES = "?suat"


def brute_force_cost(roles, costs):
    """Return the minimum repair cost over all valid role sequences and order-preserving turn alignments."""
    suffixes = [
        "".join(exchanges)
        for length in range(5)
        for exchanges in product(["ua", "ta"], repeat=length)
    ]
    targets = [prefix + suffix for prefix in ("ua", "sua") for suffix in suffixes]

    def min_alignment_cost(roles, target, is_open):
        if not roles:
            return costs.insert * (len(target) - is_open)
        if not target:
            return float("inf")
        role_cost = (
            0
            if roles[0] == target[0]
            else costs.supply if roles[0] == "?" else costs.relabel
        )
        assign_cost = (
            role_cost
            + costs.merge * is_open
            + min_alignment_cost(roles[1:], target, True)
        )
        return min(
            assign_cost,
            costs.insert * (not is_open) + min_alignment_cost(roles, target[1:], False),
        )

    return min(min_alignment_cost(roles, target, False) for target in targets)


def group_by_conversation(segments_df):
    rows = segments_df.orderBy("conv_id", "segment").collect()
    return {
        conv_id: list(segments)
        for conv_id, segments in groupby(rows, lambda row: row.conv_id)
    }


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=2, relabel=1),
        RepairCosts(merge=1, insert=9, relabel=3),
    ],
)
def test_repair_cost_is_minimal_for_all_short_sequences(costs):
    transition_costs = costs.steps()
    for roles in (
        roles for length in (1, 2, 3) for roles in product(ROLE_CODES, repeat=length)
    ):
        matrices = transition_costs[[*map(ROLE_CODES.index, roles), END]]
        states = role_repair.min_cost_state_path(matrices, START, END)
        path_cost = sum(
            matrix[from_state, to_state]
            for matrix, from_state, to_state in zip(matrices, states, states[1:])
        )
        assert (
            path_cost
            == role_repair.min_plus_product(matrices)[START, END]
            == brute_force_cost(roles, costs)
        )


def test_renders_each_repair_type(spark):
    cases = {
        "system user assistant tool assistant": (
            "[system:0][user:1][assistant:2][tool:3][assistant:4]",
            0,
            0,
            0,
            0,
        ),
        "user user assistant": ("[user:0+1][assistant:2]", 1, 0, 0, 2),
        "assistant user": ("[user:][assistant:0][user:1][assistant:]", 0, 0, 2, 6),
        "user assistant system assistant": (
            "[user:0][assistant:1][user:2][assistant:3]",
            0,
            1,
            0,
            4,
        ),
        "Human narrator": ("[user:0][assistant:1]", 0, 1, 0, 1),
    }
    rows = [
        (conv_id, n, role, str(n))
        for conv_id, roles in enumerate(cases)
        for n, role in enumerate(roles.split())
    ]
    result_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), BRACKET_TEMPLATE
    ).orderBy("conv_id")
    assert to_tuples(
        result_df.select("text", "merges", "relabels", "insertions", "cost")
    ) == list(cases.values())
    assistant_texts = [
        [row.text[start:end] for start, end in row.assistant_spans]
        for row in result_df.collect()
    ]
    assert assistant_texts == [["2]", "4]"], ["2]"], ["0]"], ["1]", "3]"], ["1]"]]


def test_segmenting_long_conversations_preserves_cost_and_text(spark):
    rng = Random(1)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    turn_counts = {None: 70, 1: 1, 2: 4, 3: 5, 4: 8, 5: 17}
    rows = [
        (conv_id, n * n, rng.choice(roles), str(n))
        for conv_id, num_turns in turn_counts.items()
        for n in range(num_turns)
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    unsegmented, segmented = (
        group_by_conversation(
            format_conversations(turns_df, BRACKET_TEMPLATE, segment_turns=size)
        )
        for size in (99, 4)
    )
    for conv_id, num_turns in turn_counts.items():
        text = "".join(segment.text for segment in segmented[conv_id])
        assert (
            len(segmented[conv_id]) == -(-num_turns // 4)
            and sum(segment.cost for segment in segmented[conv_id])
            == unsegmented[conv_id][0].cost
        )
        assert re.fullmatch(
            r"(\[[a-z]+:[0-9+]*\])+", text
        ) and VALID_ROLE_PATTERN.fullmatch("".join(re.findall(r"\[(.)", text)))
        assert re.findall("[0-9]+", text) == [str(n) for n in range(num_turns)]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, None, "last"),
        *((1, 0, "user", text) for text in "baa"),
        (2, 0, "user", None),
    ]
    result_df = format_conversations(
        table(spark, [*rows, (2, 1, "assistant", VERY_LONG_TEXT)], TURNS_SCHEMA),
        BRACKET_TEMPLATE,
    )
    expected = {
        1: "[user:a+a+b][assistant:last]",
        2: f"[user:][assistant:{VERY_LONG_TEXT}]",
    }
    assert dict(to_tuples(result_df.select("conv_id", "text"))) == expected
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_query_produces_valid_roles_for_all_sample_conversations(spark, small):
    conversations = group_by_conversation(queries.formatted_chats(spark, small))
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for (row,) in conversations.values()
    )
    assert all(
        turn.text in conversations[turn.conv_id][0].text
        for turn in read_table(spark, small, "conversations").collect()
    )
