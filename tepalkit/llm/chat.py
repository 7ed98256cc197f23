"""Render conversations as training text after a minimum-cost repair of their roles (see ``role_repair``).

Long conversations are never collected into a single row. They are split into segments, each segment is reduced to a
small cost matrix, and a tree reduction over the matrices determines the state at each segment boundary. Segments are
then repaired and rendered independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tepalkit.errors import InputError
from tepalkit.llm.documents import sanitize_text
from tepalkit.llm.role_repair import (
    ASSISTANT,
    END,
    ROLE_NAMES,
    START,
    STATES,
    UNKNOWN,
    RepairCosts,
    min_cost_state_path,
    min_plus_product,
    shortest_role_path,
)
from tepalkit.operators.joins import null_safe_join, lookup_join
from tepalkit.operators.ordering import add_row_index
from tepalkit.runtime import checkpoint

SEGMENT_TURNS = 256

_RENDERED = (
    "text string, roles array<string>, assistant_spans array<struct<start int, end int>>, "
    "merges int, relabels int, insertions int, cost int"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing turn delimiters, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Repair and render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) without dropping or changing any text.

    A valid conversation has an optional system turn, then alternates between user (or tool) and assistant, starting
    with the user and ending with the assistant. Returns one row per ``conv_id`` and ``segment`` of ``segment_turns``
    input turns; concatenating ``text`` in segment order gives the rendered conversation. Each row also has the
    ``roles`` of the turns it opens, the character ranges to train on (``assistant_spans``), counts of ``merges``,
    ``relabels`` and ``insertions``, and their ``cost``. Cost is minimized over the whole conversation, with
    deterministic tie-breaking.

    Turns are sorted by ``turn`` (nulls last), then role and text; duplicate rows are kept. Null text is treated as
    empty, and null or unknown roles are inferred. Rows with a null ``conv_id`` form one conversation. Extra columns
    are ignored, and empty input returns no rows.
    """
    if segment_turns < 2:
        raise InputError("a segment must hold at least two turns")
    role_map = F.create_map(
        *(F.lit(item) for pair in ROLE_NAMES.items() for item in pair)
    )
    role = F.coalesce(role_map[F.lower(F.trim("role"))], F.lit(UNKNOWN)).alias("role")
    sort_key = F.struct(
        F.isnull("turn").alias("unplaced"), "turn", role, sanitize_text()
    )
    df = turns.select("conv_id", sort_key.alias("turn"))

    long_conv_counts = checkpoint(
        df.groupBy("conv_id").count().where(F.col("count") > segment_turns)
    )
    df = lookup_join(df, long_conv_counts, ["conv_id"], "left")
    short_conv_turns = df.where("count IS NULL").withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    segments = _collect_turns(short_conv_turns).withColumns(
        {"first": F.lit(START), "last": F.lit(END)}
    )
    if max_turns := long_conv_counts.agg(F.max("count")).first()[0]:
        segments = segments.unionByName(
            _segment_long_conversations(
                df.where("count IS NOT NULL"), max_turns, costs, segment_turns
            )
        )

    arrow_type = to_arrow_type(StructType.fromDDL(_RENDERED))

    @F.arrow_udf(_RENDERED)
    def render(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        renderer = _Renderer(template, costs)
        for columns in batches:
            yield pa.array(
                [
                    renderer.render(*(value.as_py() for value in row))
                    for row in zip(*columns)
                ],
                arrow_type,
            )

    rendered = render("turns.role", "turns.text", "first", "last").alias("rendered")
    return segments.select("conv_id", "segment", rendered).select(
        "conv_id", "segment", "rendered.*"
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _segment_long_conversations(
    df: DataFrame, max_turns: int, costs: RepairCosts, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments of ``turns`` with their optimal ``first`` and ``last`` repair states."""
    indexed = add_row_index(df, ["conv_id", "turn"], "place")
    conv_offsets = checkpoint(
        indexed.groupBy("conv_id").agg(F.min("place").alias("origin"))
    )
    segment = F.expr(f"(place - origin) div {segment_turns}")
    indexed = lookup_join(indexed, conv_offsets, ["conv_id"]).withColumn(
        "segment", segment
    )
    roles = indexed.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn.role")))["role"].alias(
            "roles"
        ),
        F.expr("bool_or(place - origin + 1 = count)").alias("closes"),
    )
    transition_costs = F.lit(costs.steps().reshape(len(STATES), -1).tolist())
    roles_with_end = F.expr(f"if(closes, array_append(roles, {END}), roles)")
    matrix = _min_plus_product_column(
        F.transform(roles_with_end, lambda role: transition_costs[role])
    )
    segment_costs = checkpoint(
        roles.select("conv_id", "segment", matrix.alias("matrix"))
    )
    states = _boundary_states(
        segment_costs, math.ceil(max_turns / segment_turns), segment_turns
    )
    return null_safe_join(
        _collect_turns(indexed), checkpoint(states), ["conv_id", "segment"]
    )


def _boundary_states(
    segment_costs: DataFrame, max_segments: int, fan_out: int
) -> DataFrame:
    """Compute each segment's ``first`` and ``last`` state from up to ``max_segments`` matrices per conversation."""
    parts = F.sort_array(F.collect_list(F.struct("segment", "matrix"))).alias("parts")
    groups = segment_costs.groupBy(
        "conv_id", F.expr(f"segment div {fan_out}").alias("group")
    ).agg(parts)
    groups = groups.withColumnRenamed("group", "segment")
    if max_segments <= fan_out:
        groups = groups.withColumns({"first": F.lit(START), "last": F.lit(END)})
    else:
        group_costs = checkpoint(
            groups.select(
                "conv_id",
                "segment",
                _min_plus_product_column(F.col("parts.matrix")).alias("matrix"),
            )
        )
        groups = null_safe_join(
            groups,
            _boundary_states(group_costs, math.ceil(max_segments / fan_out), fan_out),
            ["conv_id", "segment"],
        )

    @F.udf("array<int>", useArrow=True)
    def find_state_path(matrices: list, first_state: int, last_state: int) -> list[int]:
        return min_cost_state_path(
            _reshape_cost_matrices(matrices), first_state, last_state
        )

    state_paths = groups.withColumn(
        "states", find_state_path("parts.matrix", "first", "last")
    )
    state_paths = state_paths.select(
        "conv_id", "states", F.posexplode("parts.segment").alias("place", "segment")
    )
    return state_paths.selectExpr(
        "conv_id", "segment", "states[place] AS first", "states[place + 1] AS last"
    )


def _reshape_cost_matrices(matrices: list) -> np.ndarray:
    return np.reshape(matrices, (-1, len(STATES), len(STATES)))


def _min_plus_product_column(matrices: Column) -> Column:
    return F.udf(
        lambda flat: min_plus_product(_reshape_cost_matrices(flat)).ravel().tolist(),
        "array<double>",
        useArrow=True,
    )(matrices)


class _Renderer:
    def __init__(self, template: ChatTemplate, costs: RepairCosts) -> None:
        self.template = template
        self.costs = costs
        self.steps = costs.steps()
        self.repair = lru_cache(1 << 12)(self._repair)

    def _repair(
        self, roles: tuple[int, ...], first_state: int, last_state: int
    ) -> tuple[list[tuple], int]:
        """Return each turn's (previous state, next state, roles to insert or None if merged) and the total cost."""
        roles = (*roles, END) if last_state == END else roles
        transitions = list(
            pairwise(
                min_cost_state_path(self.steps[list(roles)], first_state, last_state)
            )
        )
        cost = sum(self.steps[role][t] for role, t in zip(roles, transitions))
        return [
            (*t, None if self.costs.merges(*t) else shortest_role_path(*t))
            for t in transitions
        ], int(cost)

    def render(
        self, roles: list[int], texts: list[str], first_state: int, last_state: int
    ) -> dict:
        transitions, cost = self.repair(tuple(roles), first_state, last_state)
        fragments: list[tuple[str, bool]] = []
        output_roles: list[str] = []
        for (speaker, next_state, inserted_roles), text in zip(
            transitions, [*texts, ""]
        ):
            if inserted_roles is None:
                fragments.append((self.template.joint + text, speaker == ASSISTANT))
                continue
            for state in (*inserted_roles, next_state):
                if speaker != START:
                    fragments.append(
                        (
                            self.template.closing,
                            speaker == ASSISTANT and speaker not in inserted_roles,
                        )
                    )
                if (speaker := state) != END:
                    output_roles.append(STATES[speaker])
                    fragments.append(
                        (self.template.opening.format(role=STATES[speaker]), False)
                    )
            fragments.append((text, next_state == ASSISTANT))
        return {
            "text": "".join(text for text, _ in fragments),
            "roles": output_roles,
            "assistant_spans": _find_marked_spans(fragments),
            "merges": sum(
                inserted_roles is None for _, _, inserted_roles in transitions
            ),
            "relabels": sum(
                role != next_state
                for role, (_, next_state, _) in zip(roles, transitions)
            ),
            "insertions": sum(
                len(inserted_roles or ()) for _, _, inserted_roles in transitions
            ),
            "cost": cost,
        }


def _find_marked_spans(fragments: list[tuple[str, bool]]) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each run of marked fragments in the concatenated text."""
    spans, start = [], 0
    for is_marked, run in groupby(fragments, lambda fragment: fragment[1]):
        end = start + sum(len(text) for text, _ in run)
        if is_marked and end > start:
            spans.append((start, end))
        start = end
    return spans
