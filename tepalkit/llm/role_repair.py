"""Find the minimum-cost repair of a chat role sequence by dynamic programming over a state machine.

A state is the role of the current turn. Each turn is a matrix of transition costs, and a sequence of turns is their
(min, +) product. The product is associative, so segments of a conversation can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

STATES = ("start", "system", "user", "assistant", "tool", "end")
START, SYSTEM, USER, ASSISTANT, TOOL, END = range(len(STATES))
# Sentinel for a null or unrecognized role.
UNKNOWN = START

ROLE_NAMES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "model": ASSISTANT,
    "bot": ASSISTANT,
    "tool": TOOL,
    "function": TOOL,
}
LEGAL_SUCCESSORS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL, END),
    TOOL: (ASSISTANT,),
    END: (),
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs to merge a turn into the previous one, insert an empty turn, relabel a role, or fill in an unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    supply: int = 1

    def steps(self) -> np.ndarray:
        """Return transition costs indexed by ``[role, from_state, to_state]``. Role ``END`` ends the conversation."""
        costs = np.full((len(STATES),) * 3, np.inf)
        for role, from_state, to_state in np.ndindex(costs.shape):
            missing_roles = shortest_role_path(from_state, to_state)
            if (
                to_state == START
                or from_state == END
                or (role == END) != (to_state == END)
            ):
                continue
            role_cost = (
                0
                if role == to_state
                else self.supply if role == UNKNOWN else self.relabel
            )
            if self.merges(from_state, to_state):
                costs[role, from_state, to_state] = role_cost + self.merge
            elif missing_roles is not None:
                costs[role, from_state, to_state] = role_cost + self.insert * len(
                    missing_roles
                )
        return costs

    def merges(self, from_state: int, to_state: int) -> bool:
        """Return whether to merge a turn into the previous one instead of inserting empty turns between them."""
        missing_roles = shortest_role_path(from_state, to_state)
        return from_state == to_state and (
            missing_roles is None or self.merge <= self.insert * len(missing_roles)
        )


def shortest_role_path(from_state: int, to_state: int) -> list[int] | None:
    """Return the shortest list of intermediate roles between two states, or None if ``to_state`` is unreachable."""
    paths = [[from_state]]
    for path in paths:
        if to_state in LEGAL_SUCCESSORS[path[-1]]:
            return path[1:]
        paths.extend(
            [*path, state] for state in LEGAL_SUCCESSORS[path[-1]] if state not in path
        )
    return None


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states after applying all ``matrices`` in order."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


def min_cost_state_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost state path through ``matrices``, including endpoints. Break ties by ``STATES`` order."""
    costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        totals = costs[:, None] + matrix
        backpointers.append(totals.argmin(axis=0))
        costs = totals.min(axis=0)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
