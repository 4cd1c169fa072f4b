"""Edit operations that repair the role order of a conversation's turns, modeled as trellis arcs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from demandcast.llm.kernels.trellis import Arcs, Trellis

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


@dataclass(frozen=True)
class RepairRules:
    """A state machine of valid role sequences, and the cost of each edit.

    Attributes:
        moves: The transitions of each state, from role initial to next state. State 0 is the start state.
        complete: The accepting states, in which a conversation may end.
        roles: The roles that can be assigned to an existing or inserted turn.
        truncated: The additional cost of retaining a truncated turn.
    """

    moves: tuple[Mapping[str, int], ...] = (
        {"s": 1, "u": 2},
        {"u": 2},
        {"a": 3},
        {"u": 2},
    )
    complete: tuple[int, ...] = (0, 3)
    roles: tuple[str, ...] = ("user", "assistant")
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if 0 not in self.complete:
            raise ValueError(
                "the empty conversation must be legal, so that every conversation has a repair"
            )
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )

    def exits(self, states: np.ndarray) -> np.ndarray:
        """Return a mask of allowed exit states per input: that state only, or all accepting states if it is negative."""
        all_states = np.arange(len(self.moves))
        return np.where(
            states[:, None] < 0,
            np.isin(all_states, self.complete),
            states[:, None] == all_states,
        )


class EditTable(NamedTuple):
    """All edits for all states, with their operation letter and the assigned role (or role initial, for Keep)."""

    arcs: Arcs
    letter: np.ndarray
    role: np.ndarray
    cost: np.ndarray

    @classmethod
    def under(cls, rules: RepairRules) -> EditTable:
        """Build the table of Delete, Insert, Keep and Rerole edits allowed by ``rules``."""
        edits = []
        for state, transitions in enumerate(rules.moves):
            allowed_roles = [role for role in rules.roles if role[0] in transitions]
            edits.append((state, state, 1, "D", "", rules.delete))
            edits += [
                (state, transitions[role[0]], 0, "I", role, rules.insert)
                for role in allowed_roles
            ]
            edits += [
                (state, target, 1, "K", initial, 0)
                for initial, target in transitions.items()
            ]
            edits += [
                (state, transitions[role[0]], 1, "R", role, rules.rerole)
                for role in allowed_roles
            ]
        source, target, advances, letter, role, cost = map(np.array, zip(*edits))
        return cls(Arcs(source, target, advances), letter, role, cost.astype(float))

    @property
    def codes(self) -> np.ndarray:
        """The ASCII codes of the operation letters, which define the tie-breaking order."""
        return self.letter.astype("S1").view(np.uint8)


def build_edit_trellis(
    rules: RepairRules,
    role_initials: np.ndarray,
    faults: np.ndarray,
    offsets: np.ndarray,
    is_last_segment: np.ndarray,
    exit_states: np.ndarray,
) -> Trellis:
    """Build a trellis with one position per turn, plus an end position for each segment delimited by ``offsets``.

    Insertions go before the turn at their position, so an end position allows them only in a conversation's last segment.
    """
    edits = EditTable.under(rules)
    fault = faults[:, None]
    retains_turn = np.isin(edits.letter, ["K", "R"])
    cost = edits.cost + rules.truncated * (retains_turn & (fault == TRUNCATED))
    cost[retains_turn & ((fault == BLANK) | (fault == DUPLICATE))] = np.inf
    cost[(edits.letter == "K") & (role_initials[:, None] != edits.role)] = np.inf
    end_cost = np.where(
        is_last_segment[:, None] & (edits.letter == "I"), edits.cost, np.inf
    )
    cost = np.insert(cost, offsets[1:], end_cost, axis=0)
    label = np.broadcast_to(edits.codes.astype(np.int64), cost.shape)
    return Trellis(
        edits.arcs,
        cost,
        label,
        offsets + np.arange(len(offsets)),
        rules.exits(exit_states),
    )
