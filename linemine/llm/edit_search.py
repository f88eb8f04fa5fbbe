"""Find the minimum-cost edits that make turns alternate, using depth-first branch-and-bound.

A conversation is well formed if its roles match ``(s?(ua)+)?``. Each *step* represents a turn or a
sequence of turns and defines *moves* between the states of that pattern's state machine. A repair
selects one move per step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = STATES = range(5)

# The next state for each state and role. Inserts and role changes use a state's first listed role.
TRANSITIONS = {
    START: {"user": AFTER_USER, "system": AFTER_SYSTEM},
    AFTER_SYSTEM: {"user": AFTER_USER},
    AFTER_USER: {"assistant": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"user": AFTER_USER},
}

# A turn's kind is the first letter of its role (FOREIGN if unknown), uppercased if truncated.
FOREIGN, UNUSABLE, CLOSING = "x", "-", "$"

Move = tuple[str, int, int]
"""An ``(audit, cost, next state)`` tuple."""
Step = Sequence[Sequence[Move]]
"""The moves from each state, sorted by audit. No audit is a prefix of another."""


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit must cost at least 1, and the surcharge at least 0"
            )

    def _moves(self, kind: str, state: int) -> list[Move]:
        """Return the moves from ``state`` for a turn of the given kind, sorted by audit.

        Except at the end of a conversation, a turn is inserted only directly before a retained
        turn, because that position gives the lexicographically smallest audit.
        """
        if state == END:
            return []
        if kind == CLOSING:
            n_missing = {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(state, 0)
            return [("I" * n_missing, n_missing * self.insert, END)]
        moves = [("D", self.delete, state)]
        for insert_prefix in ("", "I") if kind != UNUSABLE else ():
            cost = len(insert_prefix) * self.insert + kind.isupper() * self.truncated
            next_states = [
                next_state
                for role, next_state in TRANSITIONS[state].items()
                if role[0] == kind.lower()
            ]
            moves += [
                (insert_prefix + "K", cost, next_state) for next_state in next_states
            ]
            state = next(iter(TRANSITIONS[state].values()))
            moves.append((insert_prefix + "R", cost + self.rerole, state))
        return sorted(moves)

    def steps(self) -> dict[str, Step]:
        """Return the step for each kind of turn and for the end of a conversation."""
        role_codes = "sua" + FOREIGN
        kinds = role_codes + role_codes.upper() + UNUSABLE + CLOSING
        return {kind: [self._moves(kind, state) for state in STATES] for kind in kinds}


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the cost of each suffix of ``steps``.

    The bound relaxes the problem by letting each step, or pair of steps, start in any state.
    """
    bounds, next_min_costs = [0] * (len(steps) + 2), [0] * len(STATES)
    for index in reversed(range(len(steps))):
        min_costs = [
            min((move[1] for move in moves), default=math.inf) for moves in steps[index]
        ]
        min_pair_cost = min(
            cost + next_min_costs[next_state]
            for moves in steps[index]
            for _, cost, next_state in moves
        )
        bounds[index] = max(
            min(min_costs) + bounds[index + 1], min_pair_cost + bounds[index + 2]
        )
        next_min_costs = min_costs
    return bounds


def _greedy_upper_bound(steps: Sequence[Step], entry: int, goal: int) -> float:
    """Return the cost of always taking the cheapest move that can still reach the goal."""
    feasible_states = [{goal}]
    for step in reversed(steps):
        feasible_states.append(
            {
                source
                for source in STATES
                if any(move[2] in feasible_states[-1] for move in step[source])
            }
        )
    if entry not in feasible_states.pop():
        return math.inf
    total, state = 0, entry
    for step, allowed in zip(steps, reversed(feasible_states)):
        cost, state = min(
            (cost, next_state)
            for _, cost, next_state in step[state]
            if next_state in allowed
        )
        total += cost
    return total


def find_min_cost_path(
    steps: Sequence[Step], entry: int, goal: int
) -> tuple[int, str, tuple] | None:
    """Return the minimum ``(cost, audit, states)`` from ``entry`` to ``goal``, or None if unreachable.

    A prefix is pruned if its lower bound cannot beat the incumbent, or if a better prefix has
    reached the same step and state. Prefixes are popped in audit order, so a node is expanded again
    only at a lower cost and ties cause no extra work.
    """
    upper_bound = _greedy_upper_bound(steps, entry, goal)
    if upper_bound == math.inf:
        return None
    lower_bounds = suffix_lower_bounds(steps)
    best_prefix = {}
    incumbent = (upper_bound + 1, "")
    stack = [(0, "", (entry,))]
    while stack:
        cost, audit, states = prefix = stack.pop()
        index, state = node = len(states) - 1, states[-1]
        if (cost + lower_bounds[index], audit) >= incumbent[:2]:
            continue
        if node in best_prefix and best_prefix[node] <= (cost, audit):
            continue
        best_prefix[node] = cost, audit
        if index < len(steps):
            for edits, move_cost, next_state in reversed(steps[index][state]):
                stack.append((cost + move_cost, audit + edits, (*states, next_state)))
        elif state == goal:
            incumbent = prefix
    return incumbent


def compose_steps(steps: Sequence[Step]) -> Step:
    """Combine steps into one whose moves are the minimum-cost paths between each pair of states.

    Each audit is replaced by its single-digit rank, which preserves the sort order.
    """
    paths_by_state = [[] for _ in STATES]
    for entry, goal in product(STATES, STATES):
        if best_path := find_min_cost_path(steps, entry, goal):
            paths_by_state[entry].append((best_path[1], best_path[0], goal))
    return [
        [(str(rank), *path[1:]) for rank, path in enumerate(sorted(paths))]
        for paths in paths_by_state
    ]
