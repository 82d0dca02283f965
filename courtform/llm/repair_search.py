"""Find the minimum-cost edits that repair a conversation segment, using depth-first branch and bound.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
This is modeled as a state machine with four states. Each search step, such as a single row, defines the
moves available from each state, and a search node is a state between two steps.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Row statuses: intact, truncated, or unusable (must be deleted).
SOUND, TRUNCATED, UNUSABLE = "+", "~", "-"
# Role code for anything other than system, user or assistant.
OTHER_ROLE = "?"

# Lower bounds track the state within windows of this many steps, but not across windows.
_LOOKAHEAD = 8
_UNKNOWN = (math.inf, "")
_MAX_AUDIT_SENTINEL = "~"


class Costs(NamedTuple):
    """The cost of each edit and the penalty for keeping a truncated row. All values are positive integers."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    """A state transition for one step. Among moves from the same state, no ``label`` is a prefix of another."""

    label: str
    after: int
    cost: int


Step = Sequence[Sequence[Move]]


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def build_row_steps(costs: Costs) -> dict[str, Step]:
    """Build the step for each row type, keyed by role code (the role's initial) and status.

    Insertions only occur before a retained row or at the end, since "DI" costs the same as "ID" and sorts
    first. Two insertions before a row would only return to the same state.
    """

    def build_moves(role_code: str, status: str, state: int) -> list[Move]:
        deletion = Move("D", state, costs.delete)
        if status == UNUSABLE:
            return [deletion]
        penalty = costs.truncated if status == TRUNCATED else 0
        moves = (
            [deletion, Move("K", AFTER_SYSTEM, penalty)]
            if (role_code, state) == ("s", START)
            else [deletion]
        )
        for insert_label, next_state in (
            ("", _next_state(state)),
            ("I", _next_state(_next_state(state))),
        ):
            label, cost = (
                ("K", 0)
                if role_code == "ua"[next_state - AFTER_USER]
                else ("R", costs.rerole)
            )
            moves.append(
                Move(
                    insert_label + label,
                    next_state,
                    len(insert_label) * costs.insert + cost + penalty,
                )
            )
        return moves

    row_types = product(f"sua{OTHER_ROLE}", (SOUND, TRUNCATED, UNUSABLE))
    return {
        role_code + status: [build_moves(role_code, status, state) for state in STATES]
        for role_code, status in row_types
    }


def count_closing_insertions(state: int) -> int:
    """Return the number of turns that must be appended to complete a conversation from this state."""
    return {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(state, 0)


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the remaining cost at each position by summing the minimum costs of short windows."""
    lower_bounds = [0] * (len(steps) + 1)
    for end in range(len(steps), 0, -1):
        cost_by_state = [lower_bounds[end]] * len(STATES)
        for position in reversed(range(max(end - _LOOKAHEAD, 0), end)):
            cost_by_state = [
                min([cost + cost_by_state[next_state] for _, next_state, cost in moves])
                for moves in steps[position]
            ]
            lower_bounds[position] = max(lower_bounds[position], min(cost_by_state))
    return lower_bounds


def find_min_cost_path(
    steps: Sequence[Step],
    lower_bounds: Sequence[int],
    start_state: int,
    exit_costs: Mapping[int, int],
) -> list[Move] | None:
    """Return the cheapest path, one move per step, from ``start_state`` to a state in ``exit_costs``, or None.

    The total includes the exit cost. Ties go to the smallest audit string (the concatenated move labels).
    A prefix is pruned if its lower bound cannot beat the incumbent, if a better prefix has reached the same
    node, or if it is past the last exit state, since no move returns to the states before the first user turn.

    The first pass tries cheap moves first and establishes the optimal cost. The second explores in audit
    order, so the first prefix to reach a node at its optimal cost is the best. Breaking ties in the first pass
    would search the remaining steps again after every tie, which takes exponential time.
    """
    incumbent = _UNKNOWN
    best_path = None
    best_by_node = {}
    max_state = max(exit_costs) if max(exit_costs) < AFTER_USER else AFTER_ASSISTANT
    for break_ties in (False, True):
        stack = [(start_state, 0, "", ())]
        while stack:
            state, cost, audit, path = stack.pop()
            if state > max_state:
                continue
            node = (len(path), state)
            tiebreaker = audit if break_ties else _MAX_AUDIT_SENTINEL
            if (cost + lower_bounds[len(path)], tiebreaker) > incumbent or (
                cost,
                tiebreaker,
            ) > best_by_node.get(node, _UNKNOWN):
                continue
            best_by_node[node] = cost, audit
            if len(path) < len(steps):
                moves = sorted(
                    steps[len(path)][state],
                    key=lambda move: move.label if break_ties else move.cost,
                )
                stack += [
                    (move.after, cost + move.cost, audit + move.label, (*path, move))
                    for move in moves[::-1]
                ]
            elif state in exit_costs and (cost + exit_costs[state], audit) < incumbent:
                incumbent = (cost + exit_costs[state], audit)
                best_path = list(path)
    return best_path


def compose_steps(steps: Sequence[Step]) -> tuple[Step, list[list[Move]]]:
    """Compose steps into one whose moves are the cheapest paths between states, and return it with those paths.

    The paths are sorted by audit string and labeled "A", "B", and so on.
    """
    lower_bounds = suffix_lower_bounds(steps)
    state_pairs = [
        (start_state, end_state)
        for start_state in STATES
        for end_state in STATES
        if end_state >= min(start_state, AFTER_USER)
    ]
    best_paths = [
        (path, start_state)
        for start_state, end_state in state_pairs
        if (
            path := find_min_cost_path(steps, lower_bounds, start_state, {end_state: 0})
        )
    ]
    best_paths.sort(key=lambda item: [move.label for move in item[0]])
    composed_step = [[] for _ in STATES]
    for rank, (path, start_state) in enumerate(best_paths):
        composed_step[start_state].append(
            Move(chr(ord("A") + rank), path[-1].after, sum(move.cost for move in path))
        )
    return composed_step, [path for path, _ in best_paths]
