"""Reference implementations of conversation repair: brute force, and dynamic programming for long conversations."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

from courtform.llm.repair_search import Costs

NEW_ROLES = ("user", "assistant")


def _detect_violations(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, violations = set(), []
    for role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next(
                (violation for violation, detected in checks.items() if detected), None
            )
        )
        seen.add((role, text))
    return violations


def _repair_options(rows: list[tuple[str, str]], costs: Costs) -> list[list[tuple]]:
    """List the candidate edits for each insertion point and row, in order, as (cost, edit codes, output turns)."""
    role_sequences = [(), *zip(NEW_ROLES), NEW_ROLES, NEW_ROLES[::-1]]
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in role_sequences
    ]
    options_by_position = [insertions]
    for (role, text), violation in zip(rows, _detect_violations(rows)):
        options, penalty = [(costs.delete, "D", [])], costs.truncated * (
            violation == "truncated"
        )
        if violation not in ("blank", "duplicate"):
            options += [(penalty, "K", [(role, text)])]
            options += [
                (penalty + costs.rerole, "R", [(new_role, text)])
                for new_role in NEW_ROLES
            ]
        options_by_position += [options, insertions]
    return options_by_position


def _combine_options(options) -> tuple:
    costs, edit_codes, turns = zip(*options)
    return sum(costs), "".join(edit_codes), sum(turns, [])


def _role_initials(turns: list[tuple[str, str]]) -> str:
    return "".join(role[:1] or " " for role, _ in turns)


def _is_valid_role_order(initials: str) -> bool:
    return bool(re.fullmatch("(s?(ua)+)?", initials))


def repair_by_brute_force(rows: list[tuple[str, str]], costs: Costs) -> tuple:
    return min(
        repair
        for repair in map(_combine_options, product(*_repair_options(rows, costs)))
        if _is_valid_role_order(_role_initials(repair[2]))
    )


def repair_by_dynamic_programming(rows: list[tuple[str, str]], costs: Costs) -> tuple:
    """Find the minimum-cost repair, keeping only the best completable prefix per final role at each step."""
    prefixes = [(0, "", [])]
    for options in _repair_options(rows, costs):
        by_last_role = defaultdict(list)
        for repair in map(_combine_options, product(prefixes, options)):
            initials = _role_initials(repair[2])
            if _is_valid_role_order(initials + "a") or _is_valid_role_order(
                initials + "ua"
            ):
                by_last_role[initials[-1:]].append(repair)
        prefixes = list(map(min, by_last_role.values()))
    return min(
        repair for repair in prefixes if _is_valid_role_order(_role_initials(repair[2]))
    )


def build_repair_report(
    turns: list[tuple], expected_ids=(), costs: Costs = Costs()
) -> list[dict]:
    """Build the expected repair report from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, *message in turns:
        conversations[conv_id].append(
            (
                turn is not None,
                turn,
                tuple(" " if field is None else field for field in message),
            )
        )
    reports = []
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [message for _, _, message in sorted(conv_turns)], {
            turn for has_turn, turn, _ in conv_turns if has_turn
        }
        cost, audit, repaired = repair_by_dynamic_programming(rows, costs)
        reports.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    violation: _detect_violations(rows).count(violation)
                    for violation in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    "".join(pair) not in ("su", "ua", "au")
                    for pair in pairwise(_role_initials(rows))
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": hashlib.sha256(
                    "\n".join(map(":".join, repaired)).encode()
                ).hexdigest(),
            }
        )
    return reports
