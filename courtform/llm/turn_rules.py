"""Column expressions for validating conversation turns and for selecting and applying repair moves."""

import json
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat, lit, right, rtrim, substring, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from courtform.llm import repair_search
from courtform.llm.repair_search import (
    AFTER_USER,
    OTHER_ROLE,
    SOUND,
    STATES,
    TRUNCATED,
    UNUSABLE,
    Costs,
    Move,
)
from courtform.llm.tasks import make_batch_udf

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
# Valid role transitions, as pairs of initials: s(ystem), u(ser) and a(ssistant).
_LEGAL_ROLE_PAIRS = ("su", "ua", "au")
_MOVES_SCHEMA = "array<struct<label: string, after: int, cost: long>>"
_STEP_SEPARATOR = ";"
_SEGMENT_CACHE_SIZE = 2048


def filled(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, replacing a null role or text with a single space."""
    return turns.selectExpr(
        "conv_id", "turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text"
    )


def initial_of(role: Column) -> Column:
    """Return the first character of a role, which is used to identify it."""
    return substring(role, 1, 1)


def flaw_of(text: Column) -> Column:
    """Classify a text as ``blank`` or ``truncated`` (no terminal punctuation), or return null if it is valid."""
    last_char = right(rtrim(text, lit(_WHITESPACE)), lit(1))
    return when(last_char == "", "blank").when(
        ~last_char.isin(*_SENTENCE_ENDS), "truncated"
    )


def classify_fault(text_fault: Column, is_duplicate: Column) -> Column:
    """Return the first entry of ``FAULTS`` that applies to a row, or null if none does."""
    return when(is_duplicate & ~text_fault.eqNullSafe("blank"), "duplicate").otherwise(
        text_fault
    )


def step_of(initial: Column, fault: Column) -> Column:
    """Return the key of a row's step in ``repair_search.build_row_steps``."""
    status = (
        when(fault.isNull(), SOUND)
        .when(fault == "truncated", TRUNCATED)
        .otherwise(UNUSABLE)
    )
    return concat(
        when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE), status
    )


def is_out_of_turn(previous_initial: Column, initial: Column) -> Column:
    """Return whether a role transition is invalid. False for the first row, where ``previous_initial`` is null."""
    return concat(previous_initial, initial).isin(*_LEGAL_ROLE_PAIRS).eqNullSafe(False)


def count_turn_gaps(
    min_turn: Column, max_turn: Column, distinct_count: Column
) -> Column:
    """Count the missing turn numbers. Returns null if the count overflows a 64-bit integer."""
    return when(distinct_count == 0, 0).otherwise(
        (max_turn.cast("decimal(20)") - min_turn + 1 - distinct_count).try_cast("long")
    )


def role_after_move(move: Column, role: Column) -> Column:
    """Return a row's role after applying ``move``, or null if the move deletes the row."""
    operation = right(move["label"], lit(1))
    expected_role = when(move["after"] == AFTER_USER, "user").otherwise("assistant")
    return when(operation == "K", role).when(operation == "R", expected_role)


def inserted_role(move_label: Column, new_role: Column) -> Column:
    """Return the role of the turn inserted before a row, or null if there is no insertion."""
    return when(
        move_label.startswith("I"),
        when(new_role.startswith("u"), "assistant").otherwise("user"),
    )


def count_appended_turns(last_move: Column) -> Column:
    """Return the number of turns to append after a conversation's last move."""
    return lit([repair_search.count_closing_insertions(state) for state in STATES])[
        last_move["after"]
    ]


def appended_roles(num_appended: Column) -> list[Column]:
    """Return the roles of the two turns that may be appended to a conversation, each null if not needed."""
    return [when(num_appended > 1, "user"), when(num_appended > 0, "assistant")]


def _apply_search(
    spark: SparkSession,
    steps: Column,
    costs: Costs,
    search_fn: Callable,
    return_type: str,
) -> Column:
    """Run ``search_fn`` in a UDF over an array of steps, each either a row step key or a JSON-encoded composed step."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_batch_fn():
        row_steps = repair_search.build_row_steps(costs)

        def parse_step(step: str) -> repair_search.Step:
            return row_steps.get(step) or [
                [Move(*move) for move in moves] for moves in json.loads(step)
            ]

        cached_search = lru_cache(_SEGMENT_CACHE_SIZE)(
            lambda encoded_steps: search_fn(
                list(map(parse_step, encoded_steps.split(_STEP_SEPARATOR)))
            )
        )
        return lambda batch: pa.array(map(cached_search, batch.to_pylist()), arrow_type)

    return make_batch_udf(spark, make_batch_fn, return_type)(
        array_join(steps, _STEP_SEPARATOR)
    )


def best_moves(spark: SparkSession, steps: Column, costs: Costs) -> Column:
    """Return the minimum-cost repair of a complete conversation, as one move per step."""
    terminal_costs = {
        state: costs.insert * repair_search.count_closing_insertions(state)
        for state in STATES
    }

    def find_best_path(steps):
        return repair_search.find_min_cost_path(
            steps,
            repair_search.suffix_lower_bounds(steps),
            repair_search.START,
            terminal_costs,
        )

    return _apply_search(spark, steps, costs, find_best_path, _MOVES_SCHEMA)


def condensed(spark: SparkSession, steps: Column, costs: Costs) -> Column:
    """Compose a segment's steps into one ``step``, with ``ways`` holding the path that each of its moves expands to."""

    def compose_segment(steps):
        step, paths = repair_search.compose_steps(steps)
        return json.dumps(step), paths

    return _apply_search(
        spark,
        steps,
        costs,
        compose_segment,
        f"step string, ways array<{_MOVES_SCHEMA}>",
    )
