"""Repair short conversations with a single shuffle by aggregating each into one row of arrays."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from courtform.llm import turn_rules
from courtform.llm.repair_search import Costs


def _diagnose_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into ordered arrays: ``numbers``, ``said`` (role and text), ``initials`` and ``faults``."""
    sorted_turns = sort_array(
        collect_list(struct("turn", struct("role", "text").alias("said")))
    ).alias("rows")
    conversations = turn_rules.filled(turns).groupBy("conv_id").agg(sorted_turns)

    def classify_turn(text_fault: Column, index: Column) -> Column:
        return turn_rules.classify_fault(
            text_fault, array_position("said", col("said")[index]) <= index
        )

    return conversations.selectExpr(
        "conv_id", "rows.turn AS numbers", "rows.said"
    ).select(
        "*",
        transform("said.role", turn_rules.initial_of).alias("initials"),
        transform(transform("said.text", turn_rules.flaw_of), classify_turn).alias(
            "faults"
        ),
    )


def _finding_columns() -> list[Column]:
    def is_invalid_transition(initial: Column, index: Column) -> Column:
        return turn_rules.is_out_of_turn(get("initials", index - 1), initial)

    def filter_faults(name: str) -> Column:
        return F.filter("faults", lambda fault: fault == name)

    distinct_count = size(array_distinct(array_compact("numbers")))
    findings = {name: filter_faults(name) for name in turn_rules.FAULTS} | {
        "illegal": F.filter("initials", is_invalid_transition)
    }
    return [
        turn_rules.count_turn_gaps(
            array_min("numbers"), array_max("numbers"), distinct_count
        ).alias("gaps"),
        *(size(matches).cast("long").alias(name) for name, matches in findings.items()),
    ]


def _turn_struct(role: Column, text: Column, number: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"), number.alias("turn"))


def _repaired_turns_array(num_appended: Column) -> Column:
    make_placeholder_turn = partial(_turn_struct, text=lit(""), number=lit(None))

    def apply_move(row: Column) -> Column:
        role = turn_rules.role_after_move(row["moves"], row["said"]["role"])
        inserted_turn = make_placeholder_turn(
            turn_rules.inserted_role(row["moves"]["label"], role)
        )
        return array(
            inserted_turn, _turn_struct(role, row["said"]["text"], row["numbers"])
        )

    edited_turns = flatten(
        transform(arrays_zip("numbers", "said", "moves"), apply_move)
    )
    appended_turns = array(
        *map(make_placeholder_turn, turn_rules.appended_roles(num_appended))
    )
    return F.filter(
        concat(edited_turns, appended_turns), lambda turn: turn["role"].isNotNull()
    )


def repair(turns: DataFrame, costs: Costs) -> DataFrame:
    """Return one row per conversation with its finding counts, ``cost``, ``audit`` and array of ``repaired`` turns.

    Each conversation is held in memory in full, so the caller must filter out long conversations first.
    """
    moves_df = _diagnose_conversations(turns).withColumn(
        "moves",
        turn_rules.best_moves(
            turns.sparkSession,
            zip_with("initials", "faults", turn_rules.step_of),
            costs,
        ),
    )
    num_appended = turn_rules.count_appended_turns(element_at("moves", -1))
    return moves_df.select(
        "conv_id",
        *_finding_columns(),
        aggregate(
            "moves.cost",
            num_appended.cast("long") * costs.insert,
            lambda acc, cost: acc + cost,
        ).alias("cost"),
        concat(array_join("moves.label", ""), repeat(lit("I"), num_appended)).alias(
            "audit"
        ),
        _repaired_turns_array(num_appended).alias("repaired"),
    )
