"""Test conversation repair against exhaustive reference implementations. All chat turns are synthetic."""

import random
import time
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from courtform.llm import conversations, repair_search
from courtform.llm.repair_search import Costs
from tests.checks import assert_same_rows
from tests.llm import repairs_by_hand

# Insertions are only chosen when deletion is expensive.
HIGH_DELETE_COSTS = Costs(rerole=3, delete=7, insert=2, truncated=4)
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "unknown",
    "User",
    "",
    None,
]
FLAWED_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Again.",
    "Again.",
    "Cut off",
    "Ends well?\x0b ",
    "No-break space.\u00a0",
]


def _generate_conversation(conv_id, size: int, rng: random.Random) -> list[tuple]:
    def generate_turn(index: int) -> tuple:
        text = (
            rng.choice(FLAWED_TEXTS) if rng.random() < 0.25 else f"Line {rng.random()}!"
        )
        return (
            conv_id,
            rng.choice([index] * 6 + [index - 1, 2 * index, None]),
            rng.choice(ROLES),
            text,
        )

    return [
        row
        for row in map(generate_turn, range(size))
        for _ in range(rng.choice([1] * 9 + [3]))
    ]


def _make_turns_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)
    return df.withColumns(
        dict.fromkeys(
            "conversation row said place step copies cost audit slot".split(), lit(0)
        )
    )


@pytest.mark.parametrize("costs", [Costs(), HIGH_DELETE_COSTS])
def test_dynamic_programming_reference_matches_brute_force(costs):
    rng = random.Random(1)
    for size in [0, 1, 1, 1, *[2] * 25, 3, 3, 3]:
        rows = [
            (role or " ", text or " ")
            for _, _, role, text in _generate_conversation(0, size, rng)[:size]
        ]
        assert repairs_by_hand.repair_by_dynamic_programming(
            rows, costs
        ) == repairs_by_hand.repair_by_brute_force(rows, costs)


@pytest.mark.parametrize(
    ("session", "costs", "segment_rows"),
    [("spark", Costs(), 64), ("sliced_spark", HIGH_DELETE_COSTS, 5)],
)
def test_finds_min_cost_repair_regardless_of_segmentation(
    request, session, costs, segment_rows
):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    sizes = {
        **{conv_id: 1 + conv_id % 9 for conv_id in range(150)},
        None: 12,
        -1: 300,
        -2: 64,
    }
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in _generate_conversation(conv_id, size, rng)
    ]
    rows += [(-3, turn, "user", f"Tied {turn}.") for turn in range(128)] + [
        (-4, 0, "user", "Copied.")
    ] * 200
    rows += [
        (-5, None, role, "Long " * 100_000 + ending)
        for role in ("user", "assistant")
        for ending in "?!"
    ]
    expected_ids_df = spark.createDataFrame([(7,), (999,), (999,)], "conv_id long")
    report_df = conversations.repair_report(
        _make_turns_df(spark, rows),
        expected_ids_df,
        costs=costs,
        segment_rows=segment_rows,
    )
    expected_report = repairs_by_hand.build_repair_report(rows, [999], costs)
    assert_same_rows(report_df, expected_report)
    assert {edit_code for row in expected_report for edit_code in row["audit"]} == set(
        "DKR" if costs == Costs() else "DIKR"
    )
    assert {dtype for _, dtype in report_df.dtypes[1:7]} == {"bigint"}


def _collect_transcripts(repaired_df) -> dict:
    transcripts = defaultdict(list)
    for row in sorted(repaired_df.collect(), key=lambda row: row.position):
        transcripts[row.conv_id].append((row.role, row.text, row.turn))
    return transcripts


def test_segmented_repair_matches_unsegmented_repair(spark):
    rng = random.Random(3)
    sizes = {None: 4, -1: 70, **{conv_id: 1 + conv_id % 12 for conv_id in range(200)}}
    turns_df = _make_turns_df(
        spark,
        [
            row
            for conv_id, size in sizes.items()
            for row in _generate_conversation(conv_id, size, rng)
        ],
    )
    repaired_df = conversations.repair(turns_df, HIGH_DELETE_COSTS)
    segmented_df = conversations.apply_repair_plan(
        turns_df, conversations.plan_repairs(turns_df, HIGH_DELETE_COSTS)
    )
    assert repaired_df.dtypes == segmented_df.dtypes
    assert _collect_transcripts(repaired_df) == _collect_transcripts(segmented_df)


def test_short_conversations_are_shuffled_once(spark, written_plans):
    repaired_df = conversations.repair(
        _make_turns_df(spark, _generate_conversation(1, 9, random.Random(5)))
    )
    plan = repaired_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        len(written_plans),
    ) == (1, 1, 1)


def test_conversations_over_row_or_byte_limit_are_classified_as_long(spark):
    max_rows = conversations.SEGMENT_ROWS
    rows = [(1, 0, "user", "Copied.")] * max_rows + [(None, 0, "user", "Copied.")] * (
        max_rows + 1
    )
    rows += [(2, 0, "user", "é" * (conversations.MAX_SHORT_CONVERSATION_BYTES // 2))]
    short_df, long_df = conversations._split_by_size(
        _make_turns_df(spark, rows), max_rows
    )
    assert [{row.conv_id for row in df.collect()} for df in (short_df, long_df)] == [
        {1},
        {None, 2},
    ]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("assistant", "Hello!"),
        ("user", "Why?"),
    ]
    messages += [("tool", "Because."), ("user", "So?"), ("user", " ")]
    turns_df = _make_turns_df(
        spark, [(1, 10 * index, *message) for index, message in enumerate(messages)]
    )
    plan_df = conversations.plan_repairs(turns_df, HIGH_DELETE_COSTS)
    violations, edits, costs = zip(
        *plan_df.orderBy("place").select("fault", "edit", "cost").collect()
    )
    assert violations == (None, None, "duplicate", None, None, None, "blank")
    assert (edits, costs) == (
        ("K", "IK", "D", "K", "R", "K", "D"),
        (0, 2, 7, 0, 3, 0, 7 + 2),
    )
    assert [
        row[2:]
        for row in conversations.apply_repair_plan(turns_df, plan_df)
        .orderBy("position")
        .collect()
    ] == [
        ("system", "Be brief.", 0),
        ("user", "", None),
        ("assistant", "Hello!", 10),
        ("user", "Why?", 30),
        ("assistant", "Because.", 40),
        ("user", "So?", 50),
        ("assistant", "", None),
    ]


def test_handles_empty_input_and_rejects_zero_cost_edits(spark):
    assert conversations.repair_report(_make_turns_df(spark, [])).isEmpty()
    assert conversations.repair(_make_turns_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="above 0"):
        conversations.plan_repairs(_make_turns_df(spark, []), Costs(insert=0))


def test_lower_bounds_are_admissible_and_search_stays_fast_with_many_ties():
    steps_by_kind = repair_search.build_row_steps(Costs())
    rng = random.Random(4)
    exit_costs = dict.fromkeys(repair_search.STATES, 0)
    steps = rng.choices(list(steps_by_kind.values()), k=30)
    for start, bound in enumerate(repair_search.suffix_lower_bounds(steps)[:30]):
        for entry_state in repair_search.STATES:
            assert bound <= sum(
                move.cost
                for move in repair_search.find_min_cost_path(
                    steps[start:], [0] * 31, entry_state, exit_costs
                )
            )

    tied_steps = [steps_by_kind[f"{role}+"] for role in "uuauaua" * 40]
    start_time = time.process_time()
    path = repair_search.find_min_cost_path(
        tied_steps,
        repair_search.suffix_lower_bounds(tied_steps),
        repair_search.START,
        exit_costs,
    )
    assert "".join(move.label for move in path) == "DKKKKKK" * 40
    assert time.process_time() - start_time < 5
