"""Minimum-cost structural repair of conversations of any length.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by turn
(nulls first), then by role and text. Each row gets the first fault that applies: ``blank``, ``duplicate``
(same role and text as an earlier row) or ``truncated`` (does not end a sentence). The edits are Keep,
Rerole, Delete and Insert; blank and duplicate rows are always deleted.

A conversation of up to ``SEGMENT_ROWS`` rows and ``MAX_SHORT_CONVERSATION_BYTES`` bytes is repaired as a
whole, with one shuffle. Longer ones are never fully loaded into memory. Their rows, without the text, are
split into segments that are searched in parallel for every pair of start and end states. Each segment then
becomes one step of a shorter conversation, which is repaired recursively. Both paths give the same result
as a single search over all rows.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from courtform.functions.hashing import fingerprint
from courtform.llm import short_conversations, turn_rules
from courtform.llm.repair_search import Costs
from courtform.llm.tasks import limit_arrow_batch_size
from courtform.operators.joins import join_lookup
from courtform.operators.series import with_series_measures, position, lag_measure
from courtform.operators.sets import union_all
from courtform.storage.scratch import materialize

SEGMENT_ROWS = 64
MAX_SHORT_CONVERSATION_BYTES = 256 << 10

_ROWS_PER_AUDIT_CHUNK = 4096
_DIGESTS_PER_BATCH = 10_000
_EMPTY_REPORT = {
    **dict.fromkeys(["gaps", *turn_rules.FAULTS, "illegal", "cost"], 0),
    "audit": "",
    "repaired_sha256": hashlib.sha256().hexdigest(),
}


def _validate_settings(costs: Costs, segment_rows: int) -> None:
    if min(costs) < 1 or segment_rows < 2:
        raise ValueError(
            "Costs must be above 0, and a segment must hold two rows or more"
        )


def _with_keys(turns: DataFrame) -> DataFrame:
    """Add non-null keys: ``conversation``, ``said`` (a hash of id, role and text) and ``row`` (that hash and turn)."""
    hashed = turn_rules.filled(turns).withColumn(
        "said", fingerprint(["conv_id", "role", "text"])
    )
    return hashed.withColumns(
        {"conversation": struct("conv_id"), "row": struct("said", "turn")}
    ).drop("conv_id")


def _with_tie_breaks(distinct: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``text`` as a sort tie-breaker, only for distinct rows with the same conversation, turn and role."""
    sort_key_hash = xxhash64("conversation", "turn", "role").alias("slot")
    tied_keys = materialize(distinct.groupBy(sort_key_hash).count().where("count > 1"))
    texts = join_lookup(
        rows.select(sort_key_hash, "row", "text"), tied_keys, "slot", "left_semi"
    ).dropDuplicates(["row"])
    return distinct.join(materialize(texts.drop("slot")), "row", "left")


def _diagnose_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate rows and add their count (``copies``), zero-based ``place``, ``fault`` and search ``step``."""
    rows = _with_keys(turns)
    flaw = turn_rules.flaw_of(col("text")).alias("flaw")
    row_counts = rows.groupBy("conversation", "row", "role", flaw).agg(
        count("*").alias("copies")
    )
    distinct = materialize(row_counts).select("*", "row.said", "row.turn")

    occurrences = distinct.groupBy("said").agg(
        F.min("row").alias("first_said"), count("*").alias("times")
    )
    annotated = join_lookup(
        _with_tie_breaks(distinct, rows),
        materialize(occurrences.where("times > 1")),
        "said",
    )
    numbered = with_series_measures(
        annotated.withColumn("initial", turn_rules.initial_of(col("role"))),
        ["conversation"],
        ["turn IS NOT NULL", "turn", "role", "text"],
        {"place": position(), "initial_before": lag_measure("initial")},
    )
    fault = turn_rules.classify_fault(col("flaw"), col("first_said") != col("row"))
    return numbered.select(
        "conversation",
        (col("place") - 1).alias("place"),
        turn_rules.step_of(col("initial"), fault).alias("step"),
        "row",
        "role",
        "copies",
        fault.alias("fault"),
        turn_rules.is_out_of_turn(col("initial_before"), col("initial")).alias(
            "out_of_turn"
        ),
    )


def _with_moves(step_rows: DataFrame, costs: Costs, segment_rows: int) -> DataFrame:
    """Add each step's ``move`` in the optimal repair of its conversation, and an ``is_last`` flag."""
    spark = step_rows.sparkSession
    steps = col("units.step")
    sorted_rows = sort_array(
        collect_list(struct(*step_rows.drop("conversation").columns))
    ).alias("units")
    segments = materialize(
        step_rows.groupBy(
            "conversation", expr(f"place DIV {segment_rows} AS place")
        ).agg(sorted_rows)
    )
    is_single_segment = (col("place") == 0) & (size("units") < segment_rows)
    solved = segments.where(is_single_segment).withColumns(
        {"moves": turn_rules.best_moves(spark, steps, costs), "is_last": lit(True)}
    )
    if not segments.where(~is_single_segment).isEmpty():
        condensed = turn_rules.condensed(spark, steps, costs).alias("condensed")
        segment_steps = materialize(
            segments.where(~is_single_segment)
            .select("*", condensed)
            .select(*segments.columns, "condensed.*")
        )
        segment_moves = _with_moves(
            segment_steps.select("conversation", "place", "step"), costs, segment_rows
        )
        joined = segment_steps.join(segment_moves, ["conversation", "place"])
        moves = "ways[ascii(move.label) - ascii('A')] AS moves"
        solved = solved.unionByName(
            joined.selectExpr(*segments.columns, moves, "is_last")
        )
    exploded = solved.selectExpr(
        "conversation",
        "IF(is_last, size(units) - 1, -1) AS last",
        "posexplode_outer(arrays_zip(units, moves))",
    )
    return exploded.selectExpr(
        "conversation", "col.units.*", "col.moves AS move", "pos = last AS is_last"
    )


def plan_repairs(
    turns: DataFrame, costs: Costs = Costs(), segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return one row per distinct input row, with its fault and its edit in the minimum-cost repair.

    * ``conv_id``, ``place`` (zero-based), ``turn``, ``role`` and the ``row`` key identify the row.
    * ``fault`` and ``out_of_turn`` describe the first of its ``copies``; the others are always deleted.
    * ``edit`` is K, R or D, prefixed with I if a turn is inserted before it. ``new_role`` is null for D.
    * ``appended`` counts the turns inserted after a conversation's last row. ``cost`` includes all these edits.

    Cost ties are broken by the lexicographic order of the edit codes. A null role or text is treated as a
    single space, and rows with a null id form one conversation. Texts of any length are compared in full,
    using a 128-bit digest. Other columns are ignored, and empty input returns no rows.
    """
    _validate_settings(costs, segment_rows)
    repair_columns = {
        "new_role": turn_rules.role_after_move(col("move"), col("role")),
        "appended": when(
            col("is_last"), turn_rules.count_appended_turns(col("move"))
        ).otherwise(0),
    }
    planned_turns = _with_moves(_diagnose_turns(turns), costs, segment_rows)
    return materialize(
        planned_turns.withColumns(repair_columns).selectExpr(
            *(
                "conversation.conv_id",
                "place",
                "row.turn",
                "role",
                "row",
                "copies",
                "fault",
                "out_of_turn",
            ),
            "move.label AS edit",
            *repair_columns,
            f"move.cost + (copies - 1) * {costs.delete} + appended * {costs.insert} AS cost",
        )
    )


def apply_repair_plan(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a ``plan_repairs`` plan, returning ``conv_id``, ``position``, ``role``, ``text`` and the original ``turn``.

    Positions increase within a conversation but are not contiguous. Inserted turns have empty text and a null turn.
    """
    texts = _with_keys(turns).select("row", "text").dropDuplicates(["row"])
    retained = plan.where("edit != 'D'").join(texts, "row")
    inserted_role = turn_rules.inserted_role(col("edit"), col("new_role"))
    slot_roles = array(
        inserted_role, lit(None), *turn_rules.appended_roles(col("appended"))
    )
    inserted = plan.select(
        "conv_id", "place", posexplode(slot_roles).alias("slot", "role")
    ).where("role IS NOT NULL")
    return union_all(
        [
            retained.selectExpr(
                "conv_id",
                "4 * place + 1 AS position",
                "new_role AS role",
                "text",
                "turn",
            ),
            inserted.selectExpr(
                "conv_id", "4 * place + slot AS position", "role", "'' AS text"
            ),
        ]
    )


def summarize_findings(plan: DataFrame) -> DataFrame:
    """Aggregate turn-number ``gaps``, fault counts, ``illegal`` role transitions and cost per conversation."""
    return plan.groupBy("conv_id").agg(
        turn_rules.count_turn_gaps(
            F.min("turn"), F.max("turn"), count_distinct("turn")
        ).alias("gaps"),
        expr("sum(IF(fault = 'blank', copies, 0)) AS blank"),
        expr(
            "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies ELSE copies - 1 END) AS duplicate"
        ),
        expr("count_if(fault = 'truncated') AS truncated"),
        expr("sum(int(out_of_turn) + copies - 1) AS illegal"),
        F.sum("cost").alias("cost"),
    )


def build_audit_trails(plan: DataFrame) -> DataFrame:
    """Concatenate each conversation's edit codes into an ``audit`` string, aggregating in bounded chunks."""
    concat_audit = array_join(
        sort_array(collect_list(struct("place", "audit")))["audit"], ""
    ).alias("audit")
    edit_codes = plan.withColumn(
        "audit", expr("edit || repeat('D', int(copies - 1)) || repeat('I', appended)")
    )
    chunks = edit_codes.groupBy(
        "conv_id", expr(f"place DIV {_ROWS_PER_AUDIT_CHUNK} AS place")
    ).agg(concat_audit)
    return chunks.groupBy("conv_id").agg(concat_audit)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Hash the ``role:text`` lines of each conversation from ``apply_repair_plan`` into ``repaired_sha256``.

    SHA-256 cannot be merged from partial results, so each conversation is streamed through a single task
    without being fully loaded into memory.
    """
    schema = repaired.selectExpr(
        "conv_id", "text AS repaired_sha256"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id, rows: Iterator[tuple]) -> dict:
        digest = hashlib.sha256(next(rows)[1])
        for _, line in rows:
            digest.update(b"\n" + line)
        return {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            hash_conversation(*conversation)
            for conversation in groupby(rows, lambda row: row[0])
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    limit_arrow_batch_size(repaired.sparkSession)
    sorted_turns = repaired.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.selectExpr(
        "conv_id", "binary(role || ':' || text) AS line"
    ).mapInArrow(hash_partition, schema)


def _split_by_size(
    turns: DataFrame, segment_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into short and long conversations. The second result is None if there are no long ones."""
    rows = turn_rules.filled(turns)
    size_bytes = F.sum(octet_length("role")) + F.sum(octet_length("text"))
    size_flags = rows.groupBy("conv_id").agg(
        (
            (count("*") > segment_rows) | (size_bytes > MAX_SHORT_CONVERSATION_BYTES)
        ).alias("is_long")
    )
    long_keys = materialize(
        size_flags.where("is_long").select(struct("conv_id").alias("conversation"))
    )
    if long_keys.isEmpty():
        return rows, None
    keyed = rows.withColumn("conversation", struct("conv_id"))
    short_rows, long_rows = (
        join_lookup(keyed, long_keys, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    return short_rows, materialize(long_rows)


def repair(
    turns: DataFrame, costs: Costs = Costs(), segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Apply the minimum-cost repair to each conversation, returning the same columns as ``apply_repair_plan``.

    Ties, nulls, duplicate rows, extra columns and empty input are handled as in ``plan_repairs``.
    """
    _validate_settings(costs, segment_rows)
    short_rows, long_rows = _split_by_size(turns, segment_rows)
    exploded = short_conversations.repair(short_rows, costs).select(
        "conv_id", posexplode_outer("repaired")
    )
    results = [
        exploded.where("pos IS NOT NULL").selectExpr(
            "conv_id", "bigint(pos) AS position", "col.*"
        )
    ]
    if long_rows is not None:
        results.append(
            apply_repair_plan(long_rows, plan_repairs(long_rows, costs, segment_rows))
        )
    return union_all(results)


def _report_short_conversations(turns: DataFrame, costs: Costs) -> DataFrame:
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    digest = sha2(array_join(lines, "\n"), 256)
    return (
        short_conversations.repair(turns, costs)
        .withColumn("repaired_sha256", digest)
        .drop("repaired")
    )


def _report_long_conversations(
    turns: DataFrame, costs: Costs, segment_rows: int
) -> DataFrame:
    plan = plan_repairs(turns, costs, segment_rows)
    partial_reports = union_all(
        [
            summarize_findings(plan),
            build_audit_trails(plan),
            transcript_digests(apply_repair_plan(turns, plan)),
        ]
    )
    merged = partial_reports.groupBy("conv_id").agg(
        *(F.max(name).alias(name) for name in _EMPTY_REPORT)
    )
    return merged.fillna(_EMPTY_REPORT["repaired_sha256"], "repaired_sha256")


def _report_missing_conversations(turns: DataFrame, expected: DataFrame) -> DataFrame:
    ids = union_all(
        [turns.selectExpr("conv_id", "true AS has_rows"), expected.select("conv_id")]
    )
    missing = (
        ids.groupBy("conv_id").agg(count("has_rows").alias("rows")).where("rows = 0")
    )
    return missing.select(
        "conv_id", *(lit(value).alias(name) for name, value in _EMPTY_REPORT.items())
    )


def repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: Costs = Costs(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return each conversation's ``summarize_findings`` metrics, audit trail and transcript digest after ``repair``.

    Every ``conv_id`` in ``expected`` is also reported. Those with no input rows get zero counts, an empty
    audit trail and the digest of the empty string.
    """
    _validate_settings(costs, segment_rows)
    short_rows, long_rows = _split_by_size(turns, segment_rows)
    reports = [_report_short_conversations(short_rows, costs)]
    if long_rows is not None:
        reports.append(_report_long_conversations(long_rows, costs, segment_rows))
    if expected is not None:
        reports.append(_report_missing_conversations(turns, expected))
    return union_all(reports)
