"""Fixity checks for replicated archive collections using Merkle trees.

Each archive's records are the leaves of a tree whose internal nodes hash fixed offset ranges in order.
Fixed ranges give all replicas the same tree shape, even if one is missing records. An audit compares
the roots and then descends only into the branches where the replicas differ.

The trees are small and can be persisted. A saved tree can be used as a replica in a later audit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from courtform.llm.warc import FILE_ENTRY, UNREADABLE
from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.scratch import materialize

# Bytes covered by one node at each level between the leaves and the root.
RANGE_BYTES = (1 << 16, 1 << 22, 1 << 28)

_FILE_KEY = ["replica", "archive"]


def build_merkle_trees(
    records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> DataFrame:
    """Build a Merkle tree per replica and archive from the output of ``warc.record_digests``.

    Returns one row per node with the record columns, ``level`` (0 for records) and the ``parent`` offset.
    A record is assigned to the range it starts in, and the file-level entry is a direct child of the root.
    Duplicate rows count once, and a null digest is treated as a regular value. Rows with a null replica,
    archive or offset are dropped. Extra columns are ignored, and empty input produces no nodes.
    """
    columns = [
        *_FILE_KEY,
        "offset",
        "length",
        "record_id",
        coalesce("digest", lit("")).alias("digest"),
    ]
    valid_records = records.select(columns).dropna(subset=[*_FILE_KEY, "offset"])
    nodes = valid_records.filter(col("offset") != FILE_ENTRY)
    levels = []
    for level, range_size in enumerate([*range_bytes, None, None]):
        if level == len(range_bytes):
            nodes = nodes.unionByName(valid_records.filter(col("offset") == FILE_ENTRY))
        parent = expr(f"offset - offset % {range_size}" if range_size else "0L")
        levels.append(
            materialize(nodes.withColumn("parent", parent)).withColumn(
                "level", lit(level)
            )
        )
        children_sql = "sort_array(collect_set(struct(offset, digest, length)))"
        child_digests_sql = (
            f"transform({children_sql}, child -> child.offset || ':' || child.digest)"
        )
        nodes = (
            levels[-1]
            .groupBy(*_FILE_KEY, col("parent").alias("offset"))
            .agg(
                expr(
                    f"aggregate({children_sql}, 0L, (total, child) -> total + coalesce(child.length, 0)) AS length"
                ),
                lit(None).cast("string").alias("record_id"),
                expr(
                    f"sha2(concat_ws(' ', {level + 1}, {child_digests_sql}), 256) AS digest"
                ),
            )
        )
    return union_all(levels)


def _compare_nodes(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Collect each replica's node (or null) into ``held`` per archive and offset, and flag whether all ``agree``."""
    node = struct("digest", "length", "record_id")
    replica_nodes = array(
        *(F.max(when(col("replica") == replica, node)) for replica in replicas)
    )
    compared = (
        nodes.filter(col("replica").isin(*replicas))
        .groupBy("archive", "offset")
        .agg(replica_nodes.alias("held"))
    )
    return compared.withColumn("agree", expr("size(array_distinct(held.digest)) = 1"))


def _max_tree_height(trees: DataFrame) -> int:
    return trees.agg(F.max("level")).head()[0] or 0


def compare_roots(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return each ``archive`` with its ``roots`` in ``replicas`` order (null if missing) and whether they ``agree``."""
    roots = _compare_nodes(
        trees.filter(col("level") == _max_tree_height(trees)), replicas
    )
    return roots.select("archive", col("held.digest").alias("roots"), "agree")


def _find_mismatched_records(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    height = _max_tree_height(trees)
    mismatched = _compare_nodes(trees.filter(col("level") == height), replicas).filter(
        "NOT agree"
    )
    for level in reversed(range(height)):
        parents = materialize(mismatched.selectExpr("archive", "offset AS parent"))
        if parents.isEmpty():
            return mismatched.limit(0)
        children = join_lookup(
            trees.filter(col("level") == level),
            parents,
            ["archive", "parent"],
            "left_semi",
        )
        mismatched = _compare_nodes(children, replicas).filter("NOT agree")
    return mismatched


def _reference_replica_index(
    replicas: Sequence[str], trusted_replica: str | None
) -> Column:
    """Return the index in ``held`` of a replica in the majority, falling back to the trusted replica."""
    has_majority_sql = (
        "2 * size(filter(held, other -> other <=> held[own])) > size(held)"
    )
    majority_index_sql = (
        f"get(filter(sequence(0, size(held) - 1), own -> {has_majority_sql}), 0)"
    )
    return coalesce(
        expr(majority_index_sql),
        lit(replicas.index(trusted_replica) if trusted_replica else None).cast("int"),
    )


def _diff_replicas(
    compared: DataFrame, replicas: Sequence[str], trusted_replica: str | None
) -> DataFrame:
    """Return a row per replica wherever its ``found`` node differs from ``expected`` or the offset is ``disputed``."""
    return (
        compared.withColumn(
            "judge", _reference_replica_index(replicas, trusted_replica)
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(replicas)), "held")).alias("replica", "found"),
        )
        .selectExpr(
            *_FILE_KEY,
            "offset",
            "judge IS NULL AS disputed",
            "get(held, judge) AS expected",
            "found",
        )
        .filter("disputed OR NOT expected <=> found")
    )


def _classify_record_faults(differences: DataFrame) -> DataFrame:
    # A record that is both expected and found in a file, at different offsets, has only moved.
    unpivoted = differences.filter("NOT disputed").select(
        *_FILE_KEY, posexplode(array("expected", "found"))
    )
    moved = (
        unpivoted.groupBy(*_FILE_KEY, "col.digest")
        .agg(expr("min(pos) < max(pos) AS moved"))
        .filter("moved")
    )
    for side in ("expected", "found"):
        keyed = differences.withColumn(f"{side}_digest", col(f"{side}.digest"))
        differences = join_lookup(
            keyed,
            moved.toDF(*_FILE_KEY, f"{side}_digest", f"{side}_moved"),
            [*_FILE_KEY, f"{side}_digest"],
        )
    faults_sql = """array(
        struct(coalesce(expected, found) AS record, CASE
            WHEN disputed THEN 'disputed'
            WHEN expected IS NULL THEN NULL
            WHEN expected_moved THEN 'moved'
            WHEN found IS NULL OR found_moved THEN 'missing'
            ELSE 'altered' END AS fault),
        struct(found AS record, CASE
            WHEN disputed OR found IS NULL OR found_moved THEN NULL
            WHEN expected IS NULL OR expected_moved THEN 'unexpected' END AS fault))"""
    return (
        differences.selectExpr("*", f"inline({faults_sql})")
        .filter("fault IS NOT NULL")
        .select(
            *_FILE_KEY,
            "offset",
            "record.length",
            "record.record_id",
            "fault",
            "expected_digest",
            "found_digest",
        )
    )


def locate_damage(
    trees: DataFrame, replicas: Sequence[str], trusted_replica: str | None = None
) -> DataFrame:
    """Return one row per damaged record.

    The columns are ``replica``, ``archive``, ``offset``, ``length``, ``record_id``, ``fault``,
    ``expected_digest`` and ``found_digest``.

    The expected record at each offset is chosen by majority vote, falling back to ``trusted_replica``.
    Relative to it, a record is ``altered``, ``missing``, ``unexpected``, or intact but ``moved`` from this
    offset. With no majority and no trusted replica, every replica's version is ``disputed``. If an
    archive is lost, all its records are reported as missing.

    Two faults are file-level and have no offset. A file is ``unreadable`` if it cannot be read to the end,
    even if all replicas are affected, and ``resized`` if its records match across replicas but its stored
    size does not.
    """
    mismatched = _find_mismatched_records(trees, replicas).filter(
        col("offset") != FILE_ENTRY
    )
    differences = materialize(_diff_replicas(mismatched, replicas, trusted_replica))
    file_entries = trees.filter(col("level") == _max_tree_height(trees) - 1).filter(
        col("offset") == FILE_ENTRY
    )
    unreadable = file_entries.filter(
        col("replica").isin(*replicas) & col("digest").endswith(UNREADABLE)
    ).distinct()
    flagged_archives = (
        differences.select("archive").union(unreadable.select("archive")).distinct()
    )
    size_mismatches = (
        _compare_nodes(file_entries, replicas)
        .filter("NOT agree")
        .join(flagged_archives, "archive", "left_anti")
    )
    resized = _diff_replicas(size_mismatches, replicas, trusted_replica).selectExpr(
        *_FILE_KEY,
        "'resized' AS fault",
        "expected.digest AS expected_digest",
        "found.digest AS found_digest",
    )
    return union_all(
        [
            _classify_record_faults(differences),
            unreadable.selectExpr(*_FILE_KEY, f"'{UNREADABLE}' AS fault"),
            resized,
        ]
    )
