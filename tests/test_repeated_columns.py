"""Tests for distinguishing exact duplicate columns from near-duplicates."""

import pyarrow.parquet as pq
import pytest

from courtform.operators import repeated_columns
from courtform.plans.datasets.jobs import drop_repeated_columns, match_dataset
from tests import samples
from tests.checks import assert_same_rows, collect_rows, run_reference_sql

DUPLICATE_COLUMNS = {
    "copy": "id",
    "copy_of_nearly": "nearly",
    "null_too": "never",
    "same_name": "name",
}


@pytest.fixture
def table(spark):
    return spark.range(1000, numPartitions=3).selectExpr(
        "id",
        "999 - id AS reversed",
        "IF(id = 777, NULL, id) AS nearly",
        "id AS copy",
        "int(id) AS narrower",
        "IF(id = 777, NULL, id) AS copy_of_nearly",
        "bigint(NULL) AS never",
        "bigint(NULL) AS null_too",
        "'Zo\u00eb' AS name",
        "IF(id = 5, 'Zoe\u0308', 'Zo\u00eb') AS row",
        "'Zo\u00eb' AS same_name",
    )


@pytest.mark.parametrize("all_digests_collide", [False, True])
def test_columns_differing_by_one_row_or_type_are_not_duplicates(
    table, monkeypatch, all_digests_collide
):
    if all_digests_collide:
        monkeypatch.setattr(
            repeated_columns, "digests", lambda df: [0] * len(df.columns)
        )
    assert repeated_columns.find_canonical_columns(table) == {
        name: DUPLICATE_COLUMNS.get(name, name) for name in table.columns
    }


def test_empty_table_retains_one_column_per_type(table):
    assert set(repeated_columns.find_canonical_columns(table.limit(0)).values()) == {
        "id",
        "narrower",
        "name",
    }


def test_retains_columns_equal_only_due_to_random_player_order(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        tour_matches=samples.with_row_ids([samples.match(draw_size=8.0, w_ace=8.0)]),
    )
    report = collect_rows(drop_repeated_columns(spark, data_dir))
    duplicate_of = {row["column_name"]: row["same_as"] for row in report}
    assert [duplicate_of[name] for name in ("p_ace", "o_ace", "winner", "results")] == [
        None
    ] * 4
    assert [
        duplicate_of[name] for name in ("p_ace_p2", "results_p2", "draw_size_t")
    ] == ["o_ace", "winner", "draw_size"]
    assert_same_rows(report, run_reference_sql(drop_repeated_columns, data_dir))


def test_saved_table_has_all_rows_and_retained_columns_in_order(
    spark, awkward_dir, tmp_path
):
    report = sorted(
        collect_rows(drop_repeated_columns(spark, awkward_dir, str(tmp_path))),
        key=lambda row: row["position"],
    )
    deduplicated_table = pq.read_table(tmp_path / "lean_match_dataset")
    assert deduplicated_table.column_names == [
        "row_id",
        *(row["column_name"] for row in report if row["kept"]),
    ]
    assert_same_rows(
        deduplicated_table,
        run_reference_sql(match_dataset, awkward_dir).select(
            deduplicated_table.column_names
        ),
    )
