"""Tests for table writes, CSV exports, scratch storage and the table store."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from courtform.storage import scratch, tables
from courtform.storage.store import TableChange, RetentionPolicy, TableStore
from tests.checks import assert_same_rows, collect_column


def test_csv_export_round_trips(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'Cy "Ace", Jr',
        '"',
        "Zoë",
        "NA",
        "null",
        "back\\slash",
        "a\nb",
        "a\r\nb",
        "#1",
    ]
    rows = [(name, date(1991, 3, 1), 0.1 + 0.2) for name in names] + [("x", None, None)]
    df = spark.createDataFrame(rows, "name string, day date, value double")
    tables.export_csv(df.limit(1), str(tmp_path / "csv"))
    tables.export_csv(df, str(tmp_path / "csv"))
    assert_same_rows(tables.read_csv(spark, str(tmp_path / "csv"), df.schema), df)


def test_read_csv_infers_schema_and_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "ranks.csv").write_text("rank,points\n1,9.5\n")
    inferred_df = tables.read_csv(spark, [str(tmp_path / "ranks.csv")])
    assert inferred_df.dtypes == [("rank", "int"), ("points", "double")]
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_csv(
            spark,
            str(tmp_path / "ranks.csv"),
            inferred_df.select("points", "rank").schema,
        ).collect()


def test_partitioned_write_overwrites_table_and_preserves_schema(spark, tmp_path):
    df = spark.createDataFrame([("007", 1), ("008", 2)], "code string, value long")
    tables.write_table(df, str(tmp_path / "table"), partition_by="code")
    saved_df = tables.write_table(
        df.filter("value = 1"), str(tmp_path / "table"), partition_by="code"
    )
    assert (saved_df.schema, [tuple(row) for row in saved_df.collect()]) == (
        df.schema,
        [("007", 1)],
    )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for write_fn in (tables.write_table, tables.export_csv):
        with pytest.raises(FileExistsError):
            write_fn(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_checkpoint_uses_configured_directory_and_retains_only_latest_state(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "other-job").write_text("kept")

    checkpoint = scratch.IterationCheckpoint(session)
    first_df = checkpoint.save(session.range(1))
    second_df = checkpoint.save(first_df.selectExpr("id + 1 AS id"))
    assert second_df.first().id == 1
    assert [path.parent.name for path in tmp_path.rglob("_SUCCESS")] == ["1"]
    assert (tmp_path / "other-job").exists()


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
        assert scoped_file.exists()
    assert (existing_file.exists(), scoped_file.exists()) == (True, False)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.resolve_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"numbers": TableChange(spark.range(6), col("id") % 3)})
    return store


def _read_numbers(store: TableStore, partitions=None) -> list[int]:
    return collect_column(
        TableStore(store.spark, store.path).read("numbers", partitions), "id", "id"
    )


def test_commit_overwrites_truncates_or_appends_to_partitions(spark, store):
    store.commit(
        {"numbers": TableChange(spark.range(8, 10), col("id") % 3, replacing=[0, 1])}
    )
    assert (
        _read_numbers(store),
        _read_numbers(store, [2]),
        _read_numbers(store, [1]),
    ) == ([2, 5, 8, 9], [2, 5, 8], [])
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "part=0",
        "part=1",
    ]


def test_retention_deletes_only_superseded_partitions_written_by_same_job(spark, store):
    original_files = store.read("numbers").inputFiles()
    retention = RetentionPolicy(keep_versions=1)
    for number in (9, 12, 15, 18):
        change = TableChange(
            spark.range(number, number + 1), col("id") % 3, replacing=[0]
        )
        TableStore(spark, store.path, retention=retention).commit({"numbers": change})
    assert _read_numbers(store) == [1, 2, 4, 5, 18]
    assert spark.read.parquet(*original_files).count() == 6
    assert len(list(Path(store.path).glob("numbers/*/part=0"))) == 3


def test_partition_is_compacted_after_repeated_appends(spark, store, monkeypatch):
    monkeypatch.setattr("courtform.storage.store._MAX_FOLDERS", 2)
    for number in (6, 9):
        store.commit(
            {"numbers": TableChange(spark.range(number, number + 1), col("id") % 3)}
        )
    assert _read_numbers(store) == [0, 1, 2, 3, 4, 5, 6, 9]
    assert (
        len(
            {
                Path(file_path).parent
                for file_path in store.read("numbers", [0]).inputFiles()
            }
        )
        == 1
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {
                "numbers": TableChange(spark.range(1), lit(0), [0, 1, 2]),
                "other": TableChange(failing_df, lit(0)),
            },
            0,
        )
    reopened = TableStore(spark, store.path)
    assert (_read_numbers(store), "other" in reopened, reopened.has_batch(0)) == (
        [0, 1, 2, 3, 4, 5],
        False,
        False,
    )
    (orphaned_dir,) = reopened.unused_folders()
    assert Path(orphaned_dir).is_dir()


def test_stale_writer_cannot_overwrite_commit(spark, store):
    stale_store = TableStore(spark, store.path)
    store.commit({"numbers": TableChange(spark.range(6, 7), lit(0))})
    with pytest.raises(FileExistsError):
        stale_store.commit({"numbers": TableChange(spark.range(7, 8), lit(1))})
    assert _read_numbers(store) == list(range(7))


def test_bucket_count_is_fixed_by_first_commit(spark, tmp_path):
    TableStore(spark, str(tmp_path), buckets=3).commit({})
    assert (
        spark.range(99)
        .select(TableStore(spark, str(tmp_path), buckets=50).bucket("id"))
        .distinct()
        .count()
        == 3
    )
