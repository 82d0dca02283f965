"""Tests for CSV ingestion and profiling. The malformed lines are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from courtform.operators import form
from courtform.plans.feed import jobs
from courtform.plans.feed.preparation import (
    prepare_match_dataset,
    prepare_tournament_dataset,
)
from courtform.plans.updates.jobs import incremental_file_load
from courtform.schemas import MATCH_KEY
from courtform.sources import csv_feed, feed_archive
from courtform.sources.csv_feed import FILE_KINDS, MATCH_FILES, RANKING_FILES
from courtform.sources.text_files import WHOLE_FILE_SETTING
from courtform.storage.tables import read_table
from tests import by_hand, samples
from tests.checks import (
    BackgroundJobRunner,
    assert_same_rows,
    collect_column,
    collect_rows,
)

HEADER = "tourney_id,tourney_level,tourney_date,match_num,winner_id,loser_id,minutes"


@pytest.fixture(scope="module")
def output_dir(any_dir, tmp_path_factory):
    return str(tmp_path_factory.mktemp("feed"))


@pytest.fixture(scope="module")
def runs(spark, any_dir, output_dir):
    with BackgroundJobRunner() as runner:
        for job in (
            jobs.files_to_match_dataset,
            incremental_file_load,
            jobs.ingest_match_files,
        ):
            runner.start(job, job, spark, any_dir, output_dir)
        for job in (jobs.ingest_ranking_files, jobs.rejected_feed_lines):
            runner.start(job, job, spark, any_dir, output_dir)
        for job in (
            jobs.feed_file_inventory,
            jobs.infer_feed_schema,
            jobs.file_revision_changes,
        ):
            runner.start(job, job, spark, any_dir)
        yield runner


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (jobs.ingest_match_files, MATCH_FILES),
        (jobs.ingest_ranking_files, RANKING_FILES),
    ],
)
def test_ingest_loads_valid_lines_and_quarantines_invalid_lines(
    spark, runs, any_dir, output_dir, job, kind
):
    latest_deliveries = [
        history[-1] for history in by_hand.file_histories(any_dir, kind)
    ]
    assert_same_rows(
        runs[job],
        [
            delivery.file | row
            for delivery in latest_deliveries
            for row in delivery.rows(kind)
        ],
    )
    assert_same_rows(
        csv_feed.quarantined_lines(read_table(spark, f"{output_dir}/{kind.name}")),
        [
            delivery.file
            | {"reason": rejection["reason"], "line_text": rejection["line_text"]}
            for delivery in latest_deliveries
            for rejection in delivery.faults(kind)
        ],
    )


def test_rejected_lines_include_superseded_deliveries(runs, any_dir):
    match_files = [
        delivery
        for delivery in by_hand.deliveries(any_dir)
        if delivery.is_a(MATCH_FILES)
    ]
    expected = [
        rejection
        for delivery in match_files
        for rejection in delivery.faults(MATCH_FILES)
    ]
    assert_same_rows(runs[jobs.rejected_feed_lines], expected)


def test_file_inventory_matches_reference(runs, any_dir):
    expected = []
    for history in by_hand.file_histories(any_dir):
        for delivery in history:
            kind = next((kind for kind in FILE_KINDS if delivery.is_a(kind)), None)
            expected.append(
                {
                    "file_id": delivery.file_id,
                    **delivery.file,
                    "kind": kind.name if kind else "other",
                    "is_newest": delivery is history[-1],
                    "data_lines": len(delivery.lines),
                    "header_columns": kind and len(delivery.header),
                    "missing_columns": kind
                    and sorted(set(kind.schema.names) - set(delivery.header)),
                    "extra_columns": kind
                    and sorted(set(delivery.header) - set(kind.schema.names)),
                }
            )
    assert_same_rows(runs[jobs.feed_file_inventory], expected)


def test_inferred_schema_matches_reference(runs, any_dir):
    expected = []
    for delivery in by_hand.deliveries(any_dir):
        rows = [
            row
            for row in map(by_hand.fields, delivery.lines.values())
            if row and len(row) == len(delivery.header)
        ]
        for position, name in enumerate(
            delivery.header if delivery.file_name.endswith(".csv") else []
        ):
            values = [
                row[position]
                for row in rows
                if row[position] not in by_hand.NULL_MARKERS
            ]
            inferred_type = "text"
            if rows and all(map(by_hand.DECIMAL.fullmatch, values)):
                all_integers = len(values) == len(rows) and all(
                    re.fullmatch(r"[+-]?\d+", value) for value in values
                )
                inferred_type = "integer" if all_integers else "float"
            counts = {"value_count": len(values), "null_count": len(rows) - len(values)}
            column_metadata = {
                "file_id": delivery.file_id,
                "position": position,
                "column_name": name,
            }
            expected.append(column_metadata | counts | {"inferred_type": inferred_type})
    assert_same_rows(runs[jobs.infer_feed_schema], expected)


def test_revision_changes_match_reference(runs, any_dir):
    def group_by_match_key(delivery):
        rows_by_key = defaultdict(set)
        for row in delivery.rows(MATCH_FILES):
            rows_by_key[tuple(row[name] for name in MATCH_KEY)].add(tuple(row.values()))
        return dict(rows_by_key)

    expected = []
    for history in by_hand.file_histories(any_dir, MATCH_FILES):
        if len(history) > 1:
            previous, current = map(group_by_match_key, history[-2:])
            for key in previous.keys() | current.keys():
                if previous.get(key) != current.get(key):
                    change = (
                        "added"
                        if key not in previous
                        else "withdrawn" if key not in current else "changed"
                    )
                    expected.append(
                        history[0].file | dict(zip(MATCH_KEY, key)) | {"change": change}
                    )
    assert expected
    assert_same_rows(runs[jobs.file_revision_changes], expected)


def test_incremental_load_matches_full_load(runs, any_dir):
    expected = []
    for history in by_hand.file_histories(any_dir, MATCH_FILES):
        latest_delivery, rows = history[-1], history[-1].rows(MATCH_FILES)
        expected.append(
            {
                **latest_delivery.file,
                "file_id": latest_delivery.file_id,
                "deliveries": len(history),
                "loaded_rows": len(rows),
                "rejected_lines": len(latest_delivery.faults(MATCH_FILES)),
                "last_date": max((row["tourney_date"] for row in rows), default=None),
            }
        )
    assert_same_rows(runs[incremental_file_load], expected)


def test_files_to_match_dataset_reports_counts_per_stage(runs, any_dir):
    loaded_rows = [
        row
        for history in by_hand.file_histories(any_dir, MATCH_FILES)
        for row in history[-1].rows(MATCH_FILES)
    ]
    clean_rows = [
        row
        for row in loaded_rows
        if row["tourney_date"].year >= 1991
        and row["tourney_level"] in ("G", "F", "M", "A")
        and "Laver Cup" not in (row["tourney_name"] or "")
    ]
    tournament_rows = list(
        {tuple(row.values())[:6]: row for row in clean_rows}.values()
    )
    stages = {
        "ingest_match_files": loaded_rows,
        "clean_matches": clean_rows,
        "player_history": clean_rows * 2,
        "tournament_info": tournament_rows,
        "match_dataset": clean_rows,
    }
    ids_by_stage_year = defaultdict(list)
    for stage, rows in stages.items():
        for row in rows:
            ids_by_stage_year[stage, row["tourney_date"].year].append(row["tourney_id"])
    assert_same_rows(
        runs[jobs.files_to_match_dataset],
        [
            {
                "stage": stage,
                "tourney_year": year,
                "row_count": len(tourney_ids),
                "tournaments": len(set(tourney_ids)),
            }
            for (stage, year), tourney_ids in ids_by_stage_year.items()
        ],
    )


@pytest.fixture
def files_dir(tmp_path):
    match_lines = [
        f"T,A,19950102,{match_num},1,2,{60 + match_num}" for match_num in range(1, 41)
    ]
    lines_by_file = {
        "north/atp_matches_1995.csv": [HEADER, *match_lines],
        "south é+%/atp_matches_1996.csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}loser_id,winner_id,match_num,tourney_date,tourney_level,tourney_id",
            "1,2,1,19960101,G,U",
            "1,2,x,19960101,G,U",
        ],
        "north/atp_matches_doubles_1995.csv": [HEADER, match_lines[0]],
    }
    for name, lines in lines_by_file.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())
    return tmp_path / "files"


def test_row_order_is_preserved_when_files_are_split_across_partitions(
    spark, files_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set(WHOLE_FILE_SETTING, "200")
    lines_df = csv_feed.read_files(session, str(files_dir), MATCH_FILES)
    rows = sorted(
        collect_rows(csv_feed.with_row_ids(csv_feed.loaded_rows(lines_df))),
        key=lambda row: row["row_id"],
    )
    assert [row["match_num"] for row in rows] == [*range(1, 41), 1]
    assert (rows[-1]["folder"], rows[-1]["winner_id"], rows[-1]["tourney_date"]) == (
        "south é+%",
        2,
        date(1996, 1, 1),
    )
    assert collect_column(
        csv_feed.quarantined_lines(lines_df), "reason", "line_text"
    ) == ["bad_number"]


def test_headers_are_not_quarantined_when_input_splits_change(spark, files_dir):
    session = spark.newSession()
    session.conf.set(WHOLE_FILE_SETTING, "0")
    lines_df = csv_feed.read_files(session, str(files_dir), MATCH_FILES)
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    assert Counter(row["outcome"] for row in collect_rows(lines_df)) == {
        "loaded": 41,
        "quarantined": 1,
    }


def test_tournament_dataset_ignores_header_case_and_resumes_without_source_files(
    spark, tmp_path
):
    source_dir = tmp_path / "files"
    stages_dir = tmp_path / "stages"
    source_dir.mkdir()
    lines = [
        "TOURNEY_ID,tourney_name,tourney_level,tourney_date,match_num,round,"
        "winner_id,winner_name,loser_id,w_1stIn,w_1stin",
        "T,Open,A,19950102,1,SF,1,Ana,2,10,99",
        "T,Open,A,19950102,2,SF,1,Ana,2,10,99",
        "T,Open,A,19950102,3,F,1,Ana,2,11,99",
        "U,Cup,A,19950109,1,F,1,Ana,2,50,99",
        "V,Low,C,19950116,1,F,1,Ana,2,19,99",
        "cut,short",
    ]
    (source_dir / "atp_matches_1995.csv").write_text("\n".join(lines))
    summary = collect_rows(
        prepare_tournament_dataset(spark, str(source_dir), str(stages_dir))
    )
    column_stats = {
        (row["stage"], row["column_name"]): (
            row["row_count"],
            row["null_count"],
            row["mean"],
        )
        for row in summary
    }
    assert len(column_stats) == len(summary) == 192
    assert column_stats["ingest_match_files", "w_1stin"] == (5, 0, 20)
    assert column_stats["clean_matches", "loser_name"] == (4, 4, None)
    assert column_stats["player_snapshots", "tourney_date"] == (2, 0, None)
    assert column_stats["tournament_dataset", "1stin_mean"] == (
        4,
        3,
        pytest.approx(31 / 3),
    )
    assert any(
        ",10.33," in part.read_text()
        for part in (stages_dir / "tournament_dataset_csv").glob("*.csv")
    )

    (stages_dir / "player_profiles" / "_SUCCESS").unlink()
    (stages_dir / "player_profiles" / "part-99999.parquet").write_text("cut short")
    assert_same_rows(
        prepare_tournament_dataset(spark, str(tmp_path / "gone"), str(stages_dir)),
        summary,
    )
    with pytest.raises(FileNotFoundError):
        prepare_tournament_dataset(spark, None, str(tmp_path / "new"))


def test_large_delivery_is_restored_as_part_files_and_read_as_one_file(spark, tmp_path):
    match_lines = [f"T,A,19950102,{match_num},1,2," for match_num in range(1, 26)]
    archive_df = samples.make_input_df(
        spark, "feed_lines", samples.make_delivery_rows(1, [HEADER, *match_lines])
    )
    feed_archive.restore_files(archive_df, str(tmp_path / "files"), lines_per_part=2)
    lines_df = csv_feed.read_files(spark, str(tmp_path / "files"), MATCH_FILES)
    assert len(list(tmp_path.rglob("part-*"))) == 13
    assert Counter(row["outcome"] for row in collect_rows(lines_df)) == {"loaded": 25}
    assert collect_column(
        csv_feed.with_row_ids(lines_df), "match_num", "row_id"
    ) == list(range(1, 26))


def test_preparation_resumes_after_failure_and_rebuilds_when_files_change(
    spark, files_dir, tmp_path, monkeypatch
):
    stages_dir = tmp_path / "stages"

    def list_part_files(stage: str) -> set[str]:
        return {path.name for path in (stages_dir / stage).glob("*.parquet")}

    def fail_after_partial_write(_):
        (stages_dir / "player_history").mkdir()
        (stages_dir / "player_history" / "part-00000.parquet").write_text("cut short")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(form, "history", fail_after_partial_write)
        prepare_match_dataset(spark, str(files_dir), str(stages_dir))
    completed_files = list_part_files("clean_matches")

    prepare_match_dataset(spark, str(files_dir), str(stages_dir))
    assert list_part_files("clean_matches") == completed_files
    rolling_minutes = collect_column(
        read_table(spark, str(stages_dir / "match_dataset")),
        "minutes_sum_last5",
        "row_id",
    )
    assert (len(rolling_minutes), rolling_minutes[:3]) == (41, [None, 61.0, 123.0])

    (files_dir / "north" / "atp_matches_1995.csv").write_text(HEADER)
    prepare_match_dataset(spark, str(files_dir), str(stages_dir))
    assert read_table(spark, str(stages_dir / "match_dataset")).count() == 1
