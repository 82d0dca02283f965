"""Lines are paired with their file's header in a single scan, regardless of file size. The test files are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit, regexp_replace

from courtform.session import clone_session
from courtform.sources import csv_feed, text_files
from courtform.sources.csv_feed import RANKING_FILES
from courtform.sources.text_files import WHOLE_FILE_SETTING, TextFiles
from tests.checks import bytes_read, get_executed_plan, collect_rows

CONTENTS = {
    "north/repeats": b"a,b\na,b\n1,2\na,b\n" + b"3,4\n" * 90 + b"a,b\n5,6",
    "north/marked": "\N{ZERO WIDTH NO-BREAK SPACE}b,a\r\n".encode()
    + "\u00e9,\U0001f3be\r\n".encode() * 40,
    "north/old_line_ends": b"a\r1\r\r2\r",
    "north/header_beyond_a_split": b"h" * 350 + b"\nfirst\nsecond\n",
    "north/blank_header": b"\n" + b"a,b\n" * 60,
    "south 5%+/repeats": b"c\n" + b"7\n" * 3,
    "south 5%+/header_only": b"a,b",
    "south 5%+/empty": b"",
}


def _write(root, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def _session_with_size_limits(spark, whole_file_bytes: int, split_bytes: int):
    spark_conf = {
        WHOLE_FILE_SETTING: str(whole_file_bytes),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }
    return clone_session(
        spark, spark_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def _strip_bom(headers):
    return headers.withColumn(
        "header", regexp_replace("header", "^\N{ZERO WIDTH NO-BREAK SPACE}", "")
    )


@pytest.mark.parametrize(
    ("whole_file_bytes", "split_bytes", "broadcast_headers"),
    [(10_000, 100, 9), (200, 100, 9), (0, 10_000, 9), (0, 100, 0)],
)
def test_each_data_line_has_file_header_and_unique_position(
    spark, tmp_path, monkeypatch, whole_file_bytes, split_bytes, broadcast_headers
):
    monkeypatch.setattr(text_files, "MAX_BROADCAST_HEADERS", broadcast_headers)
    expected = []
    for name, content in sorted(CONTENTS.items()):
        header, *body = re.split("\r\n|\r|\n", content.decode("utf-8-sig"))
        expected += [(*name.split("/"), header, line) for line in body if line]

    files = TextFiles(
        _session_with_size_limits(spark, whole_file_bytes, split_bytes),
        _write(tmp_path, CONTENTS),
        lit(True),
    )
    lines_df = files.lines(_strip_bom).filter("line_text != ''")
    actual = sorted(
        lines_df.select("place", "folder", "file_name", "header", "line_text").collect()
    )
    assert [row[1:] for row in actual] == expected
    assert len({row.place for row in actual}) == len(actual)
    assert broadcast_headers or "Broadcast" not in get_executed_plan(lines_df)


def test_header_extraction_reads_only_start_of_file(spark, tmp_path):
    contents = {
        f"north/{name}": name.encode() + (b"\n" + b"x" * 199) * 50_000 for name in "abc"
    }
    files = TextFiles(spark, _write(tmp_path, contents), lit(True))
    bytes_before = bytes_read(spark)
    headers = files.large_headers(_strip_bom).collect()
    assert sorted((row.path[-1], row.header) for row in headers) == [
        ("a", "a"),
        ("b", "b"),
        ("c", "c"),
    ]
    assert bytes_read(spark) - bytes_before <= 3 * 2**17


def test_ingest_reads_small_files_once_and_skips_non_matching_files(spark, tmp_path):
    content = (
        b"ranking_date,rank,player,note\n"
        + (b"19950102,1,7," + b"x" * 500 + b"\n") * 1000
    )
    names = [
        "north/atp_rankings_90s.csv",
        "south/atp_rankings_90s.csv",
        "south/atp_rankings_90s.csv.bak",
    ]
    root = _write(tmp_path / "files", dict.fromkeys(names, content))
    bytes_before = bytes_read(spark)
    ingested_df = csv_feed.ingest(spark, root, RANKING_FILES, str(tmp_path / "table"))
    assert bytes_read(spark) - bytes_before == 2 * len(content)
    assert csv_feed.loaded_rows(ingested_df).count() == 2000


def test_large_files_are_parsed_without_shuffle(spark, tmp_path):
    header = "player,rank,ranking_date"
    lines = [header, *(f"{player},1,19950102" for player in range(50)), header]
    contents = {
        "north/atp_rankings.csv": "\n".join(lines).encode(),
        "south/atp_rankings.csv": b"rank\n1",
    }
    parsed_df = csv_feed.read_files(
        _session_with_size_limits(spark, 100, 300),
        _write(tmp_path, contents),
        RANKING_FILES,
    )

    plan = get_executed_plan(parsed_df)
    assert [
        plan.count(node)
        for node in ("FileScan text", "FileScan binaryFile", " Exchange")
    ] == [1, 1, 0]
    assert sorted(
        row["player"] for row in collect_rows(csv_feed.loaded_rows(parsed_df))
    ) == list(range(50))
    quarantined = {
        row["line_text"]: row["reason"]
        for row in collect_rows(csv_feed.quarantined_lines(parsed_df))
    }
    assert quarantined == {header: "bad_date", "1": "missing_key"}


def test_empty_directory_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert csv_feed.ingest(
        spark, str(tmp_path / "files"), RANKING_FILES, str(tmp_path / "table")
    ).isEmpty()
