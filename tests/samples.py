"""Small input tables for tests. All players, events and malformed lines are synthetic."""

import csv
import io
import json
import os
import random
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtform.schemas import (
    INPUT_TABLES,
    KNOCKOUT_STAGES,
    MATCH_COLUMNS,
    MODEL_INPUTS,
    SERVE_STATS,
    SIDES,
)
from courtform.sources.input_tables import input_path

NOON = datetime(2005, 3, 1, 12, tzinfo=timezone.utc)


def match(**overrides) -> dict:
    """Build a raw match that passes cleaning, with only the required columns and level set by default."""
    return {
        "tourney_id": "T",
        "tourney_level": "A",
        "tourney_date": 19950102,
        "match_num": 1,
        "winner_id": 1,
        "loser_id": 2,
    } | overrides


def with_row_ids(matches: list[dict]) -> list[dict]:
    return [{"row_id": row_id} | row for row_id, row in enumerate(matches, start=1)]


def make_delivery_rows(
    file_id: int,
    lines: list[str],
    file_name: str = "atp_matches_1995.csv",
    folder: str = "north",
    age: int = 0,
):
    """Build the archive rows for one file version, last modified ``age`` days before ``NOON``."""
    metadata = {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "modified_at": NOON - timedelta(days=age),
    }
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]


def make_request_rows(bodies: list[str | None], minutes_apart: int = 170) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "sent_at": NOON + timedelta(minutes=minutes_apart * request_id),
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def make_raw_matches_df(spark: SparkSession, *matches: dict) -> DataFrame:
    return make_input_df(spark, "tour_matches", with_row_ids(list(matches)))


def backdate(path, days: int) -> None:
    """Set a file's access and modification times to ``days`` days ago, as if restored from a backup."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            input_path(str(folder), table),
        )
    return str(folder)


# The last two names sort differently by code point than by UTF-16 code unit.
_NAMES = [
    None,
    "",
    "Ana",
    "ana",
    "Ana ",
    " Bo",
    "Zo\u00eb",
    "Zoe\u0308",
    'Cy "Ace", Jr',
    "NA",
    "\uff21",
    "\U0001f3be",
]
_DATES = [
    19901231,
    19910101,
    19910228,
    19910301,
    19910308,
    19920229,
    19920307,
    19940103,
    19940110,
]
_SCORES = [
    *(
        None,
        "",
        "W/O",
        "UNK",
        "6-4 6-4",
        " 7-6(5)  6-7(10) [10-8] ",
        "6-2 3-1 RET",
        "6-5 DEF RET",
        "6-6 [7-7]",
    ),
    *("70-68 100-98", "6-4x 6-4(123) ret", "6-3\t6-3", "4-6 6-0\n", "5-3"),
]


def _edge_case_match(rng: random.Random) -> dict:
    def nullable_float(value):
        return None if rng.random() < 0.25 else float(value)

    row = {
        "tourney_id": rng.choice(["hot", "hot", "hot", "Hot", "b", "c", "d", ""]),
        "tourney_name": rng.choice(["Open"] * 5 + [None, "laver cup", "The Laver Cup"]),
        "surface": rng.choice(["Hard"] * 4 + ["Clay", "hard", None]),
        "draw_size": rng.choice([32.0] * 6 + [None]),
        "tourney_level": rng.choice(
            ["A", "A", "G", "G", "M", "M", "F", "a", "A ", None]
        ),
        "tourney_date": rng.choice(_DATES),
        "match_num": rng.randint(-1, 6),
        "score": rng.choice(_SCORES),
        "best_of": rng.choice([3, 3, 3, 5, None]),
        "round": rng.choice([*KNOCKOUT_STAGES, "F", "RR", "f", None]),
        "minutes": nullable_float(rng.randint(-5, 200)),
    }
    for side in SIDES:
        player_id = rng.choice([2**60 + 1] * 7 + list(range(-1, 13)))
        row |= {
            f"{side}_id": player_id,
            f"{side}_name": _NAMES[
                (player_id + (player_id % 3 == 0 and rng.random() < 0.3)) % len(_NAMES)
            ],
            f"{side}_hand": rng.choice(["R"] * 20 + ["L", None]),
            f"{side}_ht": (
                nullable_float(180 + player_id % 7 + (rng.random() < 0.05))
                if player_id != 8
                else None
            ),
            f"{side}_age": nullable_float(rng.randint(170, 350) / 10),
            f"{side}_rank": nullable_float(rng.randint(0, 9)),
            f"{side}_rank_points": nullable_float(rng.randint(0, 900)),
            **{
                f"{side[0]}_{stat}": nullable_float(rng.randint(-1, 40))
                for stat in SERVE_STATS
            },
        }
    return row


def csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _edge_case_feed(rng: random.Random) -> list[dict]:
    def format_field(value) -> str:
        return "" if value is None else str(value).replace("\n", "")

    def to_csv_lines(columns, matches) -> list[str]:
        return [
            csv_line(columns),
            *(
                csv_line(format_field(row.get(name, "N/A")) for name in columns)
                for row in matches
            ),
        ]

    matches = [_edge_case_match(rng) for _ in range(30)]
    short_header = (
        "tourney_id,tourney_date,match_num,winner_id,loser_id,minutes,tourney_name"
    )
    edge_case_lines = [
        *(
            short_header,
            "",
            " ",
            short_header,
            "T,19950102,1,1,2,90",
            "T,19950102,1,1,2,90,x,y",
            'T,19950102,1,1,2,90,"open',
        ),
        *(
            'T,19950102,2,1,2,+90.50,"a ""b"", c"',
            'T,19950102,3.00,1,-2,NaN,5" tall',
            'T,19950102,4,1,2,"7","NA"',
        ),
        *(
            '"",19950102,5,1,2,,',
            "T,19950230,6,1,2,,",
            "T,1995012,7,1,2,,",
            "T,19950102.0,8,1,2,,",
        ),
        *(
            "T,19950102,9.5,1,2,,",
            "T,19950102,2147483648,1,2,,",
            "T,19950102,10,9223372036854775807,2,null, pad ",
        ),
        *(
            "T,19950102,11,1,2,1e3,",
            "T,19950102,12,1,2, 9,",
            "T,19950102,13,1,NA,x,",
            'T,19950102,14,1,2,,"a"b',
        ),
        *(
            "T,19950102,11,1,2,1e3,",
            "T,19950102,15,1,2,,back\\slash",
            f'T,19950102,16,1,2,,"{"long, " * 3000}"',
        ),
    ]
    revised_matches = (
        [row | {"minutes": 1.0} for row in matches[:3]]
        + matches[3:14]
        + matches[3:5]
        + matches[20:]
    )
    ranking_lines = [
        "\ufeffplayer,rank,ranking_date,events",
        "7,1.0,19950102,3",
        "7,1T,19950102,3",
        ",2,19950102,3",
        "8,2",
    ]
    return [
        *make_delivery_rows(1, to_csv_lines(MATCH_COLUMNS, matches[:20]), age=9),
        *make_delivery_rows(
            2, edge_case_lines, "atp_matches_1996.csv", folder="south 100%+=x"
        ),
        *make_delivery_rows(3, edge_case_lines, "atp_matches_1996.csv.bak"),
        *make_delivery_rows(
            4,
            ["\ufeff" + short_header, "T,19970106,1,1,2,60,Open"],
            "atp_matches_1997.csv",
            age=5,
        ),
        *make_delivery_rows(
            5, to_csv_lines(["court", *reversed(MATCH_COLUMNS)], revised_matches), age=2
        ),
        *make_delivery_rows(6, ranking_lines, "atp_rankings_90s.csv"),
        *make_delivery_rows(
            7,
            ["ranking_date,rank,player,points", "19950102,1,7,10.5", "19950102,1,7,x"],
            "atp_rankings.csv",
        ),
        *make_delivery_rows(8, to_csv_lines(MATCH_COLUMNS, matches[:2]), age=20),
        *make_delivery_rows(9, [short_header], "atp_matches_1997.csv", age=5),
        *make_delivery_rows(
            10, ["tourney_id,match_num", "T,1"], "atp_matches_1998.csv", folder="007"
        ),
        *make_delivery_rows(11, edge_case_lines[:9], "ATP_MATCHES_1999.CSV"),
    ]


_JSON_VALUES = [
    *(
        "1",
        "-2.5",
        "1E2",
        "1e999",
        "123456789012345678901234567890",
        "true",
        "false",
        "null",
        "[1]",
        '{"a":1,"a":2}',
    ),
    *(
        '"+7"',
        '" 8 "',
        '"1e2"',
        '""',
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"12,5"',
        '"0x1F"',
        '"true"',
        '"9\\n"',
        '"1e999"',
    ),
]
_INVALID_JSON_BODIES = [
    None,
    "",
    "best_of=5",
    '{"data":[{"best_of":',
    "{'data':[]}",
    '{"data":[{"best_of":NaN}]}',
    "1,2",
    "[]]",
]


def _edge_case_record_bodies() -> list[str | None]:
    all_features_body = json.dumps(
        {
            "data": [
                dict.fromkeys(MODEL_INPUTS[:20], 1),
                dict.fromkeys(MODEL_INPUTS[20:]),
            ]
        }
    )
    return [
        '{"data":['
        + ",".join(f'{{"minutes":{value}}}' for value in _JSON_VALUES)
        + "]}",
        '{"data":[{"best_of":3,"Best_Of":4,"best_of":5,"note":{"minutes":1}},{}],"other":1}',
        '{"data":7,"data":[{"draw\\u005fsize":32}]}',
        *(
            all_features_body,
            f" {all_features_body}\n",
            '{"data":[]}',
            '{"data":[]} trailing',
            '{"data":[]}{"data":[]}',
        ),
        *(
            '{"Data":[]}',
            '{"data":null}',
            '{"data":{}}',
            '{"data":"[]"}',
            '{"data":[{},1]}',
            '{"data":[null]}',
        ),
        *('{"data":["{}"]}', '[{"data":[]}]', "null", "7", *_INVALID_JSON_BODIES),
    ]


def _edge_case_split_bodies() -> list[str | None]:
    def make_body(index="[4]", columns='["best_of"]', data="[[3]]"):
        return f'{{"dataframe_split":{{"index":{index},"columns":{columns},"data":{data}}}}}'

    values = "[" + ",".join(f"[0,{value}]" for value in _JSON_VALUES) + "]"
    return [
        make_body(
            json.dumps([2**40] * len(_JSON_VALUES)), '["court","minutes"]', values
        ),
        make_body(
            "[-1]",
            json.dumps(MODEL_INPUTS[::-1]),
            json.dumps([list(range(len(MODEL_INPUTS)))]),
        ),
        *(
            make_body(),
            make_body("[]", data="[]"),
            make_body(columns="[]", data="[[]]"),
            make_body() + "}",
            f"[{make_body()}]",
        ),
        *(
            make_body(index)
            for index in ("[4,5]", '["4"]', "[4.0]", "[true]", "[null]", "4", "null")
        ),
        *(
            make_body(columns=columns)
            for columns in ("[1]", "[null]", '"best_of"', "[]")
        ),
        *(
            make_body(data=data)
            for data in ("[3]", "[null]", '[{"best_of":3}]', "[[3,4]]", "[]")
        ),
        *(
            make_body(columns='["a","a"]', data="[[1,2]]"),
            '{"dataframe_split":[]}',
            "{}",
            *_INVALID_JSON_BODIES,
        ),
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate input tables with many nulls, ties, duplicates, near-duplicate names and skewed keys."""
    rng = random.Random(seed)
    matches = [_edge_case_match(rng) for _ in range(260)]
    matches += [matches[0] | match(tourney_name="Open", tourney_date=19920229)] * 60
    rng.shuffle(matches)
    updates = [
        {"update_id": update_id, "issued_at": NOON + timedelta(hours=rng.randint(0, 3))}
        | _edge_case_match(rng)
        for update_id in range(150)
    ]
    updates += updates[:20]
    rng.shuffle(updates)
    rankings = [
        {
            "circuit_id": rng.choice([1, 1, 2]),
            "ranking_date": rng.choice([*_DATES, 19910107, 19910114, 19910121]),
            "rank": rng.choice([1, 1, 2, 3, 7]),
            "player": rng.choice([1, 1, 1, 2, 3, 4, 5, 12, 99, 2**60 + 1]),
            "points": rng.choice([None, 10.0, 20.0]),
        }
        for _ in range(220)
    ]
    rankings.append(
        {
            "circuit_id": 3,
            "ranking_date": 19910101,
            "rank": 4,
            "player": 1,
            "points": None,
        }
    )
    fixtures = [
        _edge_case_match(rng)
        | {"fixture_id": fixture_id}
        | {
            side: rng.choice([None, 1, 2, 3, 99, 2**60 + 1])
            for side in ("player_1", "player_2")
        }
        for fixture_id in range(40)
    ]
    record_requests = make_request_rows(_edge_case_record_bodies())
    split_requests = make_request_rows(_edge_case_split_bodies())
    return {
        "tour_matches": with_row_ids(matches),
        "tour_rankings": rankings,
        "match_updates": updates,
        "upcoming_matches": fixtures,
        "feed_lines": _edge_case_feed(rng),
        "record_requests": record_requests + record_requests[::3],
        "split_requests": split_requests + split_requests[::3],
    }
