"""Column names and declared schemas of the source data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIMESTAMP = DateType(), TimestampType()

# Aces, double faults, serve points, first serves in, points won on first and on second serve,
# service games, break points saved and break points faced.
SERVE_STATS = (
    "ace",
    "df",
    "svpt",
    "1stin",
    "1stwon",
    "2ndwon",
    "svgms",
    "bpsaved",
    "bpfaced",
)
PLAYER_DETAILS = (
    "id",
    "seed",
    "entry",
    "name",
    "hand",
    "ht",
    "ioc",
    "age",
    "rank",
    "rank_points",
)
TOURNAMENT_DETAILS = (
    "tourney_name",
    "surface",
    "draw_size",
    "tourney_level",
    "tourney_date",
    "tourney_year",
)
MATCH_KEY = ("tourney_id", "tourney_date", "match_num")
SIDES = ("winner", "loser")
SURFACES = ("Hard", "Clay", "Grass", "Carpet")
# The stages of a knockout draw, in playing order.
KNOCKOUT_STAGES = ("R128", "R64", "R32", "R16", "QF", "SF", "F")
FINAL = KNOCKOUT_STAGES[-1]

NUMERIC_DETAILS = ("seed", "ht", "age", "rank", "rank_points")
# Match model features from one player's perspective.
SIDE_INPUTS = (
    "draw_size",
    "tourney_year",
    *(f"player_{attr}" for attr in NUMERIC_DETAILS),
    *(f"opponent_{attr}" for attr in NUMERIC_DETAILS),
    "best_of",
    "minutes",
    "opponent_rank_points_mean_last5",
    "minutes_mean_last5",
    "minutes_sum_last5",
)
# Ordered match model features, as named in scoring requests.
MODEL_INPUTS = (
    "match_num",
    "player_1",
    "player_2",
    *SIDE_INPUTS,
    *(f"{name}_p2" for name in SIDE_INPUTS),
    "draw_size_t",
    "tourney_year_t",
)

_ENTRANT_TYPES = {
    "id": _LONG,
    "seed": _DOUBLE,
    "entry": _TEXT,
    "name": _TEXT,
    "hand": _TEXT,
    "ht": _DOUBLE,
    "ioc": _TEXT,
    "age": _DOUBLE,
}
_FIXTURE_TYPES = {
    "tourney_id": _TEXT,
    "tourney_name": _TEXT,
    "surface": _TEXT,
    "draw_size": _DOUBLE,
    "tourney_level": _TEXT,
    "tourney_date": _DATE,
    "match_num": _INT,
}
_MATCH_TYPES = {
    **_FIXTURE_TYPES,
    **{
        f"{side}_{attr}": dtype
        for side in SIDES
        for attr, dtype in _ENTRANT_TYPES.items()
    },
    "score": _TEXT,
    "best_of": _INT,
    "round": _TEXT,
    "minutes": _DOUBLE,
    **{f"{side[0]}_{stat}": _DOUBLE for side in SIDES for stat in SERVE_STATS},
    **{f"{side}_{attr}": _DOUBLE for side in SIDES for attr in ("rank", "rank_points")},
}
_RANKING_TYPES = {
    "ranking_date": _DATE,
    "rank": _INT,
    "player": _LONG,
    "points": _DOUBLE,
}


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def _build_raw_schema(column_types: dict[str, DataType]) -> StructType:
    """Build an input table schema, where dates are stored as yyyyMMdd integers."""
    return _build_schema(
        {
            name: _INT if dtype == _DATE else dtype
            for name, dtype in column_types.items()
        }
    )


MATCH_COLUMNS = tuple(_MATCH_TYPES)
NUMERIC_MATCH_COLUMNS = tuple(
    name for name, dtype in _MATCH_TYPES.items() if dtype in (_INT, _LONG, _DOUBLE)
)

MATCH_SCHEMA = _build_schema(_MATCH_TYPES)
RANKING_SCHEMA = _build_schema(_RANKING_TYPES)
REQUEST_SCHEMA = _build_schema(
    {"request_id": _LONG, "sent_at": _TIMESTAMP, "body": _TEXT}
)

INPUT_TABLES = {
    "tour_matches": _build_raw_schema({"row_id": _LONG, **_MATCH_TYPES}),
    "tour_rankings": _build_raw_schema({**_RANKING_TYPES, "circuit_id": _LONG}),
    "match_updates": _build_raw_schema(
        {"update_id": _LONG, "issued_at": _TIMESTAMP, **_MATCH_TYPES}
    ),
    "upcoming_matches": _build_raw_schema(
        {
            "fixture_id": _LONG,
            **_FIXTURE_TYPES,
            "best_of": _INT,
            "round": _TEXT,
            "player_1": _LONG,
            "player_2": _LONG,
        }
    ),
    "feed_lines": _build_schema(
        {
            "file_id": _LONG,
            "folder": _TEXT,
            "file_name": _TEXT,
            "modified_at": _TIMESTAMP,
            "line_no": _INT,
            "line_text": _TEXT,
        }
    ),
    "record_requests": REQUEST_SCHEMA,
    "split_requests": REQUEST_SCHEMA,
}
