"""Reshape matches to each player's perspective and randomise sides to prevent label leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from courtform.functions.hashing import random_bit
from courtform.schemas import PLAYER_DETAILS, SERVE_STATS

SEED = 42

# Matches only have their tournament's date, so the match number is used as a proxy for time.
MATCH_ORDER = ("tourney_date", "tourney_id", "match_num", "row_id")
# If a player is both winner and loser for the same match key, the win sorts first.
APPEARANCE_ORDER = ("tourney_date", "tourney_id", "match_num", "-results", "row_id")

_PLAYER_COLUMNS = [f"player_{detail}" for detail in PLAYER_DETAILS] + [
    f"p_{stat}" for stat in SERVE_STATS
]
_OPPONENT_COLUMNS = [f"opponent_{detail}" for detail in PLAYER_DETAILS] + [
    f"o_{stat}" for stat in SERVE_STATS
]
_WINNER_COLUMNS = [f"winner_{detail}" for detail in PLAYER_DETAILS] + [
    f"w_{stat}" for stat in SERVE_STATS
]
_LOSER_COLUMNS = [f"loser_{detail}" for detail in PLAYER_DETAILS] + [
    f"l_{stat}" for stat in SERVE_STATS
]
# Maps each player/opponent column to (source column for a win, source column for a loss).
_SOURCE_COLUMNS = dict(
    zip(
        _PLAYER_COLUMNS + _OPPONENT_COLUMNS,
        zip(_WINNER_COLUMNS + _LOSER_COLUMNS, _LOSER_COLUMNS + _WINNER_COLUMNS),
    )
)
_MIRRORED = dict(
    zip(_PLAYER_COLUMNS + _OPPONENT_COLUMNS, _OPPONENT_COLUMNS + _PLAYER_COLUMNS)
)


def mirror_column_name(column: str) -> str:
    """Map a player column name to its opponent counterpart and vice versa, leaving other names unchanged."""
    return _MIRRORED.get(column, column)


def orient(matches: DataFrame, results: Column) -> DataFrame:
    """Reshape each match to the winner's perspective where ``results`` is 1 and the loser's where it is 0.

    That side's columns get the ``player_`` and ``p_`` prefixes; the other side's get ``opponent_`` and ``o_``.
    """
    input_cols = matches.columns
    shared_cols = [
        f"`{name}`"
        for name in input_cols
        if name not in _WINNER_COLUMNS and name not in _LOSER_COLUMNS
    ]
    oriented_exprs = [
        f"IF(results = 1, {win_col}, {loss_col}) AS {name}"
        for name, (win_col, loss_col) in _SOURCE_COLUMNS.items()
        if win_col in input_cols and loss_col in input_cols
    ]
    return matches.withColumn("results", results).selectExpr(
        *shared_cols, *oriented_exprs, "results"
    )


def appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one per player, in a single scan that preserves column pruning."""
    return orient(matches, expr("explode(array(1, 0))"))


def winning_side(seed: int = SEED) -> Column:
    """Return an expression that is 0 if the match winner is assigned to player 1, and 1 otherwise."""
    return random_bit(["row_id"], "sides", seed)


def assign_sides(matches: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``player_1``, ``player_2`` and the label ``winner``, which is 0 if player 1 won and 1 otherwise.

    The pseudorandom assignment depends only on ``row_id`` and the seed, so it is deterministic across runs.
    """
    return matches.withColumn("winner", winning_side(seed)).withColumns(
        {
            "player_1": expr("IF(winner = 0, winner_id, loser_id)"),
            "player_2": expr("IF(winner = 0, loser_id, winner_id)"),
        }
    )


def with_other_side(
    appearances_df: DataFrame, columns: Sequence[str], suffix: str = "_p2"
) -> DataFrame:
    """Copy columns from the opponent's row of each match, using a window to avoid a self-join's second scan."""
    over_clause = "OVER (PARTITION BY row_id ORDER BY results ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return appearances_df.selectExpr(
        "*",
        *(
            f"IF(results = 1, first({name}) {over_clause}, last({name}) {over_clause}) AS {name}{suffix}"
            for name in columns
        ),
    )
