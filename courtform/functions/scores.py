"""Reading tennis scores such as ``6-4 6-7(5) [10-8]`` or ``6-2 3-1 RET``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
    zip_with,
)

# A set score in games, optionally followed by the loser's tie-break points in parentheses.
_SET_PATTERN = r"([0-9]{1,2}-[0-9]{1,2})(?:\([0-9]{1,2}\))?"
# A tie-break played in place of the last set.
_MATCH_TIE_BREAK_PATTERN = r"\[([0-9]{1,2}-[0-9]{1,2})\]"
# Tokens that mark an early end, in order of precedence.
_EARLY_ENDINGS = {"W/O": "walkover", "RET": "retired", "DEF": "default"}


def _extract_score_pairs(score: Column, pattern: str) -> Column:
    """Extract a [winner, loser] score pair from each space-separated token matching ``pattern``."""
    tokens = regexp_extract_all(
        coalesce(score, lit("")), lit(f"(?<![^ ]){pattern}(?![^ ])")
    )
    return transform(tokens, lambda pair: split(pair, "-").cast("array<int>"))


def _wins_set(games_won: Column, games_lost: Column) -> Column:
    return (
        ((games_won >= 6) & (games_won - games_lost >= 2))
        | ((games_won == 7) & (games_lost == 6))
    ).cast("int")


def parse_score_totals(score: Column) -> Column:
    """Parse a score into the array [winner's sets, loser's sets, winner's games, loser's games].

    Game totals include unfinished sets; set totals do not. Unrecognized tokens are ignored.
    """
    zero = lit(0)
    sets = transform(
        _extract_score_pairs(score, _SET_PATTERN),
        lambda games: array(
            _wins_set(games[0], games[1]),
            _wins_set(games[1], games[0]),
            games[0],
            games[1],
        ),
    )
    tie_breaks = transform(
        _extract_score_pairs(score, _MATCH_TIE_BREAK_PATTERN),
        lambda points: array(
            (points[0] > points[1]).cast("int"),
            (points[1] > points[0]).cast("int"),
            zero,
            zero,
        ),
    )
    return aggregate(
        concat(sets, tie_breaks),
        array_repeat(zero, 4),
        lambda acc, set_totals: zip_with(acc, set_totals, lambda x, y: x + y),
    )


def completion_status(score: Column, finished_sets: Column) -> Column:
    """Classify how the match ended: walkover, retired, default, played or unknown."""
    tokens = split(score, " ")
    early_statuses = [
        when(array_contains(tokens, token), status)
        for token, status in _EARLY_ENDINGS.items()
    ]
    return coalesce(
        *early_statuses, when(finished_sets > 0, "played").otherwise("unknown")
    )
