"""Numeric conversions, ratios and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

# A decimal number with optional sign and exponent. Spark's cast also accepts "1d", "NaN" and hex floats.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_double(text: Column) -> Column:
    """Parse text as a double, ignoring surrounding spaces. Return null unless it is a finite decimal number."""
    return when(
        fully_matches(text, f" *{DECIMAL_PATTERN} *"),
        finite_or_null(text.try_cast("double")),
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage (0-100) of ``total``, or null if the total is 0."""
    return try_divide(part * 100.0, total)


def win_ratio(wins: Column, losses: Column) -> Column:
    """Return the fraction (0-1) of matches won, or null if none were played."""
    return try_divide(wins, wins.cast("long") + losses)


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision as NumPy does.

    The double for 1.015 is slightly below that value, so it rounds to 1.01 here but 1.02 with ``bround``.
    """
    scale = float(10**decimals)
    return rint(number * scale) / scale


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def rank_baseline_score(winner_rank: Column, loser_rank: Column) -> Column:
    """Score the baseline that predicts the better-ranked player: 1 if correct, 0 if wrong and 0.5 on a tie.

    Unranked players are placed below all ranked players.
    """
    unranked = lit(float("inf"))
    winner = coalesce(winner_rank, unranked)
    loser = coalesce(loser_rank, unranked)
    return when(winner < loser, 1.0).when(winner > loser, 0.0).otherwise(0.5)
