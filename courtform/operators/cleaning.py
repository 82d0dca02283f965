"""Filter raw results to the tour-level matches used for features, and normalize column types."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from courtform.functions.dates import parse_date_key
from courtform.functions.numbers import (
    finite_or_null,
    percent,
    round_half_even,
    parse_double,
)

# First season with recorded serve statistics.
FIRST_SEASON = 1991
# Majors, season finals, masters and other tour events.
TOUR_LEVELS = ("G", "F", "M", "A")
# A team exhibition that the source classifies as a tour event.
EXCLUDED_EVENTS = "Laver Cup"
OUTCOME_KEPT = "kept"


def with_date(df: DataFrame, column: str) -> DataFrame:
    """Parse a yyyyMMdd column as a date, unless it already has date type."""
    return (
        df
        if dict(df.dtypes)[column] == "date"
        else df.withColumn(column, parse_date_key(column))
    )


def with_season(matches: DataFrame) -> DataFrame:
    """Convert ``tourney_date`` to a date and add ``tourney_year``."""
    return with_date(matches, "tourney_date").withColumn(
        "tourney_year", year("tourney_date")
    )


def require_valid_dates(df: DataFrame, column: str) -> None:
    """Fail fast on invalid dates, including those in rows that a later filter would prune."""
    with_date(df, column).agg(F.min(column)).collect()


def filter_since_date(matches: DataFrame, start_date: date) -> DataFrame:
    """Keep tournaments that start on or after ``start_date``. Raw dates are compared in their stored format
    to allow predicate pushdown."""
    is_date = dict(matches.dtypes)["tourney_date"] == "date"
    return matches.filter(
        col("tourney_date")
        >= (start_date if is_date else int(start_date.strftime("%Y%m%d")))
    )


def _is_at_level(levels: Sequence[str]) -> Column:
    return col("tourney_level").isin(*levels)


def _name_does_not_match(pattern: str) -> Column:
    name = col("tourney_name")
    # Use a substring search for literal patterns: it runs on the stored bytes, while a regex decodes every name.
    return name.isNull() | ~(
        name.contains(pattern)
        if re.fullmatch("[A-Za-z0-9 ]+", pattern)
        else name.rlike(pattern)
    )


def filter_since_season(matches: DataFrame, season: int = FIRST_SEASON) -> DataFrame:
    """Keep matches dated on or after January 1 of ``season``."""
    return filter_since_date(matches, date(season, 1, 1))


def filter_levels(matches: DataFrame, levels: Sequence[str] = TOUR_LEVELS) -> DataFrame:
    """Keep matches whose tournament level is in ``levels``. Rows with a null level are dropped."""
    return matches.filter(_is_at_level(levels))


def exclude_events(matches: DataFrame, pattern: str = EXCLUDED_EVENTS) -> DataFrame:
    """Drop events whose name contains a match for a case-sensitive regex. Rows with a null name are kept."""
    return matches.filter(_name_does_not_match(pattern))


def clean(
    raw_df: DataFrame,
    first_season: int = FIRST_SEASON,
    levels: Sequence[str] = TOUR_LEVELS,
    excluded_events: str = EXCLUDED_EVENTS,
) -> DataFrame:
    """Apply the season, level and event filters, then parse the date and add the season."""
    return with_season(
        exclude_events(
            filter_levels(filter_since_season(raw_df, first_season), levels),
            excluded_events,
        )
    )


def cleaning_outcome() -> Column:
    """Return the first ``clean`` rule that drops a match, or ``OUTCOME_KEPT``. Requires ``tourney_year``."""
    return (
        when(col("tourney_year") < FIRST_SEASON, f"before_{FIRST_SEASON}")
        .when(~_is_at_level(TOUR_LEVELS).eqNullSafe(True), "other_level")
        .when(~_name_does_not_match(EXCLUDED_EVENTS), "excluded_event")
        .otherwise(OUTCOME_KEPT)
    )


def cleaning_outcomes_by_season(raw_df: DataFrame) -> DataFrame:
    """Count matches and tournaments by season and cleaning outcome, with each outcome's share of the season."""
    counts = (
        with_season(raw_df)
        .groupBy("tourney_year", cleaning_outcome().alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("tourney_id").alias("tournaments"),
        )
    )
    season_total = F.sum("row_count").over(Window.partitionBy("tourney_year"))
    return counts.withColumn("pct_of_year", percent(col("row_count"), season_total))


def conform_types(
    df: DataFrame,
    dates: Sequence[str] = (),
    ints: Sequence[str] = (),
    rounded: Sequence[str] = (),
    decimals: int = 2,
) -> DataFrame:
    """Cast ``dates`` to date and ``ints`` to integer, and apply half-even rounding to ``rounded``."""
    return df.withColumns(
        {name: col(name).cast("date") for name in dates}
        | {name: col(name).cast("int") for name in ints}
        | {name: round_half_even(col(name), decimals) for name in rounded}
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast columns (all string columns by default) to double. Unparseable and non-finite values become null."""
    dtypes = dict(df.dtypes)
    if columns is None:
        columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    return df.withColumns(
        {
            name: (
                parse_double(col(name))
                if dtypes[name] == "string"
                else finite_or_null(col(name).cast("double"))
            )
            for name in columns
        }
    )
