"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    date_sub,
    expr,
    floor,
    next_day,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_date_key(column: str) -> Column:
    """Parse a yyyyMMdd integer column as a date. An invalid date fails the job."""
    date_key = f"`{column}`"
    return expr(f"""CASE WHEN {date_key} IS NOT NULL THEN coalesce(
                make_date(int({date_key} div 10000), int({date_key} div 100 % 100), int({date_key} % 100)),
                raise_error(concat('Not a real day: ', {date_key}))
            ) END""")


def format_date(date: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_format(date, "yyyy-MM-dd")


def to_date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer, the inverse of ``parse_date_key``."""
    return date_format(date, "yyyyMMdd").cast("int")


def mondays_between(start: Column, end: Column) -> Column:
    """Return a possibly empty array of all Mondays from ``start`` to ``end`` inclusive."""
    first_monday = next_day(date_sub(start, 1), "Mon")
    return when(
        first_monday <= end, sequence(first_monday, end, expr("INTERVAL 7 DAYS"))
    ).otherwise(array())


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
