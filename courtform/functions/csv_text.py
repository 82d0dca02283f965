"""Parse CSV lines whose schema is known only at runtime.

``from_csv`` requires one schema for all rows and does not expose a line's field count. Feed files
vary in schema and contain malformed lines, so fields are parsed into an array instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Tokens the feed uses for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Matches a field and its trailing comma. A quote opens a quoted section only at the start of a field.
_FIELD_PATTERN = rf'("{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+),'


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quote is unterminated."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"),
        transform(regexp_extract_all(terminated_line, lit(_FIELD_PATTERN)), _unquote),
    )


def parse_header(line: Column) -> Column:
    """Parse a header into column names, ignoring a byte order mark. Return an empty array if it is malformed."""
    return coalesce(
        parse_csv_fields(regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")), array()
    )


def null_if_missing(field: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~field.isin(*NULL_TOKENS), field)
