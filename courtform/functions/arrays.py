"""Array-based column helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def once(expr: Column) -> Column:
    """Evaluate an expression only once per row. Use at most one per ``select``.

    Predicate pushdown inlines a projected expression at every reference in the filter, which would
    re-parse a text for each field tested. Wrapping the expression in a generator prevents this,
    because filters on its output are not pushed below it.
    """
    return explode(array(expr))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from a single literal rather than one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
