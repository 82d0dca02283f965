"""SimHash fingerprints of all the windows that start at one word, in generated code alone.

The features of a window are its pairs of neighbouring words. Each window extends the next shorter one,
so one pass over the longest gives them all. Nine counters share a 64-bit number: sum number s counts
the hash bits s, s + 7, s + 14 and so on.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from courtform.functions.arrays import once

FINGERPRINT_BITS = 60
# The window sizes in features. They are odd, so that no bit is ever tied, and fit a counter.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 15, 19, 23, 31, 39, 47, 55, 63)

_COUNTER_BITS = 7
_COUNTER_LSB_MASK = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, _COUNTER_BITS))
_COUNTER_MSB_MASK = _COUNTER_LSB_MASK << _COUNTER_BITS - 1
_FEATURES_PER_STEP = 8


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``, the hash of each of the ``words`` together with the next."""
    pairs = expr("transform(words, (word, at) -> xxhash64(word, get(words, at + 1)))")
    return rows.withColumn("features", once(pairs))


def _simhash_sql(size: int) -> str:
    """SQL for the fingerprint. What is added to each counter reaches its top bit just if it is over half the size."""
    tipping = ((1 << _COUNTER_BITS - 1) - 1 - size // 2) * _COUNTER_LSB_MASK
    bits = (
        f"shiftright((votes{shift} + {tipping}L) & {_COUNTER_MSB_MASK}L, {_COUNTER_BITS - 1 - shift})"
        for shift in range(_COUNTER_BITS)
    )
    return f"({' | '.join(bits)}) & {(1 << FINGERPRINT_BITS) - 1}L"


def with_fingerprints(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Repeat each row for every window ``size`` that fits from its ``start`` on, with the ``fingerprint``.

    The rows come from ``with_features``, and the sizes are ascending ones of ``SIZES``.
    """
    kept = rows.columns
    prints = []
    shifts = range(_COUNTER_BITS)
    rows = rows.selectExpr("*", *(f"0L AS votes{shift}" for shift in shifts))
    for first, end in pairwise(
        sorted(
            {0, *sizes, *range(_FEATURES_PER_STEP - 1, sizes[-1], _FEATURES_PER_STEP)}
        )
    ):
        added = range(first, end)
        rows = rows.selectExpr(
            "*",
            *(f"coalesce(get(features, start + {at}), 0L) AS hash{at}" for at in added),
        )
        votes = (
            " + ".join(
                f"(shiftright(hash{at}, {shift}) & {_COUNTER_LSB_MASK}L)"
                for at in added
            )
            for shift in shifts
        )
        rows = rows.selectExpr(
            *kept,
            *prints,
            *(f"votes{by} + {more} AS votes{by}" for by, more in enumerate(votes)),
        )
        # The generator also ends a method of the generated code, which keeps each small enough for the JVM to compile.
        rows = rows.withColumn(f"print{end}", once(expr(_simhash_sql(end))))
        prints.append(f"print{end}")
    wanted = ", ".join(f"print{size}" for size in sizes)
    return (
        rows.selectExpr(*kept, f"posexplode(array({wanted})) AS (size, fingerprint)")
        .withColumn("size", get(lit(list(sizes)), col("size")))
        .filter("start + size < size(words)")
    )
