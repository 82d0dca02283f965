"""Exact-size random sampling without a global sort or row numbering.

Each row has a string of random digits as its sampling key, and the rows with the lowest keys are selected.
The cutoff is found a few digits at a time by counting rows per key prefix (radix selection).
Only the counts are shuffled, and the sample is then selected with a simple filter.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring

from courtform.storage.scratch import materialize

# Each step collects at most 16**3 counts and reduces the candidate rows by the same factor.
DIGITS_PER_STEP = 3


def _prefix_counts(keys_df: DataFrame, prefix_len: int) -> list[tuple[str, int]]:
    return sorted(keys_df.groupBy(substring("digits", 1, prefix_len)).count().collect())


def lowest_fraction_predicate(
    df: DataFrame,
    sample_key: Column,
    fraction: float,
    digits_per_step: int = DIGITS_PER_STEP,
) -> Column:
    """Return a predicate matching exactly ``ceil(fraction * n)`` of the n rows: those with the lowest ``sample_key``.

    The result is independent of row order and partitioning. The source columns of ``sample_key`` are scanned
    at most twice. Rows with equal keys cannot be split, so a cutoff among them raises ``ValueError``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must be from 0 to 1, not {fraction}")
    keys_df = df.select(sample_key.alias("digits"))
    prefix_len = digits_per_step
    counts = _prefix_counts(keys_df, prefix_len)
    # Parse the decimal string to avoid floating-point error: 0.07 * 100 evaluates to just over 7.
    target_count = math.ceil(
        Fraction(str(fraction)) * sum(count for _, count in counts)
    )
    if not target_count:
        return lit(False)
    while True:
        cumulative_counts = list(accumulate(count for _, count in counts))
        cutoff_idx = bisect_left(cumulative_counts, target_count)
        prefix, count = counts[cutoff_idx]
        if cumulative_counts[cutoff_idx] == target_count:
            return substring(sample_key, 1, prefix_len) <= prefix
        if len(prefix) < prefix_len:
            raise ValueError(
                f"The cut falls among {count} rows with one key; an exact share needs unique keys"
            )
        target_count = target_count - (cumulative_counts[cutoff_idx] - count)
        prefix_len = prefix_len + digits_per_step
        keys_df = materialize(
            keys_df.filter(col("digits").startswith(prefix)).hint("rebalance")
        )
        counts = _prefix_counts(keys_df, prefix_len)
