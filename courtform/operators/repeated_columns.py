"""Duplicate column detection for wide tables.

Comparing all pairs would take thousands of comparisons per row. Instead one scan reduces each column
to a digest; columns with different digests cannot be duplicates. A second scan reads only the
remaining candidates and compares them value by value. Neither scan shuffles any rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id


def _collect_aggregates(df: DataFrame, agg_exprs: Sequence[str]) -> list:
    return df.selectExpr(f"array({', '.join(agg_exprs)})").first()[0]


def digests(df: DataFrame) -> list[int | None]:
    """Hash each column's (row id, value) pairs into a digest. Digests are only comparable within one call."""
    renamed_df = df.toDF(*(f"c{col_idx}" for col_idx in range(len(df.columns))))
    digest_exprs = [f"bit_xor(xxhash64(row, {name}))" for name in renamed_df.columns]
    return _collect_aggregates(
        renamed_df.withColumn("row", monotonically_increasing_id()), digest_exprs
    )


def find_canonical_columns(df: DataFrame) -> dict[str, str]:
    """Map each column to the first column with the same type and values in every row, which may be itself.

    Comparisons are null-safe. In an empty DataFrame, all columns of the same type are considered equal.
    """
    candidates = defaultdict(list)
    for (name, dtype), digest in zip(df.dtypes, digests(df)):
        candidates[dtype, digest].append(name)
    canonical, groups = {name: name for name in df.columns}, list(candidates.values())
    while pairs := [(name, group[0]) for group in groups for name in group[1:]]:
        equal_flags = _collect_aggregates(
            df, [f"count_if(NOT `{name}` <=> `{first}`) = 0" for name, first in pairs]
        )
        canonical |= {
            name: first
            for (name, first), is_equal in zip(pairs, equal_flags)
            if is_equal
        }
        groups = [
            [name for name in group[1:] if canonical[name] == name] for group in groups
        ]
    return canonical


def filter_swap_invariant(
    canonical: Mapping[str, str], swaps: Mapping[str, str]
) -> dict[str, str]:
    """Refine a ``find_canonical_columns`` mapping so it also holds after swapping column values per ``swaps``."""
    first_seen: dict[tuple[str, str], str] = {}
    return {
        name: first_seen.setdefault(
            (canonical[name], canonical[swaps.get(name, name)]), name
        )
        for name in canonical
    }
