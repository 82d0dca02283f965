"""Exact quantiles and moments for columns of any cardinality.

A cumulative sum of value counts locates the values at the target positions. On its own, that would
shuffle every value of a unique column, so high-cardinality columns are sketched first to bound each
quantile within a narrow bracket. Values inside the brackets are counted individually, while each range
outside them is collapsed into a single bin, which leaves under 1% of the values to shuffle.

The sketch affects only performance, not accuracy. If a target position falls in a multi-value bin,
an additional scan counts that bin's values individually.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    lit,
    spark_partition_id,
    struct,
    var_pop,
    when,
)

from courtform.functions.numbers import finite_or_null
from courtform.operators.series import CumulativeMeasure, with_series_measures
from courtform.storage.scratch import materialize

# Maps a column name to the estimated lower and upper bounds of each quantile.
Brackets = Mapping[str, Sequence[tuple[float, float]]]

SKETCH_SIZE = 4096
# Bracket half-width in normalized rank; well above the sketch's error at 99% confidence.
MARGIN = 5 / SKETCH_SIZE

# Number of tasks that partially merge the per-partition sketches before the final merge.
_MERGE_WIDTH = 256


@dataclass(frozen=True)
class ColumnSummary:
    """Exact column statistics. ``std`` is the sample standard deviation, or None with fewer than two values."""

    count: int
    mean: float
    std: float | None
    lowest: float
    quantiles: list[float]
    highest: float


def sketch_brackets(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> Brackets:
    """Estimate quantile bounds for columns with more than ``SKETCH_SIZE`` values. Only ``columns`` are scanned."""
    if not (columns and probabilities):
        return {}
    ranks = ", ".join(
        f"{min(max(q + offset, 0.0), 1.0)}D"
        for q in probabilities
        for offset in (-MARGIN, MARGIN)
    )

    def build_sketch_sql(name: str) -> str:
        return f"struct(count(`{name}`) AS n, kll_sketch_agg_double(`{name}`, {SKETCH_SIZE}) AS sketch)"

    def build_bounds_sql(col_idx: int) -> str:
        sketch = f"kll_merge_agg_double(parts[{col_idx}].sketch, {SKETCH_SIZE})"
        bounds = f"kll_sketch_get_quantile_double({sketch}, array({ranks}))"
        return f"IF(sum(parts[{col_idx}].n) > {SKETCH_SIZE}, {bounds}, NULL)"

    merge_groups = df.withColumn("_lane", spark_partition_id() % _MERGE_WIDTH).groupBy(
        "_lane"
    )
    partial_sketches = merge_groups.agg(
        expr(f"array({', '.join(map(build_sketch_sql, columns))}) AS parts")
    )
    results = partial_sketches.selectExpr(
        f"array({', '.join(map(build_bounds_sql, range(len(columns))))})"
    ).first()[0]
    return {
        name: list(zip(bounds[::2], bounds[1::2]))
        for name, bounds in zip(columns, results)
        if bounds
    }


def _lookup_by_column_index(values: list, element_type: str) -> Column:
    """Index into a literal array of per-column values using the row's column index, ``place``."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")[col("place")]


def build_value_bins(df: DataFrame, brackets: Brackets) -> DataFrame:
    """Bin each column by distinct value, collapsing each range outside its brackets into a single bin.

    Each bin has its column index ``place``, ``count``, bounds ``low`` and ``high``, ``mean`` and ``variance``.
    """
    value = col("value")
    bounds = _lookup_by_column_index(
        list(map(brackets.get, df.columns)), "array<array<double>>"
    )
    bracket_indices = range(max(map(len, brackets.values()), default=0))
    n_lower_crossed = sum(
        ((value >= bounds[i][0]).cast("int") for i in bracket_indices),
        when(bounds.isNotNull(), 0),
    )
    n_upper_crossed = sum(
        ((value > bounds[i][1]).cast("int") for i in bracket_indices), lit(0)
    )
    # Center on a value from the column to avoid losing precision when summing large, similar values.
    offset = coalesce(finite_or_null(bounds[0][0]), lit(0.0))
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(
        offset + avg(value - offset)
    )
    columns_sql = ", ".join(f"`{name}`" for name in df.columns)
    return (
        df.selectExpr(f"posexplode(array({columns_sql})) AS (place, value)")
        .filter(value.isNotNull())
        .withColumn("lump", when(n_lower_crossed == n_upper_crossed, n_lower_crossed))
        .groupBy("place", "lump", expr("IF(lump IS NULL, value, NULL) AS single"))
        .agg(F.count("*"), F.min(value), F.max(value), mean, var_pop(value - offset))
        .drop("lump", "single")
        .toDF("place", "count", "low", "high", "mean", "variance")
    )


def _locate_quantile_bins(
    bins_df: DataFrame, means: list[float | None], positions: list[list[float]]
) -> DataFrame:
    """Return each column's min, max, sum of squared deviations, and the bins at each position's floor and ceiling."""
    targets = _lookup_by_column_index(positions, "array<double>")

    def find_bin(index: Column) -> Column:
        exceeds_index = col("through") > index
        return struct(
            *(
                F.min(when(exceeds_index, col(bound))).alias(bound)
                for bound in ("low", "high")
            )
        )

    pairs = [
        array(find_bin(floor(targets[i])), find_bin(ceil(targets[i])))
        for i in range(len(positions[0]))
    ]
    sq_devs = col("count") * (
        col("variance") + (col("mean") - _lookup_by_column_index(means, "double")) ** 2
    )
    return (
        with_series_measures(
            bins_df,
            ["place"],
            ["low"],
            {"through": CumulativeMeasure(F.sum, col("count"))},
        )
        .groupBy("place")
        .agg(F.min("low"), F.max("high"), F.sum(sq_devs), array(*pairs))
    )


def summarise(
    df: DataFrame, probabilities: Sequence[float], brackets: Brackets
) -> dict[str, ColumnSummary]:
    """Compute summary statistics for each column with non-null values. Columns must be doubles without NaN.

    Quantile q lies at position q * (n - 1) and is linearly interpolated between the adjacent values.
    """
    bins_df = materialize(build_value_bins(df, brackets))
    counts = [0] * len(df.columns)
    means = [None] * len(df.columns)
    for col_idx, count, total in (
        bins_df.groupBy("place")
        .agg(F.sum("count"), expr("sum(count * mean)"))
        .collect()
    ):
        counts[col_idx], means[col_idx] = count, total / count
    positions = [[q * (count - 1) for q in probabilities] for count in counts]

    summaries, retry_brackets = {}, {}
    for col_idx, min_value, max_value, sum_sq_devs, pairs in _locate_quantile_bins(
        bins_df, means, positions
    ).collect():
        name, count = df.columns[col_idx], counts[col_idx]
        if any(value_bin.low != value_bin.high for pair in pairs for value_bin in pair):
            retry_brackets[name] = [
                (lower_bin.low, upper_bin.high) for lower_bin, upper_bin in pairs
            ]
            continue
        quantiles = [
            (
                lower_bin.low
                if lower_bin == upper_bin
                else lower_bin.low + position % 1 * (upper_bin.low - lower_bin.low)
            )
            for position, (lower_bin, upper_bin) in zip(positions[col_idx], pairs)
        ]
        std = math.sqrt(sum_sq_devs / (count - 1)) if count > 1 else None
        summaries[name] = ColumnSummary(
            count, means[col_idx], std, min_value, quantiles, max_value
        )
    if retry_brackets:
        summaries |= summarise(
            df.select(*(f"`{name}`" for name in retry_brackets)),
            probabilities,
            retry_brackets,
        )
    return summaries
