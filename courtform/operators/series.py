"""Skew-resistant window calculations that stay parallel when one key holds a large share of the rows.

A standard window sends all rows for a key to one task. The placeholder record for unidentified
players alone appears in a tenth of all matches, so that task would never finish. This module splits
long series into slices of consecutive rows and evaluates the window per slice. Each slice is first
given the context it needs from earlier slices:

* copies of the rows immediately preceding it, for lookback measures;
* one row with the aggregates of all earlier slices, for cumulative measures.

These helper rows are dropped afterwards. Results are identical to the standard window regardless of
the slice boundaries. If no series is long enough to split, only the standard window runs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courtform.operators.sets import union_all

# Session settings: a series of up to SLICE_ROWS rows is not split. The slice size is increased
# when the number of slices would otherwise exceed MAX_SLICES.
SLICE_ROWS_SETTING = "spark.courtform.series.sliceRows"
_DEFAULT_SLICE_ROWS = 20_000
MAX_SLICES_SETTING = "spark.courtform.series.maxSlices"
_DEFAULT_MAX_SLICES = 8_192

_SAMPLES_PER_SLICE = 20
_KEY = "_series_key"
_SLICE = "_series_slice"
_ROLE = "_series_role"
# Within a slice, rows sort by role first.
_EARLIER_TOTALS, _EARLIER_ROW, _OWN_ROW = range(3)


@dataclass(frozen=True)
class LookbackMeasure:
    """A measure that looks back at most ``reach`` rows. ``over`` builds its expression from an ordered window."""

    reach: int
    over: Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class CumulativeMeasure:
    """A running aggregate of ``value`` using ``combine`` (``F.sum``, ``F.min`` or ``F.max``)."""

    combine: Callable[[str], Column]
    value: Column
    include_current: bool = True


def lag_measure(column: str) -> LookbackMeasure:
    """Return a measure for the column's value in the previous row."""
    return LookbackMeasure(1, lambda window: lag(column).over(window))


def position() -> CumulativeMeasure:
    """Return a measure for the 1-based row number within a series."""
    return CumulativeMeasure(F.sum, lit(1))


class OrderedSeries:
    """A window partitioned by ``by`` and sorted by the ``order_by`` SQL expressions, ascending with nulls last.

    The constructor eagerly computes the group sizes of ``like`` to choose slice boundaries. These only
    affect how work is distributed, so ``like`` can be any cheaper DataFrame with roughly the same keys
    as the actual input. Rows that tie on ``order_by`` share a slice, so it should end in a unique column.
    """

    def __init__(self, like: DataFrame, by: Sequence[str], order_by: Sequence[str]):
        self._by = list(by)
        self._order_by = list(order_by)
        self._key = xxhash64(lit(0), *by)
        self._is_long: Column | None = None
        self._slice: Column | None = None

        conf = like.sparkSession.conf
        slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
        max_slices = int(conf.get(MAX_SLICES_SETTING, str(_DEFAULT_MAX_SLICES)))
        group_sizes = (
            like.groupBy(self._key.alias(_KEY))
            .count()
            .filter(col("count") > slice_rows)
        )
        # A series excluded by the limit is no longer than the average collected one, so it fits in one slice.
        largest_groups = dict(
            group_sizes.orderBy(desc("count")).limit(max_slices).collect()
        )
        slice_rows = max(slice_rows, sum(largest_groups.values()) // max_slices)
        skewed_keys = [
            str(key) for key, size in largest_groups.items() if size > slice_rows
        ]
        if skewed_keys:
            self._is_long = expr(f"{_KEY} IN ({', '.join(skewed_keys)})")
            self._slice = self._choose_slices(
                like.withColumn(_KEY, self._key).filter(self._is_long), slice_rows
            )

    @property
    def is_sliced(self) -> bool:
        return self._slice is not None

    def measure(
        self, df: DataFrame, measures: Mapping[str, LookbackMeasure | CumulativeMeasure]
    ) -> DataFrame:
        """Add one column per measure, shuffling the full input only once."""
        cumulative = {
            f"_{name}_step": spec
            for name, spec in measures.items()
            if isinstance(spec, CumulativeMeasure)
        }
        if cumulative:
            df = df.withColumns(
                {step_col: spec.value for step_col, spec in cumulative.items()}
            )
        sort_cols = [expr(term).asc_nulls_last() for term in self._order_by]
        if not self.is_sliced:
            window = Window.partitionBy(*self._by).orderBy(*sort_cols)
            return df.withColumns(_over(window, measures)).drop(*cumulative)

        df = df.withColumn(_KEY, self._key).withColumn(
            _SLICE, when(self._is_long, self._slice).otherwise(0)
        )
        rows_by_role = {_OWN_ROW: df}
        if lookback := max(
            (
                spec.reach
                for spec in measures.values()
                if isinstance(spec, LookbackMeasure)
            ),
            default=0,
        ):
            rows_by_role[_EARLIER_ROW] = self._earlier_rows(
                df.filter(self._is_long).drop(*cumulative), lookback
            )
        if cumulative:
            rows_by_role[_EARLIER_TOTALS] = self._earlier_totals(
                df.filter(self._is_long), cumulative
            )
        window = Window.partitionBy(*self._by, _SLICE).orderBy(_ROLE, *sort_cols)
        return (
            union_all(
                role_df.withColumn(_ROLE, lit(role))
                for role, role_df in rows_by_role.items()
            )
            .withColumns(_over(window, measures))
            .filter(col(_ROLE) == _OWN_ROW)
            .drop(_KEY, _SLICE, _ROLE, *cumulative)
        )

    def _choose_slices(self, skewed_df: DataFrame, slice_rows: int) -> Column:
        """Build an expression for a row's slice index: the number of boundaries at or before it.

        Boundaries are evenly spaced rows of a sorted sample, whose size is bounded by the slice limit.
        They are embedded as a literal so that all plan branches and task retries use the same values.
        """
        terms = [
            _KEY,
            *(part for term in self._order_by for part in (f"({term}) IS NULL", term)),
        ]
        sort_key = expr(
            "struct("
            + ", ".join(f"{term} AS term{i}" for i, term in enumerate(terms))
            + ")"
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = skewed_df.select(sort_key.alias("place")).sample(
            stride / slice_rows, seed=0
        )
        sampled_boundaries = F.filter(
            sort_array(collect_list("place")), lambda _, i: i % stride == stride - 1
        )
        boundaries_json, num_boundaries = sample.agg(
            to_json(sampled_boundaries), F.size(sampled_boundaries)
        ).first()
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(sample.schema["place"].dataType))
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(boundaries, index + step - 1) <= target, index + step
                ).otherwise(index)

            steps = [
                2**power
                for power in reversed(range(max(num_boundaries.bit_length(), 1)))
            ]
            return aggregate(lit(steps), lit(0), advance)

        # Wrap the sort key in an array so it is evaluated once per row rather than at every search step.
        return transform(array(sort_key), binary_search)[0]

    def _earlier_rows(self, skewed_df: DataFrame, lookback: int) -> DataFrame:
        """Return copies of the ``lookback`` rows preceding each slice, which may span several short slices."""
        tails = last_rows(
            skewed_df,
            [*self._by, _SLICE],
            self._order_by,
            lookback,
            numbered="_from_end",
        )
        following_window = (
            Window.partitionBy(_KEY, *self._by)
            .orderBy(_SLICE, desc("_from_end"))
            .rowsBetween(1, lookback)
        )
        return (
            tails.withColumn("_needed_until", F.max(_SLICE).over(following_window))
            .filter(col("_needed_until") > col(_SLICE))
            .withColumn(_SLICE, explode(sequence(col(_SLICE) + 1, "_needed_until")))
            .drop("_from_end", "_needed_until")
        )

    def _earlier_totals(
        self, skewed_df: DataFrame, cumulative: Mapping[str, CumulativeMeasure]
    ) -> DataFrame:
        """Return one row aggregating all earlier slices for each slice except the first."""
        totals = skewed_df.groupBy(_KEY, *self._by, _SLICE).agg(
            *(
                spec.combine(step_col).alias(step_col)
                for step_col, spec in cumulative.items()
            )
        )
        preceding_window = (
            Window.partitionBy(_KEY, *self._by)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            totals.withColumns(
                {
                    step_col: spec.combine(step_col).over(preceding_window)
                    for step_col, spec in cumulative.items()
                }
            )
            .withColumn("_has_past", count(_SLICE).over(preceding_window) > 0)
            .filter("_has_past")
            .drop("_has_past")
        )


def _over(
    window: WindowSpec, measures: Mapping[str, LookbackMeasure | CumulativeMeasure]
) -> dict[str, Column]:
    def build_column(name: str, spec: LookbackMeasure | CumulativeMeasure) -> Column:
        if isinstance(spec, LookbackMeasure):
            return spec.over(window)
        frame_end = Window.currentRow if spec.include_current else -1
        return spec.combine(f"_{name}_step").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return {name: build_column(name, spec) for name, spec in measures.items()}


def with_series_measures(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, LookbackMeasure | CumulativeMeasure],
) -> DataFrame:
    """Add window measures to each series in ``df``, which is read more than once and should be cheap to compute."""
    return OrderedSeries(df, by, order_by).measure(df, measures)


def _limit_per_group(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: list[Column],
    n: int,
    numbered: str | None,
) -> DataFrame:
    """Keep the top ``n`` rows per group. Spark applies the limit in each task before the shuffle, which avoids skew."""
    row_number_col = numbered or "_number"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
    )
    return ranked.filter(col(row_number_col) <= n).drop("_number")


def first_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    numbered: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, optionally with a 1-based row number in the column ``numbered``."""
    return _limit_per_group(
        df, by, [expr(term).asc_nulls_last() for term in order_by], n, numbered
    )


def last_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    numbered: str | None = None,
) -> DataFrame:
    """Return the last ``n`` rows per group, optionally numbered from the end."""
    return _limit_per_group(
        df, by, [expr(term).desc_nulls_first() for term in order_by], n, numbered
    )
