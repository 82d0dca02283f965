"""Rolling statistics over a player's recent matches."""

import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    percentile,
    row_number,
    stddev_samp,
    when,
)

from courtform.operators.series import LookbackMeasure, with_series_measures
from courtform.operators.sides import APPEARANCE_ORDER

_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "mean": avg,
    "sum": F.sum,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
    "median": lambda values: percentile(values, 0.5),
}


@dataclass(frozen=True)
class RollingStat:
    """An aggregate of a column over the ``window`` rows that end ``shift`` rows before the current one.

    Nulls count toward the window size but are not aggregated. The result is null with fewer than ``min_periods``
    values and on the first row of a series. The default shift of 1 excludes the current match to avoid leakage.
    """

    column: str
    agg: str = "mean"
    window: int = 5
    min_periods: int = 1
    shift: int = 1

    def __post_init__(self) -> None:
        if self.agg not in _AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {self.agg!r}; choose from {', '.join(_AGGREGATES)}"
            )
        if not 1 <= self.min_periods <= self.window:
            raise ValueError(
                f"Need 1 <= min_periods <= window, got {self.min_periods} and {self.window}"
            )
        if self.shift < 0:
            raise ValueError(f"A shift of {self.shift} would look into the future")

    @property
    def name(self) -> str:
        return f"{self.column}_{self.agg}_last{self.window}"

    def aggregate(self) -> Column:
        """Return the aggregate expression without a window spec, for rows already limited to one window."""
        return _AGGREGATES[self.agg](expr(f"double(`{self.column}`)"))

    def _over(self, window_spec: WindowSpec, shift: int) -> Column:
        frame = window_spec.rowsBetween(1 - self.window - shift, -shift)
        value = self.aggregate().over(frame)
        return (
            value
            if self.min_periods == 1
            else when(count(self.column).over(frame) >= self.min_periods, value)
        )

    def as_measure(self) -> LookbackMeasure:
        """Return a measure that computes the statistic for each row of a series."""

        def apply_window(window_spec: WindowSpec) -> Column:
            value = self._over(window_spec, self.shift)
            return (
                value if self.shift else when(row_number().over(window_spec) > 1, value)
            )

        return LookbackMeasure(max(self.window + self.shift - 1, 1), apply_window)

    def as_outlook(self) -> LookbackMeasure:
        """Return a measure that computes, at each row, the statistic the next row would have."""
        if not self.shift:
            raise ValueError(
                f"{self.name} includes its own row, so it cannot be known in advance"
            )
        return LookbackMeasure(
            self.window + self.shift - 2, lambda spec: self._over(spec, self.shift - 1)
        )


def as_measures(statistics: Iterable[RollingStat]) -> dict[str, LookbackMeasure]:
    """Convert the statistics to measures keyed by output column name, for ``OrderedSeries.measure``."""
    return {statistic.name: statistic.as_measure() for statistic in statistics}


def with_rolling(
    df: DataFrame,
    statistics: Iterable[RollingStat],
    by: Sequence[str] = ("player_id",),
    order_by: Sequence[str] = APPEARANCE_ORDER,
) -> DataFrame:
    """Add the rolling statistics in one pass. Statistics on missing columns are skipped with a warning."""
    available_cols, valid_stats = df.columns, []
    for statistic in statistics:
        if statistic.column in available_cols:
            valid_stats.append(statistic)
        else:
            warnings.warn(
                f"Skipping {statistic.name}: there is no column {statistic.column!r}",
                stacklevel=2,
            )
    return (
        with_series_measures(df, by, order_by, as_measures(valid_stats))
        if valid_stats
        else df
    )


def rolling_stats(
    df: DataFrame,
    columns: str | Sequence[str],
    agg: str = "mean",
    window: int = 5,
    min_periods: int = 1,
    shift: int = 1,
    by: Sequence[str] = ("player_id",),
    order_by: Sequence[str] = APPEARANCE_ORDER,
) -> DataFrame:
    """Add ``{column}_{agg}_last{window}`` for one or more columns. See ``RollingStat`` for window semantics."""
    names = [columns] if isinstance(columns, str) else columns
    return with_rolling(
        df,
        [RollingStat(name, agg, window, min_periods, shift) for name in names],
        by,
        order_by,
    )
