"""Collect a table's shape, null counts and label balance as observed metrics during the write.

Profiling a saved table requires another full scan. Instead, each write task counts its own rows and
returns the metrics with its result. Spark accepts one result per task regardless of retries, so the
counts are exact even if executors are lost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, array_position, col, count, expr, lit

from courtform.functions.numbers import percent
from courtform.operators.sets import literal_table
from courtform.storage.tables import write_table

_LABEL_VALUES = (0, 1)


@dataclass(frozen=True)
class ObservedCounts:
    """Counts observed during a write, overall or per listed value of ``by``. Reports never rescan the table."""

    spark: SparkSession
    columns: Sequence[str]
    by: str | None
    groups: Mapping[str | None, Row]

    def _report(self, rows: list[tuple[str | None, dict]], schema: str) -> DataFrame:
        if self.by is None:
            return literal_table(self.spark, [row for _, row in rows], schema)
        return literal_table(
            self.spark,
            [{self.by: group, **row} for group, row in rows],
            f"{self.by} string, {schema}",
        )

    def shape(self) -> DataFrame:
        """Return the row and column counts, like ``profiling.shape``."""
        column_count = len(self.columns)
        rows = [
            (group, {"row_count": metrics.rows, "column_count": column_count})
            for group, metrics in self.groups.items()
        ]
        return self._report(rows, "row_count long, column_count int")

    def null_profile(self) -> DataFrame:
        """Return the null count and percentage for each column, like ``profiling.null_profile``."""
        rows = [
            (
                group,
                {
                    "column_name": name,
                    "row_count": metrics.rows,
                    "null_count": metrics.rows - non_null_count,
                },
            )
            for group, metrics in self.groups.items()
            for name, non_null_count in zip(self.columns, metrics.filled)
        ]
        counts = self._report(
            rows, "column_name string, row_count long, null_count long"
        )
        return counts.withColumn(
            "null_pct", percent(col("null_count"), col("row_count"))
        )

    def label_balance(self) -> DataFrame:
        """Return the percentage of rows with each value of the label column specified at write time."""
        pct_cols = [f"label_{value}_pct" for value in _LABEL_VALUES]
        rows = [
            (
                group,
                {
                    "row_count": metrics.rows,
                    **dict(zip(pct_cols, metrics.labelled, strict=True)),
                },
            )
            for group, metrics in self.groups.items()
        ]
        counts = self._report(
            rows, ", ".join(f"{name} long" for name in ["row_count", *pct_cols])
        )
        return counts.withColumns(
            {name: percent(col(name), col("row_count")) for name in pct_cols}
        )


def write_and_count(
    df: DataFrame,
    path: str,
    label: str | None = None,
    by: str | None = None,
    groups: Sequence[str] = (),
) -> tuple[DataFrame, ObservedCounts]:
    """Write a DataFrame with ``write_table`` and return the saved table and its observed counts.

    Metrics must be declared up front, so grouping ``by`` a column requires listing all its values in ``groups``;
    any other value raises ``ValueError``. Empty groups are omitted.
    """
    group_number = array_position(lit(list(groups)), col(by)) if by else lit(1)

    def build_group_metrics(number: int) -> Column:
        def count_if_sql(condition: str) -> str:
            return f"count_if(_group = {number} AND {condition})"

        non_null_counts = ", ".join(
            count_if_sql(f"`{name}` IS NOT NULL") for name in df.columns
        )
        label_counts = ", ".join(
            count_if_sql(f"`{label}` = {value}") for value in _LABEL_VALUES if label
        )
        return expr(
            f"struct({count_if_sql('true')} AS rows, array({non_null_counts}) AS filled, array({label_counts}) AS labelled)"
        )

    group_names = list(groups) if by else [None]
    observation = Observation()
    observed_df = df.withColumn("_group", group_number).observe(
        observation,
        count("*").alias("rows"),
        array(*map(build_group_metrics, range(1, len(group_names) + 1))).alias(
            "groups"
        ),
    )
    saved_df = write_table(observed_df.drop("_group"), path)

    metrics_by_group = {
        name: metrics
        for name, metrics in zip(group_names, observation.get["groups"])
        if metrics.rows or not by
    }
    if unmatched_count := observation.get["rows"] - sum(
        metrics.rows for metrics in metrics_by_group.values()
    ):
        raise ValueError(
            f"{unmatched_count} rows of {path} have a {by} that is not among {', '.join(groups)}"
        )
    return saved_df, ObservedCounts(df.sparkSession, df.columns, by, metrics_by_group)
