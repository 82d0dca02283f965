"""Skew-tolerant lookup and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtform.operators.series import CumulativeMeasure, OrderedSeries
from courtform.operators.sets import union_all
from courtform.session import configure


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table. Null keys never match.

    Lookup tables grow with the data, so a broadcast is not forced: Spark broadcasts tables below its
    size threshold, and otherwise splits the skewed partitions of a shuffle join. This skew join
    optimization requires both sides to come directly from a shuffle, which is not the case for a lookup
    just grouped by the join key. The rebalance hint guarantees that shuffle.
    """
    configure(df.sparkSession)
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Check whether a materialized table's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    state: Column,
    row_key: str,
    strict: bool,
) -> DataFrame:
    """Add a ``state`` column with the latest state for each row's key as of the row's time.

    Both tables must have the ``by`` and ``time`` columns. ``state`` is a struct of history columns whose
    first field is the time; the maximum is selected, so the remaining fields break ties. With ``strict``,
    history at exactly the row's time is excluded. ``row_key`` distinguishes rows with the same key and time,
    so that they too can be distributed across tasks.

    History is deduplicated to one state per key and time and then unioned with the input into one timeline,
    which avoids joining each row to its entire history.
    """
    query_df = df.withColumn("_asks", lit(True))
    states_df = history.groupBy(*by, time).agg(
        F.max(state).alias("_state"), lit(False).alias("_asks")
    )
    timeline = OrderedSeries(
        query_df, by, [time, "NOT _asks" if strict else "_asks", row_key]
    )
    filled_df = timeline.measure(
        union_all([query_df, states_df]),
        {"state": CumulativeMeasure(F.max, col("_state"))},
    )
    return filled_df.filter("_asks").drop("_asks", "_state")
