"""Incrementally update per-player summaries from streams of match results and rankings.

Partial aggregates can be merged in any order, so late data needs no special handling. Each batch
is summarised independently and then upserted into the affected buckets of the stored table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from courtform.functions.numbers import to_indicator
from courtform.operators import cleaning
from courtform.operators.form import FORM_WINDOW
from courtform.operators.rolling import RollingStat
from courtform.operators.series import last_rows
from courtform.operators.sides import APPEARANCE_ORDER, appearances
from courtform.storage.store import TableChange, TableStore, collect_partition_ids

FORM, STANDINGS = "form", "standings"
LIVE_FORM = (
    RollingStat("results", "sum", FORM_WINDOW),
    RollingStat("minutes", "mean", FORM_WINDOW),
    RollingStat("minutes", "sum", FORM_WINDOW),
    RollingStat("p_ace", "mean", FORM_WINDOW),
    RollingStat("opponent_rank_points", "mean", FORM_WINDOW),
)

# High enough to spread out a large circuit, and low enough that one ranking list rewrites little of a large store.
_BUCKETS_PER_CIRCUIT = 64


def _upsert_summary(
    store: TableStore,
    table: str,
    summary: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    bucket: Column,
    affected_buckets: list[int],
    batch_id: int,
) -> None:
    if table in store:
        summary = summary.unionByName(
            store.read(table, affected_buckets).select(*summary.columns)
        )
    store.commit(
        {table: TableChange(merge_fn(summary), bucket, replacing=affected_buckets)},
        batch_id,
    )


def _aggregate_recent_values(statistic: RollingStat) -> Column:
    values = array_compact(col(f"recent.{statistic.column}"))
    total = when(size(values) > 0, aggregate(values, lit(0.0), lambda acc, x: acc + x))
    return total if statistic.agg == "sum" else try_divide(total, size(values))


def _merge_form(summaries: DataFrame) -> DataFrame:
    """Merge each player's stored form summary with the one from the current batch."""
    latest_first = sort_array(flatten(collect_list("recent")), asc=False)
    return (
        summaries.groupBy("player_id")
        .agg(
            F.sum("wins").alias("wins"),
            F.sum("losses").alias("losses"),
            F.slice(latest_first, 1, FORM_WINDOW).alias("recent"),
        )
        .withColumn("last_date", col("recent")[0]["tourney_date"])
        .withColumns(
            {
                statistic.name: _aggregate_recent_values(statistic)
                for statistic in LIVE_FORM
            }
        )
    )


def update_form(store: TableStore, results: DataFrame, batch_id: int) -> None:
    """Update each player's win-loss record and form from raw results. ``recent`` holds their last five appearances."""
    appearances_df = appearances(cleaning.clean(results))
    stat_columns = dict.fromkeys(statistic.column for statistic in LIVE_FORM)
    win_loss = appearances_df.groupBy("player_id").agg(
        F.sum("results").alias("wins"), F.sum(1 - col("results")).alias("losses")
    )
    recent = (
        last_rows(appearances_df, ["player_id"], APPEARANCE_ORDER, FORM_WINDOW)
        .groupBy("player_id")
        .agg(
            collect_list(struct(*map(expr, APPEARANCE_ORDER), *stat_columns)).alias(
                "recent"
            )
        )
    )
    bucket = store.bucket("player_id")
    _upsert_summary(
        store,
        FORM,
        win_loss.join(recent, "player_id"),
        _merge_form,
        bucket,
        collect_partition_ids(appearances_df, bucket),
        batch_id,
    )


def _merge_standings(standings: DataFrame) -> DataFrame:
    best_ranking = F.min(struct("best_rank", "best_rank_date"))
    latest_ranking = F.min(struct(-unix_date("last_date"), "last_rank", "last_date"))
    return standings.groupBy("circuit_id", "player").agg(
        F.sum("weeks_ranked").alias("weeks_ranked"),
        F.sum("weeks_at_one").alias("weeks_at_one"),
        *(best_ranking[name].alias(name) for name in ("best_rank", "best_rank_date")),
        *(latest_ranking[name].alias(name) for name in ("last_date", "last_rank")),
    )


def update_standings(store: TableStore, rankings: DataFrame, batch_id: int) -> None:
    """Update each player's weeks ranked, best rank and latest rank per circuit from raw ranking rows."""
    partial_standings = cleaning.with_date(rankings, "ranking_date").select(
        "circuit_id",
        "player",
        lit(1).alias("weeks_ranked"),
        to_indicator(col("rank") == 1).alias("weeks_at_one"),
        col("rank").alias("best_rank"),
        col("ranking_date").alias("best_rank_date"),
        col("ranking_date").alias("last_date"),
        col("rank").alias("last_rank"),
    )
    bucket = store.bucket(
        "circuit_id", pmod(xxhash64("player"), lit(_BUCKETS_PER_CIRCUIT))
    )
    _upsert_summary(
        store,
        STANDINGS,
        partial_standings,
        _merge_standings,
        bucket,
        collect_partition_ids(rankings, bucket),
        batch_id,
    )
