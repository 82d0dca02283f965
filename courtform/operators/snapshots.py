"""Snapshots of each player's career record and recent serve form after each tournament date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, date_add, last, lead

from courtform.functions.numbers import win_ratio
from courtform.operators.sides import appearances
from courtform.schemas import SERVE_STATS

TRAILING_DATES = 5
# A player's latest snapshot is assumed to be valid until the following week's tournaments.
DAYS_VALID_AFTER_LAST = 7

_SERVE_MEANS = tuple(f"{stat}_mean" for stat in SERVE_STATS)
# Maps each daily measure to (aggregate function, source appearance column).
_DAILY_AGGREGATES = {
    "age": (F.min, "player_age"),
    "min_minutes": (F.min, "minutes"),
    "mean_minutes": (avg, "minutes"),
    "max_minutes": (F.max, "minutes"),
    **{name: (avg, f"p_{stat}") for name, stat in zip(_SERVE_MEANS, SERVE_STATS)},
    "rank": (F.min, "player_rank"),
}
# Maps each trailing measure to (aggregate function, source daily measure).
_TRAILING_AGGREGATES = {
    **{
        f"mean_{name}_l{TRAILING_DATES}": (avg, name)
        for name in ("mean_minutes", *_SERVE_MEANS)
    },
    f"min_minutes_l{TRAILING_DATES}": (F.min, "min_minutes"),
    f"max_minutes_l{TRAILING_DATES}": (F.max, "max_minutes"),
}
COUNTERS = ("winner_counter", "loser_counter")
DAILY_MEASURES = tuple(name for name in _DAILY_AGGREGATES if name != "rank")
TRAILING_MEASURES = tuple(_TRAILING_AGGREGATES)


def side_stats(matches: DataFrame, player_key: str = "player_name") -> DataFrame:
    """Aggregate serve stats and match duration by player, tournament date and result (win or loss)."""
    return (
        appearances(matches)
        .filter(col(player_key).isNotNull())
        .groupBy(player_key, "tourney_date", "results")
        .agg(
            count("*").alias("match_count"),
            *(
                agg(source).alias(name)
                for name, (agg, source) in _DAILY_AGGREGATES.items()
            ),
        )
    )


def combine_sides(stats: DataFrame, player_key: str = "player_name") -> DataFrame:
    """Merge the win and loss rows per player and date. Their means are weighted equally, regardless of match count."""
    return stats.groupBy(player_key, "tourney_date").agg(
        F.sum(col("match_count") * col("results")).alias("wins"),
        F.sum(col("match_count") * (1 - col("results"))).alias("losses"),
        *(agg(name).alias(name) for name, (agg, _) in _DAILY_AGGREGATES.items()),
    )


def build_snapshots(matches: DataFrame, player_key: str = "player_name") -> DataFrame:
    """Build one snapshot per player and tournament date, valid until ``tourney_date_next``.

    ``rank_next`` is the player's rank on that next date, forward-filled when missing.
    Matches are pre-aggregated to at most two rows per player and date before repartitioning by player,
    so the size of every window partition is bounded by the number of dates.
    """
    daily_stats = combine_sides(
        side_stats(matches, player_key).repartition(player_key), player_key
    )
    player_window = Window.partitionBy(player_key).orderBy("tourney_date")
    cumulative_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = player_window.rowsBetween(1 - TRAILING_DATES, Window.currentRow)
    default_end_date = date_add("tourney_date", DAYS_VALID_AFTER_LAST)
    return daily_stats.withColumns(
        {
            "winner_counter": F.sum("wins").over(cumulative_window).cast("int"),
            "loser_counter": F.sum("losses").over(cumulative_window).cast("int"),
            "tourney_date_next": coalesce(
                lead("tourney_date").over(player_window), default_end_date
            ),
            "rank_next": lead("rank").over(player_window),
            **{
                name: agg(source).over(trailing_window)
                for name, (agg, source) in _TRAILING_AGGREGATES.items()
            },
        }
    ).select(
        player_key,
        "tourney_date",
        *COUNTERS,
        *_DAILY_AGGREGATES,
        win_ratio(col("winner_counter"), col("loser_counter")).alias("win_percentage"),
        "tourney_date_next",
        last("rank_next", ignorenulls=True).over(cumulative_window).alias("rank_next"),
        *TRAILING_MEASURES,
    )
