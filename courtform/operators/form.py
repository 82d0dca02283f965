"""Pre-match and current player form features. All functions expect cleaned matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from courtform.functions.scores import completion_status, parse_score_totals
from courtform.operators.rolling import RollingStat, as_measures, with_rolling
from courtform.operators.series import (
    CumulativeMeasure,
    with_series_measures,
    last_rows,
    position,
    lag_measure,
)
from courtform.operators.sides import APPEARANCE_ORDER, MATCH_ORDER, appearances, orient
from courtform.schemas import PLAYER_DETAILS, SERVE_STATS, TOURNAMENT_DETAILS

FORM_WINDOW = 5
# Standard form features: means of both sides' serve stats, opponent rank points and duration; sums of minutes and wins.
FORM_STATS = (
    *(RollingStat(f"p_{stat}", "mean", FORM_WINDOW) for stat in SERVE_STATS),
    RollingStat("opponent_rank_points", "mean", FORM_WINDOW),
    *(RollingStat(f"o_{stat}", "mean", FORM_WINDOW) for stat in SERVE_STATS),
    RollingStat("minutes", "mean", FORM_WINDOW),
    RollingStat("minutes", "sum", FORM_WINDOW),
    RollingStat("results", "sum", FORM_WINDOW),
)
FORM_COLUMNS = tuple(statistic.name for statistic in FORM_STATS)
HISTORY_COLUMNS = (
    "tourney_id",
    *TOURNAMENT_DETAILS,
    "match_num",
    *(f"player_{detail}" for detail in PLAYER_DETAILS),
    *(f"p_{stat}" for stat in SERVE_STATS),
    *(f"opponent_{detail}" for detail in PLAYER_DETAILS),
    *(f"o_{stat}" for stat in SERVE_STATS),
    "score",
    "best_of",
    "round",
    "minutes",
    "results",
    *FORM_COLUMNS,
)
_SCORE_TOTALS = ("winner_sets", "loser_sets", "winner_games", "loser_games")


def history(matches: DataFrame, in_buckets: bool = False) -> DataFrame:
    """Return two rows per match, one per player, with that player's standard pre-match form features.

    Set ``in_buckets`` if the matches are bucketed by ``row_id``. Only the columns needed to compute form are
    then shuffled, and the result keeps the same bucketing.
    """
    appearances_df = with_rolling(appearances(matches), FORM_STATS)
    if in_buckets:
        form_df = appearances_df.select("row_id", "results", *FORM_COLUMNS).hint(
            "merge"
        )
        appearances_df = orient(matches.join(form_df, "row_id"), col("results"))
    return appearances_df.select("row_id", *HISTORY_COLUMNS)


def latest(matches: DataFrame) -> DataFrame:
    """Return one row per player with the details from their latest match and their current form."""
    appearances_df = appearances(matches)
    detail_cols = {"last_date": "tourney_date"} | {
        f"player_{detail}": f"player_{detail}"
        for detail in ("name", "hand", "ht", "ioc", "age", "rank", "rank_points")
    }
    current_form = (
        last_rows(
            appearances_df,
            ["player_id"],
            APPEARANCE_ORDER,
            FORM_WINDOW,
            numbered="recency",
        )
        .groupBy("player_id")
        .agg(
            *(
                min_by(source, "recency").alias(name)
                for name, source in detail_cols.items()
            ),
            *(statistic.aggregate().alias(statistic.name) for statistic in FORM_STATS),
        )
    )
    return (
        appearances_df.groupBy("player_id")
        .agg(count("*").alias("appearances"))
        .join(current_form, "player_id")
    )


def career_counters(matches: DataFrame) -> DataFrame:
    """Return the winner's running win count and the loser's running loss count per match, by name (null if unnamed)."""
    numbered_df = with_series_measures(
        appearances(matches),
        ["player_name", "results"],
        MATCH_ORDER,
        {"nth": position()},
    )
    counter = when(col("player_name").isNotNull(), col("nth").cast("int"))
    return numbered_df.groupBy("row_id").agg(
        *(
            F.max(when(col("results") == result, value)).alias(f"{side}_{name}")
            for side, result in (("winner", 1), ("loser", 0))
            for name, value in (("name", col("player_name")), ("counter", counter))
        )
    )


def _null_unless(condition: Column, columns: Sequence[str]) -> list[Column]:
    return [when(condition, col(name)).alias(name) for name in columns]


def compute_surface_form(matches: DataFrame) -> DataFrame:
    """Compute the player's prior record and recent form on each appearance's surface; null if the surface is null."""
    rolling_measures = as_measures(
        [
            RollingStat("results", "sum", FORM_WINDOW),
            RollingStat("p_ace", "mean", FORM_WINDOW),
        ]
    )
    cumulative_measures = {
        "surface_matches": CumulativeMeasure(F.sum, lit(1), include_current=False),
        "surface_wins": CumulativeMeasure(F.sum, col("results"), include_current=False),
    }
    stats_df = (
        with_series_measures(
            appearances(matches),
            ["player_id", "surface"],
            APPEARANCE_ORDER,
            cumulative_measures | rolling_measures,
        )
        .fillna(0, list(cumulative_measures))
        .withColumn("surface_win_ratio", try_divide("surface_wins", "surface_matches"))
    )
    stat_cols = _null_unless(
        col("surface").isNotNull(),
        [*cumulative_measures, "surface_win_ratio", *rolling_measures],
    )
    return stats_df.select("row_id", "results", "player_id", "surface", *stat_cols)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record before each match; null if the winner and loser have the same id."""
    lower_id_won = col("winner_id") < col("loser_id")
    pairs = matches.withColumns(
        {
            "lower_id": least("winner_id", "loser_id"),
            "higher_id": greatest("winner_id", "loser_id"),
        }
    )
    prior_wins = {
        "lower_wins": CumulativeMeasure(
            F.sum, lower_id_won.cast("int"), include_current=False
        ),
        "higher_wins": CumulativeMeasure(
            F.sum, (~lower_id_won).cast("int"), include_current=False
        ),
    }
    last_meeting = {
        "last_meeting_date": lag_measure("tourney_date"),
        "last_winner_id": lag_measure("winner_id"),
    }
    wins_by_side = {
        "winner_prior_wins": when(lower_id_won, col("lower_wins")).otherwise(
            col("higher_wins")
        ),
        "loser_prior_wins": when(lower_id_won, col("higher_wins")).otherwise(
            col("lower_wins")
        ),
    }
    stats_df = with_series_measures(
        pairs, ["lower_id", "higher_id"], MATCH_ORDER, prior_wins | last_meeting
    )
    stat_cols = _null_unless(
        col("winner_id") != col("loser_id"), [*wins_by_side, *last_meeting]
    )
    return (
        stats_df.fillna(0, list(prior_wins))
        .withColumns(wins_by_side)
        .select("row_id", "winner_id", "loser_id", *stat_cols)
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Return each player's longest win streak (the earliest on a tie) and current streak."""
    win_date = when(col("results") == 1, col("tourney_date"))
    cumulative_losses = {"losses": CumulativeMeasure(F.sum, 1 - col("results"))}
    streaks = (
        with_series_measures(
            appearances(matches), ["player_id"], APPEARANCE_ORDER, cumulative_losses
        )
        .groupBy("player_id", "losses")
        .agg(
            F.sum("results").alias("wins"),
            F.min(win_date).alias("first_date"),
            F.max(win_date).alias("last_date"),
        )
    )
    longest_streak = F.max(struct("wins", -col("losses"), "first_date", "last_date"))
    return streaks.groupBy("player_id").agg(
        longest_streak["wins"].alias("longest_streak"),
        longest_streak["first_date"].alias("first_date"),
        longest_streak["last_date"].alias("last_date"),
        max_by("wins", "losses").alias("current_streak"),
    )


def with_set_counts(matches: DataFrame) -> DataFrame:
    """Add the sets and games won by each side, and the match's completion status."""
    return (
        matches.withColumn("_totals", parse_score_totals(col("score")))
        .withColumns(
            {name: col("_totals")[index] for index, name in enumerate(_SCORE_TOTALS)}
        )
        .withColumn(
            "ending",
            completion_status(col("score"), col("winner_sets") + col("loser_sets")),
        )
        .drop("_totals")
    )


def form_before_each_date(matches: DataFrame, window: int = 10) -> DataFrame:
    """Return each player's details per tournament date, with rolling stats over matches on earlier dates."""
    appearances_df = appearances(with_set_counts(matches)).selectExpr(
        "*",
        "results AS wins",
        "1 - results AS losses",
        "IF(results = 1, winner_sets, loser_sets) AS sets_won",
        "IF(results = 1, loser_sets, winner_sets) AS sets_lost",
        *(f"p_{stat} AS `{stat}`" for stat in SERVE_STATS),
    )
    counts = [
        RollingStat(name, "sum", window)
        for name in ("wins", "losses", "sets_won", "sets_lost")
    ]
    means = [RollingStat(name, "mean", window) for name in ("minutes", *SERVE_STATS)]
    measures = as_measures(counts + means) | {
        "previous_date": lag_measure("tourney_date")
    }

    def start_of_day_sql(statistic: RollingStat) -> str:
        return f"max(IF(previous_date <=> tourney_date, NULL, `{statistic.name}`))"

    return (
        with_series_measures(appearances_df, ["player_id"], APPEARANCE_ORDER, measures)
        .groupBy("player_id", "tourney_date")
        .agg(
            F.min("player_age").alias("age"),
            F.min("player_rank").alias("rank"),
            F.max("player_rank_points").alias("rank_points"),
            *(
                expr(
                    f"int(coalesce({start_of_day_sql(s)}, 0)) AS {s.column}_last{window}"
                )
                for s in counts
            ),
            *(expr(f"{start_of_day_sql(s)} AS `{s.name}`") for s in means),
        )
    )
