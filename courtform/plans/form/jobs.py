"""Jobs that compute form metrics and career records from the clean matches."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import form, snapshots
from courtform.operators.rolling import RollingStat, with_rolling
from courtform.operators.sides import appearances
from courtform.plans.inputs import load_clean_results, load_raw_results
from courtform.storage.scratch import resolve_output_folder
from courtform.storage.tables import write_table


def _compute_rolling_form(
    spark: SparkSession, data_dir: str, stats: list[RollingStat]
) -> DataFrame:
    rolling_df = with_rolling(appearances(load_clean_results(spark, data_dir)), stats)
    return rolling_df.select(
        "row_id", "results", "player_id", *(stat.name for stat in stats)
    )


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and player, with the player's form over their previous five matches."""
    return form.history(load_clean_results(spark, data_dir))


def rolling_form_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation, min, max and median over each player's last five matches."""
    columns = ("minutes", "p_ace", "p_svpt")
    aggregates = ("std", "min", "max", "median")
    return _compute_rolling_form(
        spark,
        data_dir,
        [RollingStat(column, agg) for column in columns for agg in aggregates],
    )


def rolling_form_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling form with non-default window sizes, minimum periods and shifts."""
    stats = [
        RollingStat("p_svpt", "min", window=2),
        RollingStat("results", "sum", window=3),
        RollingStat("results", "mean"),
        RollingStat("minutes", "mean", window=10, min_periods=5),
        RollingStat("p_ace", "mean", shift=0),
        RollingStat("p_df", "mean", shift=2),
    ]
    return _compute_rolling_form(spark, data_dir, stats)


def latest_player_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's latest attributes and their form going into the next match."""
    latest_df = form.latest(load_clean_results(spark, data_dir))
    return write_table(
        latest_df, f"{resolve_output_folder(spark, output_dir)}/latest_player_form"
    )


def surface_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' pre-match record and recent form on the match's surface."""
    return form.compute_surface_form(load_clean_results(spark, data_dir))


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the players' head-to-head record before each match."""
    return form.head_to_head(load_clean_results(spark, data_dir))


def last_ten_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win, set and serve statistics over a player's last ten matches before each tournament date."""
    return form.form_before_each_date(load_clean_results(spark, data_dir), window=10)


def match_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw score into set and game counts per player and the match's completion status."""
    set_counts = form.with_set_counts(
        load_raw_results(spark, data_dir).select("row_id", "score")
    )
    return set_counts.drop("score")


def career_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winner's cumulative win count and the loser's cumulative loss count for each match."""
    return form.career_counters(load_clean_results(spark, data_dir))


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current win streaks."""
    return form.win_streaks(load_clean_results(spark, data_dir))


def win_loss_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate serve and match length statistics by player name and tournament date, split into wins and losses."""
    return snapshots.side_stats(load_clean_results(spark, data_dir))


def player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of career record and serve form per player name after each tournament date."""
    return snapshots.build_snapshots(load_clean_results(spark, data_dir))
