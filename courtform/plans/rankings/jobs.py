"""Jobs that process the weekly rankings. Player names come from the unfiltered results."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import players, rankings
from courtform.plans.inputs import load_clean_results, load_rankings, load_raw_results


def _load_player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.build_directory(load_raw_results(spark, data_dir))


def _load_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.display_names(load_raw_results(spark, data_dir))


def named_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rankings to player names, returning one row per ranking record and name variant."""
    return rankings.with_names(
        load_rankings(spark, data_dir), _load_player_directory(spark, data_dir)
    )


def boundary_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader on each circuit's first and last ranking dates to show the date range covered."""
    leaders = rankings.first_and_last_leaders(load_rankings(spark, data_dir))
    return rankings.with_names(leaders, _load_display_names(spark, data_dir))


def year_end_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players of each circuit at the end of every year."""
    return rankings.with_names(
        rankings.year_end_top(load_rankings(spark, data_dir)),
        _load_display_names(spark, data_dir),
    )


def weeks_at_number_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each circuit's players by their number of published ranking weeks at number 1."""
    return rankings.weeks_at_top(
        load_rankings(spark, data_dir), _load_player_directory(spark, data_dir)
    )


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every streak at number 1, with its dates, length and previous leader."""
    return rankings.number_one_streaks(load_rankings(spark, data_dir))


def longest_number_one_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each circuit's players by their longest streak at number 1."""
    return rankings.longest_streaks(
        load_rankings(spark, data_dir), _load_display_names(spark, data_dir)
    )


def missing_ranking_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Mondays with no published rankings, which cause week totals to undercount calendar weeks."""
    return rankings.missing_weeks(load_rankings(spark, data_dir))


def fill_ranking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing weeks with the last published rankings so that every Monday is covered."""
    return rankings.fill_gaps(load_rankings(spark, data_dir))


def rank_at_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both players' latest published rank as of each clean match, and fill in its missing ranks."""
    return rankings.ranks_at_matches(
        load_clean_results(spark, data_dir), load_rankings(spark, data_dir)
    )
