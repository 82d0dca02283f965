"""Jobs that compute player ratings from the clean matches."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import draws, ratings
from courtform.plans.inputs import load_clean_results
from courtform.sources.input_tables import load


def elo_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating per season, carrying ratings over from the previous season."""
    return ratings.compute_elo_ratings(load_clean_results(spark, data_dir))


def surface_elo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' surface Elo from prior seasons and the implied win probability for each match."""
    elo_df = ratings.with_elo(load_clean_results(spark, data_dir), by=["surface"])
    return elo_df.select("row_id", "winner_rating", "loser_rating", "winner_chance")


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength per player and season. Unlike win rate, it adjusts for opponent quality."""
    return ratings.fit_bradley_terry(load_clean_results(spark, data_dir))


def draw_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's probability of reaching the final and of winning the title, from Elo and the draw.

    Fixtures are paired in match number order. If the count is odd, the winner of the last one gets a bye.
    """
    entrants = draws.get_draw_entrants(
        load(spark, data_dir, "upcoming_matches"), elo_by_season(spark, data_dir)
    )
    return draws.compute_title_odds(entrants)
