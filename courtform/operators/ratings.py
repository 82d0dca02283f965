"""Opponent-adjusted player ratings: Elo ratings and Bradley-Terry strengths.

Both are iterative. Matches are first aggregated to one row per player, opponent and season. Each iteration
joins these head-to-head totals to the current ratings and materializes the updated ratings, so the query
plan stays small and an executor failure recomputes at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from courtform.operators.sets import union_all
from courtform.operators.sides import appearances
from courtform.schemas import SIDES
from courtform.session import configure
from courtform.storage.scratch import IterationCheckpoint, materialize

INITIAL_RATING = 1500.0
# The rating difference that corresponds to 10:1 odds.
_ELO_SCALE = 400.0
# The K-factor, and the cap on K times a player's match count in a season.
_K_FACTOR, _K_BUDGET = 32.0, 700.0

# A strength has converged once its absolute residual is below the base tolerance plus a tolerance per match.
_TOLERANCE, _TOLERANCE_PER_MATCH = 0.01, 0.001
_MAX_STEPS = 1000
# A player with more opponents than this in a season is split across multiple adjacency lists.
_OPPONENTS_PER_LIST = 1000


def _has_distinct_players() -> Column:
    return col("winner_id") != col("loser_id")


def _aggregate_head_to_head(matches: DataFrame, by: Sequence[str]) -> DataFrame:
    configure(matches.sparkSession)
    return (
        appearances(matches.filter(_has_distinct_players()).dropna(subset=list(by)))
        .groupBy(*by, "player_id", "opponent_id")
        .agg(count("*").alias("played"), F.sum("results").alias("won"))
    )


def _join_by_role(
    df: DataFrame,
    saved: DataFrame,
    by: Sequence[str],
    column: str,
    roles: Sequence[str] = ("opponent", "player"),
) -> DataFrame:
    """Add ``{role}_{column}`` for each role by left joining ``saved`` on ``by`` and ``{role}_id``.

    ``saved`` is materialized, so Spark knows whether it is small enough to broadcast, and
    can otherwise split partitions skewed by very frequent players.
    """
    for role in roles:
        lookup_df = saved.selectExpr(
            *by, f"player_id AS {role}_id", f"{column} AS {role}_{column}"
        )
        df = df.join(lookup_df, [*by, f"{role}_id"], "left")
    return df


def elo_win_probability(rating: Column, opponent_rating: Column) -> Column:
    """Return the probability that a player beats an opponent, given their Elo ratings."""
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / _ELO_SCALE))


def compute_elo_ratings(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each player's Elo rating at the start and end of every season they played, per ``by`` group.

    A season is one rating period: all its matches use the ratings at its start.
    """
    rating, opponent_rating = (
        coalesce(f"{role}_rating", lit(INITIAL_RATING))
        for role in ("player", "opponent")
    )
    start_rating = F.max(rating)
    match_count = F.sum("played")
    wins = F.sum("won")
    expected_wins = F.sum(col("played") * elo_win_probability(rating, opponent_rating))
    rating_delta = least(lit(_K_FACTOR), _K_BUDGET / match_count) * (
        wins - expected_wins
    )
    agg_exprs = [
        F.max("tourney_year").alias("tourney_year"),
        match_count.alias("match_count"),
        wins.alias("wins"),
        expected_wins.alias("expected_wins"),
        start_rating.alias("rating_start"),
        coalesce(start_rating + rating_delta, start_rating).alias("rating"),
    ]

    def update_ratings(season_results: DataFrame, ratings: DataFrame) -> DataFrame:
        """Apply one season's results. Inactive players keep their rating and get a null ``tourney_year``."""
        previous_ratings = ratings.selectExpr(
            *by, "player_id", "rating AS player_rating"
        )
        # Use a sort-merge join: broadcasting would collect all ratings to the driver every season.
        joined = _join_by_role(season_results, ratings.hint("merge"), by, "rating")
        return (
            union_all([joined, previous_ratings])
            .groupBy(*by, "player_id")
            .agg(*agg_exprs)
        )

    head_to_head = materialize(
        _aggregate_head_to_head(matches, [*by, "tourney_year"]),
        partition_by="tourney_year",
    )
    seasons = sorted(
        year for (year,) in head_to_head.select("tourney_year").distinct().collect()
    )
    empty_df = head_to_head.limit(0)
    states = [
        update_ratings(empty_df, empty_df.withColumn("rating", lit(INITIAL_RATING)))
    ]
    for season in seasons:
        states.append(
            materialize(
                update_ratings(
                    head_to_head.filter(f"tourney_year = {season}"), states[-1]
                )
            )
        )
    return (
        union_all(states)
        .filter(col("tourney_year").isNotNull())
        .withColumnRenamed("rating", "rating_end")
    )


def with_elo(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add both players' start-of-season Elo ratings and the winner's implied win probability.

    Matches excluded from rating (a null in ``by``, or the same id on both sides) get nulls.
    """
    start_ratings = compute_elo_ratings(matches, by).withColumnRenamed(
        "rating_start", "rating"
    )
    # Use a sort-merge join: Spark estimates from compressed size and would broadcast all seasons via the driver.
    joined = _join_by_role(
        matches, start_ratings.hint("merge"), [*by, "tourney_year"], "rating", SIDES
    ).withColumns(
        {
            f"{side}_rating": when(_has_distinct_players(), col(f"{side}_rating"))
            for side in SIDES
        }
    )
    return joined.withColumn(
        "winner_chance", elo_win_probability(col("winner_rating"), col("loser_rating"))
    )


def _build_adjacency_lists(head_to_head: DataFrame, records: DataFrame) -> DataFrame:
    """Collect each ``opponent_id``'s rows into ``player_id`` and ``played`` arrays to reduce shuffle size."""
    skewed_players = materialize(records.filter(col("lists") > 1))
    salt = pmod(xxhash64("player_id"), "opponent_lists").alias("part")
    return (
        _join_by_role(
            head_to_head, skewed_players, ["tourney_year"], "lists", ["opponent"]
        )
        .groupBy("tourney_year", "opponent_id", salt)
        .agg(collect_list(struct("player_id", "played")).alias("met"))
        .select("tourney_year", "opponent_id", "met.player_id", "met.played")
    )


def fit_bradley_terry(matches: DataFrame) -> DataFrame:
    """Fit each player's Bradley-Terry strength per season, under a standard normal prior.

    A strength difference of 1 corresponds to e:1 odds. The solution satisfies ``strength = wins - expected_wins``
    for every player, so it is finite even for unbeaten players. Each iteration applies a Newton step to all
    players and seasons at once. Momentum increases each iteration to speed up convergence along long chains
    of opponents, and the maximum step size decays to prevent oscillation between frequent opponents.
    """
    win_prob = coalesce(
        1 / (1 + exp(col("opponent_strength") - col("player_strength"))), lit(0.5)
    )
    agg_exprs = [
        F.max("match_count").alias("match_count"),
        F.max("wins").alias("wins"),
        coalesce(F.max("strength"), lit(0.0)).alias("strength"),
        F.sum(col("played") * win_prob).alias("expected_wins"),
        F.sum(col("played") * win_prob * (1 - win_prob)).alias("slope"),
        coalesce(F.max("move"), lit(0.0)).alias("move"),
    ]
    residual = "(wins - expected_wins - strength)"

    head_to_head = materialize(_aggregate_head_to_head(matches, ["tourney_year"]))
    checkpoint = IterationCheckpoint(matches.sparkSession)
    season_totals = head_to_head.groupBy("player_id", "tourney_year").agg(
        F.sum("played").alias("match_count"),
        F.sum("won").alias("wins"),
        ceil(count("*") / _OPPONENTS_PER_LIST).alias("lists"),
    )
    season_totals = materialize(season_totals)
    base_cols = ["player_id", "tourney_year", "match_count", "wins"]
    adjacency_lists = materialize(_build_adjacency_lists(head_to_head, season_totals))
    estimates = season_totals.selectExpr(*base_cols, "0D AS strength", "0D AS move")
    for iteration in range(1, _MAX_STEPS + 1):
        edges = _join_by_role(
            adjacency_lists, estimates, ["tourney_year"], "strength", ["opponent"]
        )
        edges = edges.select(
            "tourney_year",
            "opponent_strength",
            inline(arrays_zip("player_id", "played")),
        )
        edges = _join_by_role(
            edges, estimates, ["tourney_year"], "strength", ["player"]
        )
        state = checkpoint.save(
            union_all([edges, estimates])
            .groupBy("player_id", "tourney_year")
            .agg(*agg_exprs)
        )
        if state.filter(
            f"abs({residual}) >= {_TOLERANCE} + {_TOLERANCE_PER_MATCH} * match_count"
        ).isEmpty():
            return state.drop("slope", "move")
        momentum = iteration / (iteration + 15)
        max_delta = 2 / iteration**0.5
        delta = f"greatest(-{max_delta}D, least({max_delta}D, {residual} / (1 + slope) + {momentum}D * move))"
        estimates = state.selectExpr(
            *base_cols, f"strength + {delta} AS strength", f"{delta} AS move"
        )
    raise RuntimeError(f"Strengths did not settle in {_MAX_STEPS} steps")
