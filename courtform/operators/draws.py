"""Compute each entrant's probability of advancing through a knockout draw, round by round.

In each round an entrant plays the winner of the sibling sub-bracket. Joining the entrant to every
player in that sub-bracket would be quadratic in the draw size. However, win probability is a smooth
function of the opponent's rating: within a 100-point band, polynomial interpolation on 12 nodes
(anchor ratings) is accurate to double precision. Each sub-bracket is therefore aggregated into node
weights, a summary whose size is bounded regardless of the number of entrants.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    inline,
    lit,
    shiftright,
)

from courtform.operators.cleaning import with_season
from courtform.operators.joins import join_lookup
from courtform.operators.ratings import INITIAL_RATING, elo_win_probability
from courtform.operators.series import with_series_measures, last_rows, position
from courtform.storage.scratch import IterationCheckpoint, materialize

_RATING_BAND_WIDTH = 100
# Chebyshev nodes, as offsets from the midpoint of a rating band.
_CHEBYSHEV_NODES = tuple(
    _RATING_BAND_WIDTH / 2 * math.cos(math.pi * (i + 0.5) / 12) for i in range(12)
)


def get_draw_entrants(fixtures: DataFrame, season_ratings: DataFrame) -> DataFrame:
    """Return both players of the latest fixture per match number, with their draw ``slot`` and ``rating``.

    The rating is the player's last ``rating_end`` from ``ratings.compute_elo_ratings`` before the fixture's season.
    """
    latest_fixtures = materialize(
        last_rows(with_season(fixtures), ["tourney_id", "match_num"], ["fixture_id"])
    )
    entrants = with_series_measures(
        latest_fixtures, ["tourney_id"], ["match_num"], {"place": position()}
    ).selectExpr("*", "stack(2, 1, player_1, 2, player_2) AS (side, player_id)")
    rating_history = season_ratings.groupBy("player_id").agg(
        expr("collect_list(struct(tourney_year, rating_end)) AS ends")
    )
    prior_rating = expr(
        "array_max(filter(ends, season -> season.tourney_year < tourney_year)).rating_end"
    )
    return join_lookup(entrants, rating_history, "player_id").select(
        "tourney_id",
        "match_num",
        "side",
        "fixture_id",
        "player_id",
        coalesce(prior_rating, lit(INITIAL_RATING)).alias("rating"),
        expr("2 * place + side - 3 AS slot"),
    )


def _lagrange_weights() -> Column:
    """Return the interpolation nodes of the band containing ``rating``, with their Lagrange weights at that rating."""
    midpoint = f"(rint(rating / {_RATING_BAND_WIDTH}) * {_RATING_BAND_WIDTH})"
    nodes = f"array({', '.join(f'{node!r}D' for node in _CHEBYSHEV_NODES)})"
    factor = f"IF(other = node, 1, (rating - {midpoint} - other) / (node - other))"
    weight = f"aggregate({nodes}, 1D, (product, other) -> product * {factor})"
    return expr(
        f"transform({nodes}, node -> struct({midpoint} + node AS anchor, {weight} AS weight))"
    )


def _advance_round(odds_df: DataFrame, round_index: int) -> DataFrame:
    """Update ``title_chance`` for one round. Entrants with no sibling sub-bracket have a bye or have finished."""
    sub_bracket = shiftright("slot", round_index)
    opponent_weights = (
        odds_df.select(
            "tourney_id",
            sub_bracket.bitwiseXOR(1).alias("part"),
            "title_chance",
            inline(_lagrange_weights()),
        )
        .groupBy("tourney_id", "part", "anchor")
        .agg(expr("sum(title_chance * weight) AS weight"))
        .groupBy("tourney_id", "part")
        .agg(expr("sort_array(collect_list(struct(anchor, weight))) AS field"))
    )

    def add_win_probability(acc: Column, node: Column) -> Column:
        return acc + node["weight"] * elo_win_probability(col("rating"), node["anchor"])

    probabilities = {
        "final_chance": expr("IF(field IS NULL, final_chance, title_chance)"),
        "title_chance": col("title_chance")
        * coalesce(aggregate("field", lit(0.0), add_win_probability), lit(1.0)),
    }
    joined_df = join_lookup(
        odds_df.withColumn("part", sub_bracket),
        opponent_weights,
        ["tourney_id", "part"],
    )
    return joined_df.withColumns(probabilities).select(odds_df.columns)


def compute_title_odds(entrants: DataFrame) -> DataFrame:
    """Replace ``slot`` in ``get_draw_entrants`` output with the probabilities of reaching and winning the final."""
    checkpoint = IterationCheckpoint(entrants.sparkSession)
    odds_df = checkpoint.save(
        entrants.selectExpr("*", "1D AS final_chance", "1D AS title_chance")
    )
    max_slot = odds_df.agg(F.max("slot")).first()[0] or 0
    for round_index in range(max_slot.bit_length()):
        odds_df = checkpoint.save(_advance_round(odds_df, round_index))
    return odds_df.drop("slot")
