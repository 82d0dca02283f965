"""Player names, profiles and backfilling of missing attributes such as height."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
)

from courtform.functions.numbers import to_indicator, round_half_even, win_ratio
from courtform.operators.joins import join_lookup
from courtform.operators.sides import appearances
from courtform.schemas import SIDES
from courtform.storage.scratch import materialize

PROFILE_COLUMNS = ("player_id", "player_name", "hand", "height", "country")


def _select_player_details(matches: DataFrame, *details: str) -> DataFrame:
    return appearances(
        matches.select(*(f"{side}_{detail}" for side in SIDES for detail in details))
    )


def build_directory(matches: DataFrame) -> DataFrame:
    """Return all distinct (id, name) pairs. An id can have several names, and a name several ids."""
    return (
        _select_player_details(matches, "id", "name")
        .select("player_id", "player_name")
        .distinct()
    )


def display_names(matches: DataFrame) -> DataFrame:
    """Return one name per id: the first in code point order, or null if it has none."""
    return (
        _select_player_details(matches, "id", "name")
        .groupBy("player_id")
        .agg(F.min("player_name").alias("player_name"))
    )


def attribute_coverage(matches: DataFrame, attribute: str = "ht") -> DataFrame:
    """Return the attribute's null counts as winner and loser, and its sorted distinct values, per player name.

    Intended for low-cardinality player attributes such as height or hand.
    """
    value = col(f"player_{attribute}")
    is_winner = col("results") == 1
    return (
        _select_player_details(matches, "name", attribute)
        .filter(col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(
            count_if(value.isNull() & is_winner).alias("missing_as_winner"),
            count_if(value.isNull() & ~is_winner).alias("missing_as_loser"),
            sort_array(collect_set(value)).alias("known_values"),
            F.max(value).alias("fill_value"),
        )
    )


def attribute_gaps(matches: DataFrame, attribute: str = "ht") -> DataFrame:
    """Filter ``attribute_coverage`` to player names with at least one missing value."""
    return attribute_coverage(matches, attribute).filter(
        "missing_as_winner + missing_as_loser > 0"
    )


def _fill_values(matches: DataFrame, attribute: str) -> DataFrame:
    return (
        attribute_gaps(matches, attribute).select("player_name", "fill_value").dropna()
    )


def backfill(matches: DataFrame, attribute: str = "ht") -> DataFrame:
    """Impute a missing attribute with the maximum value for the same player name across all matches.

    Non-null values and the row count are preserved. ``filled`` counts the values imputed in each row.
    Only rows with a missing value are joined; the rest are not shuffled.
    """
    fill_values = _fill_values(matches, attribute)
    has_missing = (
        col(f"winner_{attribute}").isNull() | col(f"loser_{attribute}").isNull()
    )
    matches = matches.withColumn("filled", lit(0))
    incomplete_df = matches.filter(has_missing)
    for side in SIDES:
        value = col(f"{side}_{attribute}")
        incomplete_df = join_lookup(
            incomplete_df.withColumn("player_name", col(f"{side}_name")),
            fill_values,
            "player_name",
        )
        incomplete_df = incomplete_df.withColumns(
            {
                f"{side}_{attribute}": coalesce(value, "fill_value"),
                "filled": col("filled")
                + to_indicator(value.isNull() & col("fill_value").isNotNull()),
            }
        ).drop("player_name", "fill_value")
    return matches.filter(~has_missing).unionByName(incomplete_df)


def profiles(matches: DataFrame) -> DataFrame:
    """Return distinct player profiles, with missing heights imputed as in ``backfill``.

    A player whose attributes changed has multiple rows. The matches are scanned once.
    """
    profiles_df = materialize(
        _select_player_details(matches, "id", "name", "hand", "ht", "ioc")
        .select("player_id", "player_name", "player_hand", "player_ht", "player_ioc")
        .toDF(*PROFILE_COLUMNS)
        .distinct()
    )
    max_heights = profiles_df.groupBy("player_name").agg(
        F.max("height").alias("fill_value")
    )
    filled_df = (
        join_lookup(profiles_df, max_heights, "player_name")
        .withColumn("height", coalesce("height", "fill_value"))
        .select(*PROFILE_COLUMNS)
    )
    return filled_df.distinct()


def season_summary(matches: DataFrame) -> DataFrame:
    """Aggregate results by player name and season, with means rounded to two decimals."""
    wins = count_if(col("results") == 1)
    losses = count_if(col("results") == 0)
    return (
        appearances(matches)
        .filter(col("player_name").isNotNull())
        .groupBy("player_name", "tourney_year")
        .agg(
            wins.cast("int").alias("wins"),
            losses.cast("int").alias("losses"),
            F.min("tourney_date").alias("first_date"),
            F.min("player_rank").cast("int").alias("best_rank"),
            round_half_even(win_ratio(wins, losses)).alias("win_percentage"),
            round_half_even(avg("minutes")).alias("mean_minutes"),
            round_half_even(avg("p_ace")).alias("ace_mean"),
        )
    )
