"""Derive tournament descriptions, formats, entrants and champions from matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from courtform.functions.numbers import to_indicator
from courtform.operators.joins import join_lookup
from courtform.operators.leaderboards import with_leaderboard_position
from courtform.operators.series import last_rows
from courtform.operators.sides import MATCH_ORDER, appearances
from courtform.schemas import FINAL, TOURNAMENT_DETAILS

# Composite key that identifies one edition of a tournament in the tournament-level tables.
EDITION_KEY = ("tourney_id", "tourney_name", "tourney_date")
# Grand Slam and Masters tournaments.
TITLE_LEVELS = ("G", "M")


def _distinct_descriptions(matches: DataFrame) -> DataFrame:
    return matches.groupBy("tourney_id", *TOURNAMENT_DETAILS).agg(
        F.min("row_id").alias("row_id")
    )


def _first_description() -> Column:
    return min_by(struct(*TOURNAMENT_DETAILS), "row_id").alias("first")


def descriptions(matches: DataFrame) -> DataFrame:
    """Return each distinct tournament description, with the ``row_id`` of its first occurrence
    and a flag for whether it is the only description for its tournament id."""
    descriptions_df = _distinct_descriptions(matches)
    duplicate_ids = (
        descriptions_df.groupBy("tourney_id").count().filter(col("count") > 1)
    )
    return (
        join_lookup(descriptions_df, duplicate_ids, "tourney_id")
        .withColumn("id_is_unique", col("count").isNull())
        .drop("count")
    )


def ambiguous_ids(descriptions_df: DataFrame) -> DataFrame:
    """Return the tournament ids with multiple rows in the output of ``descriptions``, with their counts."""
    return (
        descriptions_df.filter(~col("id_is_unique"))
        .groupBy("tourney_id")
        .agg(count("*").alias("descriptions"))
    )


def first_descriptions(df: DataFrame) -> DataFrame:
    """Deduplicate matches or ``descriptions`` to the first loaded description per id, to avoid join fan-out."""
    return (
        df.groupBy("tourney_id")
        .agg(_first_description())
        .select("tourney_id", "first.*")
    )


def conflicting_descriptions(matches: DataFrame) -> DataFrame:
    """Find ids with multiple descriptions in a single scan, returning the first loaded one as the struct ``first``."""
    description_counts = (
        _distinct_descriptions(matches)
        .groupBy("tourney_id")
        .agg(_first_description(), count("*").alias("count"))
    )
    return description_counts.filter(col("count") > 1).drop("count")


def formats(matches: DataFrame) -> DataFrame:
    """Count match rows by tournament description and match format (``best_of``)."""
    return matches.groupBy("tourney_id", *TOURNAMENT_DETAILS, "best_of").agg(
        count("*").alias("match_rows")
    )


def finals(matches: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Filter matches to finals, optionally at the given tournament levels. Duplicates are kept."""
    final_matches = matches.filter(col("round") == FINAL)
    return (
        final_matches.filter(col("tourney_level").isin(*levels))
        if levels
        else final_matches
    )


def title_leaderboard(
    matches: DataFrame, levels: Sequence[str] = TITLE_LEVELS
) -> DataFrame:
    """Count finals won by tournament level and player name, and rank the players within each level."""
    titles = (
        finals(matches, levels)
        .filter(col("winner_name").isNotNull())
        .groupBy("tourney_level", col("winner_name").alias("player_name"))
        .agg(count("*").alias("titles"))
    )
    return with_leaderboard_position(titles, ["tourney_level"], "titles", "player_name")


def participants(matches: DataFrame, player_key: str = "player_name") -> DataFrame:
    """Return the distinct players in each edition."""
    return appearances(matches).select(*EDITION_KEY, player_key).distinct()


def champions(
    matches: DataFrame, champion_col: str = "winner_name", last_final_only: bool = False
) -> DataFrame:
    """Return the edition key and the winner's name or id for every final, or only for each edition's last final."""
    final_matches = (
        last_rows(finals(matches), EDITION_KEY, MATCH_ORDER)
        if last_final_only
        else finals(matches)
    )
    return final_matches.select(*EDITION_KEY, champion_col)


def label_champions(
    entrants: DataFrame, matches: DataFrame, player_key: str = "player_name"
) -> DataFrame:
    """Add each edition's champion and ``is_winner``, which is 0 for all entrants if there was no final.

    An edition with multiple finals produces one row per entrant and final.
    """
    champion_col = player_key.replace("player_", "winner_")
    labelled = join_lookup(entrants, champions(matches, champion_col), EDITION_KEY)
    return labelled.withColumn(
        "is_winner", to_indicator(col(player_key) == col(champion_col))
    )
