"""Leaderboard ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtform.operators.series import with_series_measures, position
from courtform.storage.scratch import materialize


def with_leaderboard_position(
    df: DataFrame, by: Sequence[str], metric: str, tie_break: str, place: str = "place"
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``metric`` descending and then ``tie_break`` ascending.

    A leaderboard can contain every player, so row numbers are computed in slices.
    """
    ranked_df = with_series_measures(
        materialize(df), by, [f"-{metric}", tie_break], {place: position()}
    )
    return ranked_df.withColumn(place, col(place).cast("int"))
