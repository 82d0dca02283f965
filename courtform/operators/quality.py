"""Data quality checks for issues that would cause duplicates, invalid values or leakage in training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from courtform.functions.arrays import string_array_literal
from courtform.functions.hashing import fingerprint
from courtform.operators.series import CumulativeMeasure, with_series_measures
from courtform.schemas import (
    KNOCKOUT_STAGES,
    MATCH_COLUMNS,
    MATCH_KEY,
    SERVE_STATS,
    SIDES,
)

# SQL predicates that match impossible serve statistics; {0} is the side's column prefix.
_SERVE_VIOLATION_RULES = {
    "negative_stat": " OR ".join(f"{{0}}_{stat} < 0" for stat in SERVE_STATS),
    "first_in_over_points": "{0}_1stin > {0}_svpt",
    "first_won_over_in": "{0}_1stwon > {0}_1stin",
    "second_won_over_played": "{0}_2ndwon > {0}_svpt - {0}_1stin",
    "saved_over_faced": "{0}_bpsaved > {0}_bpfaced",
}


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row reporting whether the keys are unique and how many are duplicated."""
    row_count = coalesce(F.sum("count"), lit(0))
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            row_count.alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            (count("*") == row_count).alias("is_unique"),
        )
    )


def repeated_keys(matches: DataFrame) -> DataFrame:
    """Find duplicate match keys and classify each as a ``copy`` (identical content), a ``correction``
    (same players, different content) or a ``clash`` (different players)."""
    lower_id = least("winner_id", "loser_id")
    higher_id = greatest("winner_id", "loser_id")
    versions = matches.groupBy(
        *MATCH_KEY,
        lower_id.alias("lower_id"),
        higher_id.alias("higher_id"),
        fingerprint(MATCH_COLUMNS).alias("content"),
    ).agg(
        count("*").alias("rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    same_players = (F.min("lower_id") == F.max("lower_id")) & (
        F.min("higher_id") == F.max("higher_id")
    )
    return (
        versions.groupBy(*MATCH_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("versions"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
            when(count("*") == 1, "copy")
            .when(same_players, "correction")
            .otherwise("clash")
            .alias("kind"),
        )
        .filter(col("row_count") > 1)
    )


def find_rule_violations(matches: DataFrame) -> DataFrame:
    """Return one row per match, side and violated rule. Null values do not count as violations."""
    rules = [
        (side, rule, condition.format(side[0]))
        for side in SIDES
        for rule, condition in _SERVE_VIOLATION_RULES.items()
    ] + [("match", "same_player", "winner_id = loser_id")]
    stack_args = ", ".join(
        f"'{side}', '{rule}', {condition}" for side, rule, condition in rules
    )
    return (
        matches.filter(" OR ".join(condition for _, _, condition in rules))
        .selectExpr(
            "row_id", f"stack({len(rules)}, {stack_args}) AS (side, rule, broken)"
        )
        .filter("broken")
        .drop("broken")
    )


def find_misnumbered_draws(matches: DataFrame) -> DataFrame:
    """Find tournaments in which a match has a higher number than a match in a later stage.

    Each draw is sorted by stage and match number, both descending, so a running minimum below the
    current match number must come from a later stage.
    """
    knockouts = matches.filter(col("round").isin(*KNOCKOUT_STAGES)).withColumn(
        "stage", array_position(string_array_literal(KNOCKOUT_STAGES), col("round"))
    )
    draw_key = ["tourney_id", "tourney_date"]
    match_num = col("match_num")
    running_min_df = with_series_measures(
        knockouts,
        draw_key,
        ["-stage", "-bigint(match_num)", "row_id"],
        {"lowest": CumulativeMeasure(F.min, match_num)},
    )
    out_of_order_num = when(col("lowest") < match_num, match_num)
    return (
        running_min_df.groupBy(*draw_key)
        .agg(
            count("*").alias("checked_rows"),
            count(out_of_order_num).alias("misplaced_rows"),
            F.min(out_of_order_num).alias("first_misplaced_num"),
        )
        .filter(col("misplaced_rows") > 0)
    )
