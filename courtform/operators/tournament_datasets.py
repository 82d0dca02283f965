"""Build tournament-level training tables from clean matches: entrants, their prior records and winner labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from courtform.functions.numbers import to_indicator, win_ratio
from courtform.operators import players, tournaments
from courtform.operators.cleaning import conform_types, filter_since_date
from courtform.operators.joins import join_lookup
from courtform.operators.series import CumulativeMeasure, OrderedSeries, first_rows
from courtform.operators.sets import union_all
from courtform.operators.sides import appearances
from courtform.operators.snapshots import (
    COUNTERS,
    DAILY_MEASURES,
    TRAILING_MEASURES,
    build_snapshots,
)
from courtform.operators.versions import last_loaded
from courtform.schemas import FINAL, MATCH_KEY, SIDES
from courtform.storage.scratch import materialize

# The first two months are only used to build history, since few players have a previous tournament yet.
WARM_UP_END = date(1991, 3, 1)
MEASURES = (*DAILY_MEASURES, "win_percentage", *TRAILING_MEASURES)

_FORMAT_COLUMNS = ("surface", "draw_size", "tourney_level", "best_of")
_PROFILES_PER_SALT = 8


def _salt_join_inputs(
    entrants: DataFrame, profiles: DataFrame, player_key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the entrant rows of players with many profiles, and replicate their profiles for each ``salt`` value.

    Spark splits a join based on input size in bytes, so it cannot detect skew caused by output fan-out.
    """
    max_salts = int(entrants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(count("*") / _PROFILES_PER_SALT), lit(max_salts)).alias(
        "salts"
    )
    skewed_players = profiles.groupBy(player_key).agg(num_salts).filter("salts > 1")
    entrant_salt = pmod(xxhash64(*tournaments.EDITION_KEY), expr("coalesce(salts, 1)"))
    exploded_salts = expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    return (
        join_lookup(entrants, skewed_players, player_key)
        .withColumn("salt", entrant_salt)
        .drop("salts"),
        join_lookup(profiles, skewed_players, player_key)
        .withColumn("salt", exploded_salts)
        .drop("salts"),
    )


def entrants_with_form(
    matches: DataFrame,
    start_date: date = WARM_UP_END,
    player_key: str = "player_name",
    unique: bool = False,
    *,
    formats: DataFrame | None = None,
    profiles: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return each entrant with ``is_winner`` and the snapshot from their previous tournament date.

    By default, players are keyed by name and an entrant has one row per matching final, format and
    profile. ``player_key="player_id"`` distinguishes players with the same name, and ``unique`` selects
    one final, format and profile so that each entrant has a single row. Precomputed results of
    ``tournaments.formats``, ``players.profiles`` and ``build_snapshots`` for the same matches can be
    passed in. Snapshots are joined late because they are wide, and profiles last because they fan out most.
    """
    edition_key = tournaments.EDITION_KEY
    champion_col = player_key.replace("player_", "winner_")
    formats = (tournaments.formats(matches) if formats is None else formats).select(
        *edition_key, *_FORMAT_COLUMNS, "tourney_year"
    )
    profiles = materialize(players.profiles(matches)) if profiles is None else profiles
    if unique:
        formats = first_rows(formats, edition_key, _FORMAT_COLUMNS)
        profiles = first_rows(profiles, [player_key], players.PROFILE_COLUMNS)
    editions = join_lookup(
        formats,
        tournaments.champions(matches, champion_col, last_final_only=unique),
        edition_key,
    )
    # Each snapshot stores the player's next tournament date, which turns an as-of join into an equi-join.
    prior_snapshots = (
        build_snapshots(matches, player_key) if history is None else history
    ).select(
        player_key,
        col("tourney_date_next").alias("tourney_date"),
        *COUNTERS,
        *DAILY_MEASURES,
        "win_percentage",
        col("rank_next").alias("rank"),
        *TRAILING_MEASURES,
    )

    entrants = tournaments.participants(
        filter_since_date(matches, start_date), player_key
    )
    dataset, salted_profiles = _salt_join_inputs(entrants, profiles, player_key)
    # Snapshots are partitioned by player only, so this join shuffles them anyway and needs no prior rebalance.
    dataset = join_lookup(dataset, editions, edition_key).join(
        prior_snapshots, [player_key, "tourney_date"], "left"
    )
    dataset = join_lookup(dataset, salted_profiles, [player_key, "salt"])
    dataset = dataset.withColumn(
        "is_winner", to_indicator(col(player_key) == col(champion_col))
    )
    columns = [
        *edition_key,
        player_key,
        champion_col,
        "is_winner",
        *formats.columns,
        *profiles.columns,
        *prior_snapshots.columns,
    ]
    return conform_types(
        dataset.select(*dict.fromkeys(columns)), ints=["draw_size", "height", "rank"]
    )


def round_measures(dataset: DataFrame) -> DataFrame:
    """Round the measures from ``entrants_with_form`` to two decimal places for export."""
    return conform_types(dataset, rounded=MEASURES)


def entrants_with_record(
    matches: DataFrame, start_date: date = WARM_UP_END
) -> DataFrame:
    """Return exactly one row per tournament id and player id, with the player's prior wins and losses.

    Matches are deduplicated by match key. Tournament details come from its first match, and player
    details from the player's first match in it. The champion is the winner of its last final.
    """
    details = {
        "hand": "hand",
        "height": "ht",
        "age": "age",
        "rank": "rank",
        "rank_points": "rank_points",
    }
    side_cols = [
        f"{side}_{detail}" for side in SIDES for detail in ("id", *details.values())
    ]
    deduped_matches = materialize(
        last_loaded(matches).select(*MATCH_KEY, *_FORMAT_COLUMNS, "round", *side_cols)
    )
    appearances_df = appearances(deduped_matches)

    final_match = when(
        col("round") == FINAL, struct("tourney_date", "match_num", "winner_id")
    )
    events = deduped_matches.groupBy("tourney_id").agg(
        F.min(struct("tourney_date", "match_num", *_FORMAT_COLUMNS)).alias("opening"),
        F.max(final_match)["winner_id"].alias("champion"),
    )
    player_cols = [
        col(f"player_{detail}").alias(name) for name, detail in details.items()
    ]
    entrants = appearances_df.groupBy("tourney_id", "player_id").agg(
        min_by(
            struct(*player_cols), struct("tourney_date", "match_num", -col("results"))
        ).alias("own")
    )
    events = filter_since_date(
        events.select("tourney_id", "opening.*", "champion").drop("match_num"),
        start_date,
    )
    entries = join_lookup(entrants, events, "tourney_id", "inner")

    # Entry rows sort before match results with the same date, so their running totals exclude those results.
    outcomes = appearances_df.select("player_id", *MATCH_KEY, "results")
    player_series = OrderedSeries(
        outcomes,
        ["player_id"],
        ["tourney_date", "results IS NOT NULL", "tourney_id", "match_num"],
    )
    measures = {
        "prior_wins": CumulativeMeasure(F.sum, col("results")),
        "prior_losses": CumulativeMeasure(F.sum, 1 - col("results")),
    }
    return (
        player_series.measure(union_all([entries, outcomes]), measures)
        .filter(col("results").isNull())
        .fillna(0, list(measures))
        .select(
            "tourney_id",
            "player_id",
            "tourney_date",
            *_FORMAT_COLUMNS,
            "own.*",
            *measures,
            win_ratio(col("prior_wins"), col("prior_losses")).alias("win_percentage"),
            to_indicator(col("player_id") == col("champion")).alias("is_winner"),
        )
    )
