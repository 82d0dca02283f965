"""Jobs that build player and tournament reference tables and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.operators import identity, players, tournaments
from courtform.plans.inputs import load_clean_results, load_raw_results
from courtform.plans.reports import report_ambiguous_ids
from courtform.storage.scratch import resolve_output_folder
from courtform.storage.tables import export_csv, read_csv, write_table


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct player ID and name pairs in the results."""
    return players.build_directory(load_raw_results(spark, data_dir))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct player profiles: name, hand, height and country."""
    return players.profiles(load_clean_results(spark, data_dir))


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group player IDs linked by shared names, since tables keyed by name conflate their records."""
    return identity.identity_groups(player_directory(spark, data_dir))


def recoverable_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player names with a null height in any match, and the known heights from their other matches."""
    return players.attribute_gaps(load_clean_results(spark, data_dir), "ht").select(
        "player_name",
        "missing_as_winner",
        "missing_as_loser",
        col("known_values").alias("known_heights"),
        col("fill_value").isNotNull().alias("recoverable"),
    )


def backfill_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' heights for each clean match, backfilling nulls from their other matches."""
    backfilled_df = players.backfill(load_clean_results(spark, data_dir), "ht")
    return backfilled_df.select(
        "row_id", "winner_name", "winner_ht", "loser_name", "loser_ht", "filled"
    )


def export_season_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each player's record per season as CSV, then read the export back and return it."""
    summary = players.season_summary(load_clean_results(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/season_summary_csv"
    export_csv(summary, path)
    return read_csv(spark, path, summary.schema)


def tournament_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tournament descriptions table and report IDs with conflicting descriptions."""
    output_dir = resolve_output_folder(spark, output_dir)
    descriptions = tournaments.descriptions(load_clean_results(spark, data_dir)).drop(
        "row_id"
    )
    saved_df = write_table(descriptions, f"{output_dir}/tournament_info")
    report_ambiguous_ids(saved_df, output_dir)
    return saved_df


def tournament_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tournament and match format, to identify mixed-format tournaments."""
    return tournaments.formats(load_clean_results(spark, data_dir))


def tournament_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tournament's entrants by name, with its champion and a flag for whether the entrant won."""
    matches = load_clean_results(spark, data_dir)
    return tournaments.label_champions(tournaments.participants(matches), matches)


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by major titles and by masters titles."""
    return tournaments.title_leaderboard(load_raw_results(spark, data_dir))
