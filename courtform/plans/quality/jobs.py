"""Jobs that clean match results and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtform.operators import cleaning, players, profiling, quality, tournaments
from courtform.operators.sets import union_all
from courtform.plans.inputs import (
    load_all_results,
    load_clean_results,
    load_raw_results,
)
from courtform.plans.reports import write_with_null_report
from courtform.schemas import MATCH_COLUMNS, MATCH_KEY, TOURNAMENT_DETAILS
from courtform.sources.input_tables import load
from courtform.storage.scratch import resolve_output_folder
from courtform.storage.tables import write_table


def clean_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tour-level matches from 1991 onwards and their null profile. An invalid date fails the job."""
    raw_df = load_raw_results(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/clean_matches"
    cleaning.require_valid_dates(raw_df, "tourney_date")
    return write_with_null_report(cleaning.clean(raw_df), path)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw matches per season that are retained or dropped by each cleaning rule."""
    return cleaning.cleaning_outcomes_by_season(load_raw_results(spark, data_dir))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean matches with heights backfilled and sparse columns dropped, and report which columns remain."""
    output_dir = resolve_output_folder(spark, output_dir)
    raw_df = load_raw_results(spark, data_dir)
    stage_profiles = profiling.null_profile_by_stage(
        raw_df, [*MATCH_COLUMNS, "tourney_year"]
    )
    null_profile = write_table(
        stage_profiles.filter("stage = 'filled'").drop("stage"),
        f"{output_dir}/dense_matches_nulls",
    )
    backfilled_df = players.backfill(cleaning.clean(raw_df)).drop("filled")
    write_table(
        profiling.without_sparse_columns(backfilled_df, profile=null_profile),
        f"{output_dir}/dense_matches",
    )
    return profiling.with_kept_flag(null_profile).select(
        "column_name", "null_pct", "kept"
    )


def key_uniqueness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the five join keys is unique. A failed check does not fail the job."""
    matches = load_clean_results(spark, data_dir)
    checks = {
        "match_key": (matches, MATCH_KEY),
        "tournament_id": (
            matches.select("tourney_id", *TOURNAMENT_DETAILS).distinct(),
            ["tourney_id"],
        ),
        "one_final": (tournaments.finals(matches), ["tourney_id"]),
        "player_id": (
            players.build_directory(load_raw_results(spark, data_dir)),
            ["player_id"],
        ),
        "ranking_key": (
            load(spark, data_dir, "tour_rankings"),
            ["circuit_id", "ranking_date", "player"],
        ),
    }
    return union_all(
        quality.check_unique(df, keys).select(lit(name).alias("check_name"), "*")
        for name, (df, keys) in checks.items()
    )


def repeated_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate match keys, classified as exact duplicates, corrections or key collisions."""
    return quality.repeated_keys(load_all_results(spark, data_dir))


def impossible_match_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matches with inconsistent statistics that would distort rolling form."""
    return quality.find_rule_violations(load_raw_results(spark, data_dir))


def round_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tournaments whose match numbers are out of playing order, which would leak future matches into form."""
    return quality.find_misnumbered_draws(load_clean_results(spark, data_dir))
