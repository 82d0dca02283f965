"""Jobs that describe the data, mostly unfiltered, to decide what is usable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, desc, lit, size

from courtform.functions.dates import format_date
from courtform.operators import cleaning, form, players, profiling
from courtform.operators.rankings import missing_mondays
from courtform.operators.sets import union_all
from courtform.plans.catalog import Job
from courtform.plans.inputs import (
    load_all_results,
    load_clean_results,
    load_rankings,
    load_raw_results,
    load_saved_stage,
)
from courtform.plans.players.jobs import title_counts
from courtform.plans.rankings import jobs as ranking_jobs
from courtform.schemas import INPUT_TABLES, MATCH_COLUMNS, NUMERIC_MATCH_COLUMNS
from courtform.session import run_concurrently
from courtform.sources.input_tables import load
from courtform.storage.scratch import materialize, resolve_output_folder
from courtform.storage.tables import write_table

# Unlike ids, these take the same few values however many matches there are.
_MEASURE_COLUMNS = [name for name in NUMERIC_MATCH_COLUMNS if not name.endswith("_id")]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of every input table, the first check after a load."""
    return union_all(
        profiling.shape(load(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in INPUT_TABLES
    )


def match_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each match column is missing when raw, when clean, and with heights filled."""
    return profiling.null_profile_by_stage(
        load_raw_results(spark, data_dir), MATCH_COLUMNS
    )


def ace_null_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the share of matches without serve statistics per season, which decides where cleaning starts."""
    return profiling.null_profile(
        load_all_results(spark, data_dir), ["w_ace"], by=["tourney_year"]
    ).drop("column_name")


def describe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the date and every numeric match column, with exact quartiles."""
    return profiling.describe(
        load_all_results(spark, data_dir).select(*MATCH_COLUMNS),
        few_values=_MEASURE_COLUMNS,
    )


def describe_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 22 form measures over all appearances, with exact quartiles, to see what usual form looks like."""
    history = load_saved_stage(spark, data_dir, "player_history")
    if history is None:
        history = materialize(
            form.history(load_clean_results(spark, data_dir)).select(*form.FORM_COLUMNS)
        )
    return profiling.describe(history.select(*form.FORM_COLUMNS))


def describe_matches_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every measured match column per season in one pass, with approximate quartiles."""
    return profiling.describe_approx(
        load_all_results(spark, data_dir), _MEASURE_COLUMNS, by=["tourney_year"]
    ).drop("row_count")


def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many players and tournaments there are per season and overall, without shuffling their ids."""
    return profiling.distinct_counts_approx(load_all_results(spark, data_dir))


def boundary_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the oldest and the newest match, to see what period the results cover."""
    return profiling.oldest_and_newest_matches(load_all_results(spark, data_dir))


def _summary_metrics(matches: DataFrame, lists: DataFrame) -> DataFrame:
    def span(column: str, subject: str) -> list[Column]:
        return [
            format_date(F.min(column)).alias(f"first_{subject}_date"),
            format_date(F.max(column)).alias(f"last_{subject}_date"),
        ]

    rows_per_date = lists.groupBy("ranking_date").count()
    parts = [
        matches.agg(
            F.count("*").alias("match_rows"),
            *span("tourney_date", "match"),
            count_if(cleaning.cleaning_outcome() == cleaning.OUTCOME_KEPT).alias(
                "clean_rows"
            ),
        ),
        rows_per_date.agg(
            coalesce(F.sum("count"), lit(0)).alias("ranking_rows"),
            *span("ranking_date", "ranking"),
            size(missing_mondays()).cast("long").alias("missing_weeks"),
        ),
        players.build_directory(matches).agg(F.count("*").alias("players")),
    ]
    dates = [
        f"{end}_{subject}_date"
        for subject in ("match", "ranking")
        for end in ("first", "last")
    ]
    figures = [
        "match_rows",
        "ranking_rows",
        "players",
        *dates,
        "missing_weeks",
        "clean_rows",
    ]
    return union_all(parts).agg(*(F.max(name).alias(name) for name in figures))


# The reports of a full exploration, slowest first. A leaderboard is listed with the count it is sorted by.
_REPORTS = {
    describe_matches: None,
    match_null_profile: None,
    ranking_jobs.longest_number_one_streaks: "longest_streak",
    ranking_jobs.weeks_at_number_one: "weeks",
    title_counts: "titles",
    ranking_jobs.boundary_leaders: None,
    ranking_jobs.missing_ranking_weeks: None,
    boundary_matches: None,
    ace_null_rate_by_year: None,
}


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all nine reports on results and rankings, leaderboards best first, and return the headline figures."""
    output_dir = resolve_output_folder(spark, output_dir)

    def save(report: Job) -> None:
        rows = report(spark, data_dir)
        count = _REPORTS[report]
        write_table(
            rows.orderBy(desc(count), "place") if count else rows,
            f"{output_dir}/{report.__name__}",
        )

    run_concurrently(spark, save, _REPORTS)
    return _summary_metrics(
        load_all_results(spark, data_dir), load_rankings(spark, data_dir)
    )
