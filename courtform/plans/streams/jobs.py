"""Backfill jobs that replay a full input table through a streaming job and return its output table.

For live data, pass the same handlers to ``streaming.runner.start``, or the request stream to ``streaming.answers.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.incremental.matches import MATCHES, merge_updates
from courtform.plans.training.champion import load_champion, publish_trial_model
from courtform.schemas import MATCH_COLUMNS
from courtform.storage.scratch import resolve_output_folder
from courtform.streaming import answers, calls, summaries
from courtform.streaming.runner import backfill_stream, replay


def stream_merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert results and corrections, which may arrive out of order, keeping the latest row per match."""
    path = f"{resolve_output_folder(spark, output_dir)}/live_matches"
    store = replay(spark, data_dir, "match_updates", path, merge_updates)
    return store.read(MATCHES).select("update_id", "issued_at", *MATCH_COLUMNS)


def stream_latest_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each player's record and last-five-match form, including late-arriving results."""
    path = f"{resolve_output_folder(spark, output_dir)}/live_form"
    return (
        replay(spark, data_dir, "tour_matches", path, summaries.update_form)
        .read(summaries.FORM)
        .drop("recent")
    )


def stream_ranking_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each player's latest rank, best rank and weeks at number 1 as rankings arrive."""
    path = f"{resolve_output_folder(spark, output_dir)}/live_standings"
    return replay(
        spark, data_dir, "tour_rankings", path, summaries.update_standings
    ).read(summaries.STANDINGS)


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly request, rejection and record counts for the scoring service."""
    path = f"{resolve_output_folder(spark, output_dir)}/live_traffic"
    return replay(spark, data_dir, "record_requests", path, calls.count_calls).read(
        calls.TRAFFIC
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the champion model, with exactly-once output across restarts."""
    output_dir = output_dir or publish_trial_model(spark, data_dir)
    champion = load_champion(spark, output_dir)
    path = f"{output_dir}/live_answers"
    answers.start(
        backfill_stream(spark, data_dir, "record_requests", path), champion, path
    ).awaitTermination()
    return answers.predictions(spark, path)
