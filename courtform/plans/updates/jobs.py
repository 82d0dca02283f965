"""Incremental table update jobs. Reruns with the same ``output_dir`` process only new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from courtform.incremental.files import load_new_deliveries, build_load_report
from courtform.incremental.matches import (
    MATCHES,
    merge_updates,
    init_history_table,
    init_matches_table,
    read_form_history,
)
from courtform.sources import feed_archive
from courtform.sources.csv_feed import MATCH_FILES
from courtform.sources.input_tables import load
from courtform.storage.scratch import resolve_output_folder
from courtform.storage.store import TableStore


def _match_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    store = TableStore(spark, f"{resolve_output_folder(spark, output_dir)}/match_store")
    init_matches_table(store, load(spark, data_dir, "tour_matches"))
    return store


def merge_match_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new results and corrections into the matches table, keeping one current row per match."""
    store = _match_store(spark, data_dir, output_dir)
    merge_updates(store, load(spark, data_dir, "match_updates"))
    return store.read(MATCHES).drop("issued_at")


def refresh_player_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the updates and recompute the stored rolling form for the affected players and seasons only."""
    store = _match_store(spark, data_dir, output_dir)
    init_history_table(store)
    merge_updates(store, load(spark, data_dir, "match_updates"))
    return read_form_history(store)


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load new match file deliveries into the store and return a per-file report of its contents.

    The backlog is processed in arrival order in ``runs`` batches, so an interruption loses at most one batch.
    """
    lines_df = load(spark, data_dir, "feed_lines").filter(MATCH_FILES.has_name())
    store = TableStore(spark, f"{resolve_output_folder(spark, output_dir)}/file_store")
    quantiles = [run / runs for run in range(1, runs)]
    (cutoff_ids,) = (
        feed_archive.deliveries(lines_df)
        .agg(percentile_approx("file_id", [*quantiles, 1.0]))
        .first()
    )
    for cutoff_id in (cutoff_ids or [])[:-1]:
        load_new_deliveries(store, lines_df.filter(col("file_id") <= cutoff_id))
    load_new_deliveries(store, lines_df)
    return build_load_report(store)
