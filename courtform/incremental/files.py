"""Incremental loading of new and changed match files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from courtform.operators.joins import join_lookup
from courtform.schemas import MATCH_COLUMNS
from courtform.sources import feed_archive
from courtform.sources.csv_feed import FILE_KEY_COLUMNS, MATCH_FILES
from courtform.storage.scratch import materialize
from courtform.storage.store import TableChange, TableStore, collect_partition_ids

DELIVERIES = "deliveries"
FILE_ROWS = "file_rows"
QUARANTINE = "quarantine"


def load_new_deliveries(store: TableStore, lines: DataFrame) -> None:
    """Load unprocessed match file deliveries from the archive into the store.

    A delivery newer than the stored version of its file replaces that file's rows. An older one is only
    marked as processed. New deliveries are detected without reading any text, and the archive scan for
    their lines is pruned to their id range.
    """
    incoming = (
        feed_archive.deliveries(lines).filter(MATCH_FILES.has_name()).drop("header")
    )
    processed = store.read(DELIVERIES) if DELIVERIES in store else incoming.limit(0)
    pending = materialize(incoming.join(processed, "file_id", "left_anti"))
    min_id, max_id = pending.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is None and DELIVERIES in store:
        return

    latest_pending = feed_archive.newest(pending.unionByName(processed)).join(
        pending, "file_id", "left_semi"
    )
    new_lines = lines.filter(col("file_id").between(min_id, max_id))
    deliveries_to_load = feed_archive.deliveries(new_lines).join(
        latest_pending, "file_id", "left_semi"
    )
    parsed = materialize(
        feed_archive.parse_deliveries(new_lines, deliveries_to_load, MATCH_FILES)
    )
    rows = parsed.filter(col("reason").isNull()).select(
        "file_id", *FILE_KEY_COLUMNS, *MATCH_COLUMNS
    )

    bucket = store.bucket(*FILE_KEY_COLUMNS)
    updated_keys = latest_pending.select(*FILE_KEY_COLUMNS).join(
        processed.select(*FILE_KEY_COLUMNS).distinct(),
        list(FILE_KEY_COLUMNS),
        "left_semi",
    )
    if buckets := collect_partition_ids(updated_keys, bucket):
        rows = rows.unionByName(
            join_lookup(
                store.read(FILE_ROWS, buckets),
                updated_keys,
                FILE_KEY_COLUMNS,
                "left_anti",
            )
        )
    store.commit(
        {
            FILE_ROWS: TableChange(rows, bucket, replacing=buckets),
            QUARANTINE: TableChange(
                feed_archive.rejected_lines(parsed), store.bucket("file_id")
            ),
            DELIVERIES: TableChange(pending, bucket),
        }
    )


def build_load_report(store: TableStore) -> DataFrame:
    """Report each file's delivery count, current delivery, and that delivery's loaded and rejected line counts."""
    latest_file_id = max_by("file_id", struct(*feed_archive.DELIVERY_ORDER)).alias(
        "file_id"
    )
    last_date = F.max("tourney_date").alias("last_date")
    files = (
        store.read(DELIVERIES)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(latest_file_id, count("*").alias("deliveries"))
    )
    loaded = (
        store.read(FILE_ROWS)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(count("*").alias("loaded_rows"), last_date)
    )
    rejected = (
        store.read(QUARANTINE)
        .groupBy("file_id")
        .agg(count("*").alias("rejected_lines"))
    )
    return (
        files.join(loaded, list(FILE_KEY_COLUMNS), "left")
        .join(rejected, "file_id", "left")
        .fillna(0, ["loaded_rows", "rejected_lines"])
        .select(
            *FILE_KEY_COLUMNS,
            "file_id",
            "deliveries",
            "loaded_rows",
            "rejected_lines",
            "last_date",
        )
    )
