"""Count each scoring request in a stream exactly once, regardless of duplicates or late arrivals.

Processed requests are tracked in a table partitioned by the day they were sent. A duplicate has the
same ``sent_at`` as the original, so a batch only needs to read the partitions for its own days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit

from courtform.functions.dates import utc_epoch_day, truncate_to_utc_hour
from courtform.functions.numbers import to_indicator
from courtform.operators.joins import join_lookup
from courtform.sources.payloads import decode_records
from courtform.storage.scratch import materialize
from courtform.storage.store import TableChange, TableStore, collect_partition_ids

HANDLED, TRAFFIC = "handled", "traffic"


def _decode_new_requests(
    store: TableStore, requests: DataFrame, days: list[int]
) -> DataFrame:
    if HANDLED in store:
        requests = join_lookup(
            requests, store.read(HANDLED, days), "request_id", "left_anti"
        )
    return decode_records(requests)


def count_calls(store: TableStore, requests: DataFrame, batch_id: int) -> None:
    """Add new requests to the hourly counts of requests, rejected requests and records."""
    day = utc_epoch_day("sent_at")
    days = collect_partition_ids(requests, day)
    decoded = _decode_new_requests(store, requests, days)
    new_requests = materialize(
        decoded.select("request_id", "sent_at", array_size("records").alias("size"))
    )
    metrics = new_requests.select(
        truncate_to_utc_hour("sent_at").alias("hour_start"),
        lit(1).alias("requests"),
        to_indicator(col("size").isNull()).alias("rejected"),
        coalesce("size", lit(0)).alias("records"),
        coalesce("size", lit(0)).alias("largest_request"),
    )
    if TRAFFIC in store:
        metrics = metrics.unionByName(store.read(TRAFFIC, days))
    hourly_metrics = metrics.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in ("requests", "rejected", "records")),
        F.max("largest_request").alias("largest_request"),
    )
    store.commit(
        {
            TRAFFIC: TableChange(
                hourly_metrics, utc_epoch_day("hour_start"), replacing=days
            ),
            HANDLED: TableChange(new_requests.select("request_id", "sent_at"), day),
        },
        batch_id,
    )
