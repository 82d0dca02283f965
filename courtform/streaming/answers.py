"""Score a stream of requests with exactly-once output, regardless of duplicates or late arrivals.

Requests are decoded and scored map-side, so only the small responses are shuffled. Spark's state store
tracks which responses have been emitted. There is no watermark, because a request may be redelivered
at any time; the state is kept on disk and grows by two short keys per record. Predictions and rejected
requests share one file sink, so both become visible together with the corresponding state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from courtform.models.boosting import BoostedModel
from courtform.models.scoring import OK, REJECTED
from courtform.sources.payloads import decode_records, explode_input_records
from courtform.streaming import runner

# To limit skew, copies of a request are deduplicated within this many shards before the final deduplication.
NUM_SHARDS = 64

_OUTPUT_SCHEMA = "request_id long, sent_at timestamp, pos int, prediction int, body string, status string"


def score_unique_requests(
    requests: DataFrame, model: BoostedModel, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return ``pos`` and ``prediction`` for each record of a valid request, and ``body`` for each rejected request.

    ``status`` distinguishes the two. Duplicate requests and valid requests without records produce no rows.
    """
    is_rejected = col("records").isNull()
    decoded = decode_records(requests, keep_repeats=True).withColumns(
        {
            "status": when(is_rejected, REJECTED).otherwise(OK),
            "body": when(is_rejected, col("body")),
        }
    )
    records = explode_input_records(
        decoded,
        list(model.inputs),
        keep=["request_id", "sent_at", "status", "body"],
        keep_empty=True,
    )
    records_to_emit = records.filter(
        col("pos").isNotNull() | (col("status") == REJECTED)
    )
    responses = model.predict(records_to_emit, lenient=True).select(
        "request_id",
        "sent_at",
        "pos",
        when(col("status") == OK, col("prediction")).alias("prediction"),
        "body",
        "status",
        (spark_partition_id() % num_shards).alias("lane"),
    )
    return (
        responses.dropDuplicates(["request_id", "pos", "lane"])
        .drop("lane")
        .dropDuplicates(["request_id", "pos"])
    )


def start(
    requests: DataFrame, model: BoostedModel, path: str, every: str | None = None
) -> StreamingQuery:
    """Score a request stream and append the responses under ``path``. A restart resumes from the checkpoint.

    The query can resume with a different model: requests already processed produce no new responses.
    """
    return runner.start_append_stream(
        score_unique_requests(requests, model), path, "status", every
    )


def predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions from all committed batches."""
    responses = runner.read_committed_rows(spark, path, _OUTPUT_SCHEMA)
    return responses.filter(col("status") == OK).select(
        "request_id", "pos", "prediction"
    )


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the malformed requests from all committed batches, with their original bodies."""
    responses = runner.read_committed_rows(spark, path, _OUTPUT_SCHEMA)
    return responses.filter(col("status") == REJECTED).select(
        "request_id", "sent_at", "body"
    )
