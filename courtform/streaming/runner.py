"""Run streaming queries with exactly-once semantics across restarts.

Results, rankings and requests can arrive arbitrarily late, so no watermark can safely evict state.

* Use ``start_append_stream`` for append-only streams. It relies on Spark's state store and file sink.
* Use ``start`` for streams that update rows. State is kept in a ``TableStore``: each batch reads the
  affected partitions and commits them with its batch ID, so a replayed batch is skipped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtform.operators.sets import union_all
from courtform.schemas import INPUT_TABLES
from courtform.session import configure
from courtform.sources.input_tables import input_path, load
from courtform.storage.files import Folder, CommitLog
from courtform.storage.scratch import scratch_scope
from courtform.storage.store import RetentionPolicy, TableStore
from courtform.storage.tables import overwrite_output

BatchHandler = Callable[[TableStore, DataFrame, int], None]

BATCH_BYTES = 16 << 30
# Backfill even small tables in this many batches, so that an interruption loses only part of the progress.
MIN_REPLAY_BATCHES = 3

_DATA_FILE_GLOB = "[^_.]*"
# Spark silently skips files that are older than the newest file by more than ``maxFileAge`` (default: one week).
_UNLIMITED_FILE_AGE = "3650000d"


def read_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files of any age from a folder, using the input table's declared schema.

    Each batch contains at most ``batch_bytes``, or a single file if that file exceeds the limit.
    """
    reader = spark.readStream.schema(INPUT_TABLES[table])
    return reader.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
    ).parquet(str(folder))


def _start_query(
    writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{path}/offsets")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_append_stream(
    stream: DataFrame, path: str, partition_by: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table, using a trigger interval such as "1 minute" or else ``availableNow``."""
    configure(stream.sparkSession)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(partition_by)
    )
    return _start_query(writer.option("path", f"{path}/rows"), path, every)


def read_committed_rows(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the rows committed by ``start_append_stream``, ignoring partial output from interrupted batches."""
    return spark.read.schema(schema_ddl).parquet(f"{path}/rows")


def start(
    stream: DataFrame,
    store_path: str,
    handler: BatchHandler,
    every: str | None = None,
    retention: RetentionPolicy | None = None,
) -> StreamingQuery:
    """Apply a handler to each micro-batch, using a trigger interval such as "1 minute" or else ``availableNow``."""
    configure(stream.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, store_path, retention=retention)
        if not store.has_batch(batch_id):
            with scratch_scope(batch_df.sparkSession):
                handler(store, batch_df, batch_id)

    return _start_query(
        stream.writeStream.foreachBatch(process_batch), store_path, every
    )


def _read_multi_batch_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int
) -> DataFrame:
    target_batch_bytes = Folder(spark, folder).size() // MIN_REPLAY_BATCHES + 1
    return read_stream(spark, folder, table, min(batch_bytes, target_batch_bytes))


def backfill_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store_path: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream an input table in batches. A file cannot span batches, so a single-file table is first staged in chunks."""
    source = Folder(spark, input_path(data_dir, table))
    staging_path = f"{store_path}/backlog"
    staging_log = CommitLog(spark, f"{store_path}/copied_files")
    if not staging_log.latest:
        df = load(spark, data_dir, table)
        staged_files = None
        if source.count(_DATA_FILE_GLOB) < 2 and len(df.inputFiles()) < 2:
            num_chunks = max(MIN_REPLAY_BATCHES, math.ceil(source.size() / batch_bytes))
            row_count, staged_files = df.agg(
                count("*"), collect_set("_metadata.file_name")
            ).first()
            overwrite_output(
                df,
                staging_path,
                "parquet",
                maxRecordsPerFile=math.ceil(row_count / num_chunks),
            )
        staging_log.append({"names": staged_files})

    staged_files = staging_log.latest["names"]
    streams = (
        []
        if staged_files is None
        else [_read_multi_batch_stream(spark, staging_path, table, batch_bytes)]
    )
    if source.is_folder():
        source_stream = _read_multi_batch_stream(spark, source.path, table, batch_bytes)
        streams.append(
            source_stream.filter(~col("_metadata.file_name").isin(staged_files))
            if staged_files
            else source_stream
        )
    return union_all(streams)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store_path: str,
    handler: BatchHandler,
    batch_bytes: int = BATCH_BYTES,
) -> TableStore:
    """Backfill a store by streaming an input table through a handler in several batches of bounded size.

    A rerun resumes with the unprocessed files, including any that have arrived since the last run.
    """
    start(
        backfill_stream(spark, data_dir, table, store_path, batch_bytes),
        store_path,
        handler,
    ).awaitTermination()
    return TableStore(spark, store_path)
