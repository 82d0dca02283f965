"""Write pages as WARC 1.1 files, and index WARC records by offset and digest.

Both use Spark's text data source, which preserves raw bytes. Files are streamed record by
record from any file system, and uncompressed files are split across tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    substring_index,
    translate,
    url_decode,
    when,
)

from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.files import Folder
from courtform.storage.scratch import materialize

# Sentinel offset of the file-level row, and the suffix added to its digest if the file is truncated.
FILE_ENTRY, UNREADABLE = -1, "unreadable"

_FILE_KEY = ["replica", "archive"]
_MAGIC = "WARC/1."
_RECORD_END = "\r\n\r\n"
# The delimiter consumes the previous record's last byte, so only a file's final segment ends with _RECORD_END.
_RECORD_DELIMITER = f"\n{_MAGIC}"
_SCHEME_AND_AUTHORITY = "^[^:/]+:(//[^/]*)?"
# Higher levels barely improve compression of web pages and take twice as long.
_GZIP_LEVEL = "FOUR"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def with_response_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Add ``record``, a WARC response built from ``page_id``, ``url`` and ``html``, without its trailing blank lines.

    ``captured_at`` is an ISO 8601 timestamp. Null HTML becomes an empty body and a null URL becomes
    ``about:blank``. Record IDs are derived from the page ID and URL, so duplicate rows produce identical records.
    Each page is one record regardless of length. Other columns are preserved unless named ``record``.
    """
    content_block = concat(lit(_HTTP_HEAD), coalesce("html", lit("")))
    id_hash = md5(concat_ws(" ", col("page_id").cast("string"), "url"))
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": translate(coalesce("url", lit("about:blank")), "\r\n", ""),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(content_block).cast("string"),
    }
    header = [concat(lit(f"{field}: "), value) for field, value in fields.items()]
    record = concat_ws("\r\n", lit(f"{_MAGIC}1"), *header, lit(""), content_block)
    return pages.withColumn("record", record.cast("binary"))


def write_warc_files(
    records: DataFrame, folder: str, partition_by: str | None = None, gzip: bool = True
) -> None:
    """Write the ``record`` column to a new directory, one WARC file per task, optionally partitioned by a column."""
    columns = [col("record").cast("string"), *([partition_by] if partition_by else [])]
    writer = records.filter(col("record").isNotNull()).select(columns).write
    if gzip:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", _GZIP_LEVEL
        )
    writer.save(folder, "text", partitionBy=partition_by, lineSep=_RECORD_END)


def _file_key_columns(spark: SparkSession, replica: str, folder: str) -> list[Column]:
    """Return the ``replica`` and ``archive`` (relative file path) columns for a scan of a replica's directory."""
    depth = (
        re.sub(_SCHEME_AND_AUTHORITY, "", Folder(spark, folder).absolute_path())
        .rstrip("/")
        .count("/")
    )
    path = regexp_replace(
        "_metadata.file_path", f"{_SCHEME_AND_AUTHORITY}(/[^/]+){{0,{depth}}}/", ""
    )
    return [
        lit(replica).alias("replica"),
        url_decode(replace(path, lit("+"), lit("%2B"))).alias("archive"),
    ]


def _pieces(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    """Split each file into segments at the record delimiter. A read error ends the file, leaving ``closed`` false."""
    segments = spark.read.options(
        lineSep=_RECORD_DELIMITER, ignoreCorruptFiles=True, recursiveFileLookup=True
    ).text(folder)
    content = col("value").cast("binary")

    def restore_if_missing(text: str, is_missing: Column) -> Column:
        return when(is_missing, lit(text.encode())).otherwise(lit(b""))

    lacks_line_feed = col("value").endswith("\r")
    record = concat(
        restore_if_missing(_MAGIC, ~col("value").startswith(_MAGIC)),
        content,
        restore_if_missing("\n", lacks_line_feed),
    )
    header = substring_index("value", _RECORD_END, 1)
    return segments.select(
        *_file_key_columns(spark, replica, folder),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        (length(content).cast("long") + len(_RECORD_DELIMITER)).alias("length"),
        lacks_line_feed.alias("lacks_line_feed"),
        col("value").endswith(_RECORD_END).alias("closed"),
        regexp_substr(header, lit(r"(?<=\nWARC-Record-ID: )\S+")).alias("record_id"),
        sha2(record, 256).alias("digest"),
    )


def _file_entries(
    spark: SparkSession, replicas: dict[str, str], blocks: DataFrame
) -> DataFrame:
    """Return one row per listed file, including files that are entirely unreadable."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_sizes = union_all(
        reader.load(path).select(*_file_key_columns(spark, name, path), "length")
        for name, path in replicas.items()
    )
    closed_flags = blocks.groupBy(_FILE_KEY).agg(
        max_by("closed", "block").alias("closed")
    )
    return file_sizes.join(closed_flags, _FILE_KEY, "left").selectExpr(
        *_FILE_KEY,
        f"{FILE_ENTRY}L AS offset",
        "0L AS length",
        f"length || IF(closed, '', ' {UNREADABLE}') AS digest",
    )


def record_digests(spark: SparkSession, replicas: dict[str, str]) -> DataFrame:
    """Scan each named replica's directory recursively and return every record with its SHA-256 digest.

    The columns are ``replica``, ``archive`` (the relative file path), ``offset`` and ``length`` in the
    uncompressed file, ``record_id`` and ``digest``. Records of any length are split at lines starting with the
    WARC version prefix rather than by Content-Length, so a corrupt header cannot hide subsequent records.
    A body containing such a line is returned as multiple rows.

    Each file also gets a row at offset ``FILE_ENTRY`` whose digest is its stored size, followed by
    ``UNREADABLE`` if the readable data does not end on a record boundary. Empty files produce no rows, nor do
    files that Spark treats as hidden because their names start with a dot or an underscore.
    """
    segments = materialize(
        union_all(
            [_pieces(spark, replica, folder) for replica, folder in replicas.items()]
        )
    )
    block_key = [*_FILE_KEY, "block"]
    blocks = segments.groupBy(block_key).agg(
        F.sum("length").alias("length"), max_by("closed", "position").alias("closed")
    )
    file_window = Window.partitionBy(_FILE_KEY)
    block_offsets = blocks.select(
        *block_key,
        (F.sum("length").over(file_window.orderBy("block")) - col("length")).alias(
            "start"
        ),
        F.sum("length").over(file_window).alias("total"),
    )
    with_running_length = segments.withColumn(
        "so_far",
        F.sum("length").over(Window.partitionBy(block_key).orderBy("position")),
    )
    # No version prefix precedes a file's first segment, and no delimiter follows its last.
    records = (
        join_lookup(with_running_length, block_offsets, block_key)
        .selectExpr(
            "*", f"greatest(start + so_far - length - {len(_MAGIC)}, 0) AS offset"
        )
        .selectExpr(
            "*",
            f"start + so_far - {len(_MAGIC)} - int(start + so_far = total AND NOT lacks_line_feed) AS end",
        )
        .selectExpr(
            *_FILE_KEY, "offset", "end - offset AS length", "record_id", "digest"
        )
    )
    return union_all([records, _file_entries(spark, replicas, blocks)])
