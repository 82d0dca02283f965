"""Read text file lines together with their headers, in a single scan and without duplicating lines.

A task that reads from the middle of a file never sees its header, and Spark's text source does not
provide line numbers. Files are therefore handled according to their size in the file listing:

* A small file is read as one row. Splitting that row into lines yields the header and line numbers.
* A large file is split across tasks as usual. Its header is prefetched by a task that stops after
  one line, and is identified in the main scan as the first row of the first split.

Files are opened only by Spark's built-in readers, so any storage that Spark supports will work.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    element_at,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    replace,
    split,
    struct,
    url_decode,
    when,
)

from courtform.operators.joins import join_lookup
from courtform.session import clone_session
from courtform.storage.files import Folder

HeaderReader = Callable[[DataFrame], DataFrame]

FILE_KEY_COLUMNS = ("folder", "file_name")
# Session config: files up to this size in bytes are read as a single row.
WHOLE_FILE_SETTING = "spark.courtform.files.wholeFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 8 << 20
# Broadcast up to this many large-file headers (about 500 bytes each). Above that, use a shuffle join.
MAX_BROADCAST_HEADERS = 1_000_000

_LINE_END = r"\r\n?|\n"
_LARGER_THAN_ANY_SPLIT = "512g"
# Spark bin-packs splits into tasks by cost, so an open cost this high forces one split per task.
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": _LARGER_THAN_ANY_SPLIT,
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_ONE_FILE_PER_TASK = {
    **_ONE_SPLIT_PER_TASK,
    "spark.sql.files.maxPartitionBytes": _LARGER_THAN_ANY_SPLIT,
}
# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class TextFiles:
    """Reader for the files at ``root/<folder>/<file_name>``. Only files matching the ``wanted`` filter are opened.

    A file may also be stored as part files under ``root/folder=../file_name=../``, each starting with the header.
    """

    def __init__(self, spark: SparkSession, root: str, wanted: Column):
        self._spark = spark
        self._root = str(root)
        self._wanted = wanted
        self._is_in_parts = Folder(spark, root).count("folder=*") > 0
        whole_file_bytes = int(
            spark.conf.get(WHOLE_FILE_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
        )
        self._is_large = col("_metadata.file_size") > whole_file_bytes

    def _scan(self, session: SparkSession, source: str, columns: str) -> DataFrame:
        reader = session.read.format(source)
        if self._is_in_parts:
            files = reader.schema(f"{columns}, folder string, file_name string").load(
                self._root
            )
        else:
            segments = split(
                url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))), "/"
            )
            files = reader.schema(columns).load(self._root, recursiveFileLookup=True)
            files = files.withColumns(
                {
                    "folder": element_at(segments, -2),
                    "file_name": element_at(segments, -1),
                }
            )
        return files.filter(self._wanted)

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file with ``path``, ``modificationTime`` and ``length``. Only reading ``content`` opens a file."""
        columns = "path string, modificationTime timestamp, length long, content binary"
        return self._scan(self._spark, "binaryFile", columns)

    @cached_property
    def _large_count(self) -> int:
        return self.listing.filter(self._is_large).count()

    def lines(self, parse_header: HeaderReader) -> DataFrame:
        """Return each non-header line with its file key, ``line_text`` and ``place``, a sort key for read order.

        ``parse_header`` is a projection that replaces the ``header`` column with columns of bounded size.
        It is applied once per file, and the result is attached to every line of that file.
        """
        data_lines = self._small_bodies(parse_header)
        if self._large_count:
            data_lines = data_lines.unionByName(self._large_bodies(parse_header))
        return data_lines.withColumn("place", struct("path", "block", "sequence")).drop(
            "path", "block", "sequence"
        )

    def _small_bodies(self, parse_header: HeaderReader) -> DataFrame:
        lines = split(col("content").cast("string"), _LINE_END).alias("lines")
        small_files = self.listing.filter(~self._is_large).select(
            *FILE_KEY_COLUMNS, col("_metadata.file_path").alias("path"), lines
        )
        return (
            parse_header(small_files.withColumn("header", col("lines")[0]))
            .select("*", posexplode_outer("lines").alias("sequence", "line_text"))
            .filter("sequence > 0")
            .withColumns(
                {"block": lit(0).cast("long"), "sequence": col("sequence").cast("long")}
            )
            .drop("lines")
        )

    def _large_lines(self, settings: dict[str, str]) -> DataFrame:
        """Read the lines of large files, numbered per split. The scan retains ``settings`` in downstream plans."""
        lines = self._scan(
            clone_session(self._spark, settings), "text", "line_text string"
        )
        return lines.filter(self._is_large).select(
            *FILE_KEY_COLUMNS,
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("sequence"),
            "line_text",
        )

    def large_headers(self, parse_header: HeaderReader) -> DataFrame:
        """Return the ``path`` and parsed header of each large file, reading only one buffer per file.

        ``limit(1)`` stops every task after its first line, which an ``Observation`` captures.
        This collects one small entry per file, comparable to Spark's own file listing.
        """
        lines = self._large_lines(_ONE_FILE_PER_TASK).selectExpr(
            "path", "block + sequence AS passed", "line_text"
        )
        headers = parse_header(lines.withColumnRenamed("line_text", "header"))
        observation = Observation()
        header_schema = headers.drop("passed").schema
        header_metric = collect_set(
            when(col("passed") == 0, struct(*header_schema.names))
        ).alias("first")
        headers.observe(observation, header_metric).limit(1).write.save(
            format="noop", mode="overwrite"
        )
        if len(header_rows := observation.get["first"]) != self._large_count:
            raise RuntimeError(
                f"The files in {self._root} changed while their headers were read"
            )
        return self._spark.createDataFrame(header_rows, header_schema)

    def _large_bodies(self, parse_header: HeaderReader) -> DataFrame:
        headers = self.large_headers(parse_header)
        data_lines = self._large_lines(_ONE_SPLIT_PER_TASK).filter(
            "block > 0 OR sequence > 0"
        )
        if self._large_count <= MAX_BROADCAST_HEADERS:
            return data_lines.join(broadcast(headers), "path")
        return join_lookup(data_lines, headers, "path", "inner")
