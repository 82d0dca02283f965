"""Read and write result tables as Parquet or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtform.storage import buckets
from courtform.storage.buckets import LAYOUT_FILE, BucketLayout
from courtform.storage.files import Folder

# Standard CSV: embedded quotes are doubled, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads an unquoted empty field as null regardless of the null marker. A marker that never
# occurs in text (a Unicode noncharacter) preserves quoted empty fields as empty strings.
_UNUSED_NULL_MARKER = chr(0xFFFF)
# Part files, partition folders and marker files.
_SPARK_OUTPUT_GLOB = f"{{part-*,*=*,_SUCCESS,_temporary,.*.crc,{LAYOUT_FILE}}}"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a saved table, preserving any bucketing. If a schema is given, columns follow its order."""
    if buckets.read_bucket_layout(spark, path):
        df = buckets.read(spark, path)
        return df if schema is None else df.to(schema)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).to(schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return Folder(spark, path).holds("_SUCCESS")


def _require_replaceable(spark: SparkSession, path: str) -> None:
    folder = Folder(spark, path)
    if (entry_count := folder.count("*")) and entry_count > folder.count(
        _SPARK_OUTPUT_GLOB
    ):
        raise FileExistsError(
            f"{path} holds files that are not part of a table, so it is not replaced"
        )


def overwrite_output(rows: DataFrame, path: str, file_format: str, **options) -> None:
    """Overwrite the output at ``path``. Raise ``FileExistsError`` if the folder contains unrelated files."""
    _require_replaceable(rows.sparkSession, path)
    rows.write.save(path, file_format, mode="overwrite", **options)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it.

    The table can be partitioned by ``partition_by`` or bucketed by ``layout``, but not both.
    """
    if layout and partition_by:
        raise ValueError("A table is either partitioned or in buckets")
    if layout:
        _require_replaceable(rows.sparkSession, path)
        buckets.write(rows, path, layout)
    else:
        overwrite_output(rows, path, "parquet", partitionBy=partition_by)
    return read_table(rows.sparkSession, path, rows.schema.toNullable())


def export_csv(rows: DataFrame, path: str) -> None:
    """Write rows as UTF-8 CSV with a header, overwriting the previous export."""
    overwrite_output(rows, path, "csv", **_CSV_DIALECT)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files that share a schema, such as an export. The schema is inferred if not given.

    A header that does not match the schema raises an error rather than silently swapping columns. For
    files with mixed schemas or malformed lines, see ``sources.csv_feed``.
    """
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=True,
        enforceSchema=False,
        nullValue=_UNUSED_NULL_MARKER,
    )
    return reader.csv(
        paths if isinstance(paths, str) else list(paths),
        schema,
        inferSchema=schema is None,
    )
