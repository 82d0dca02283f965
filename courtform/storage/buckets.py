"""Bucketed, sorted tables that avoid a shuffle for joins and windows on their bucket keys.

Spark tracks bucketing only in its catalog, and the default catalog is lost when the application
exits. The layout is therefore saved next to the data, and each reader registers it in its own
session. The tables are external, so dropping one never deletes data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtform.storage.files import Folder

LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec: one file per hash bucket of ``keys``, sorted by ``keys`` followed by ``then_by``.

    Two tables join without a shuffle if they have the same keys and bucket count. A bucket is never split,
    so use high-cardinality keys such as a row ID, and never a player or a tournament.
    """

    keys: Sequence[str]
    buckets: int
    then_by: Sequence[str] = ()


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, to avoid stale or conflicting metastore entries."""
    table_name = f"courtform_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write(df: DataFrame, path: str, layout: BucketLayout) -> None:
    """Write a bucketed Parquet table. If the job stops before saving the layout, the table reads as unbucketed."""
    spark = df.sparkSession
    writer = df.repartition(layout.buckets, *layout.keys).write.bucketBy(
        layout.buckets, *layout.keys
    )
    with _temp_table_name(spark) as table_name:
        location = Folder(spark, path).absolute_path()
        writer.sortBy(*layout.keys, *layout.then_by).saveAsTable(
            table_name, "parquet", "overwrite", path=location
        )
    Folder(spark, path).publish_json(
        LAYOUT_FILE, {"layout": asdict(layout), "schema": df.schema.jsonValue()}
    )


def read_bucket_layout(spark: SparkSession, path: str) -> BucketLayout | None:
    """Return the bucket layout of a saved table, or None if it is not bucketed."""
    folder = Folder(spark, path)
    if not folder.holds(LAYOUT_FILE):
        return None
    spec = folder.read_json(LAYOUT_FILE)["layout"]
    return BucketLayout(tuple(spec["keys"]), spec["buckets"], tuple(spec["then_by"]))


def register_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Register a saved bucketed table in the session catalog so that SQL can query it as ``table_name``."""
    folder = Folder(spark, path)
    layout = read_bucket_layout(spark, path)
    if layout is None:
        raise FileNotFoundError(f"{path} does not hold a table in buckets")
    schema_ddl = (
        StructType.fromJson(folder.read_json(LAYOUT_FILE)["schema"])
        .toNullable()
        .toDDL()
    )
    location = folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE {table_name} ({schema_ddl}) USING parquet
        CLUSTERED BY ({_quote_columns(layout.keys)}) SORTED BY ({_quote_columns([*layout.keys, *layout.then_by])})
        INTO {layout.buckets} BUCKETS LOCATION '{location}'
    """)
    return spark.table(table_name)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table, exposing its bucketing and sort order to the query planner."""
    with _temp_table_name(spark) as table_name:
        return register_table(spark, path, table_name)
