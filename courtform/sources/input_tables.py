"""Access to the input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from courtform.schemas import INPUT_TABLES
from courtform.session import configure


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``schemas.INPUT_TABLES`` with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[table_name])
        .parquet(input_path(data_dir, table_name))
    )
