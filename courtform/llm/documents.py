"""Document keys and helpers for joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct, xxhash64

from courtform.operators.joins import join_lookup


def document_key() -> Column:
    """Return a composite key of id and text hash. It is never null and distinguishes texts that share an id."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_result(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Add the column ``name`` by joining ``results``, which must have two columns: a ``document_key`` and a value."""
    join_key = unique_column_name(docs, f"{name}_key")
    return join_lookup(
        docs.withColumn(join_key, document_key()),
        results.toDF(join_key, name),
        join_key,
    ).drop(join_key)


def fold_id(num_folds: int) -> Column:
    """Return a document's zero-based hold-out fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds
