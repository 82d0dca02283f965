"""Corpus preprocessing: remove toxic content, boilerplate, near duplicates and benchmark contamination, then tokenize.

Each stage takes the session, the previous stage's output and the data directory, which also contains
the ``labels`` and ``benchmark`` tables. All stages process texts without truncation, treat duplicate
rows identically and break ties by lowest id. All but the last preserve extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from courtform.functions.arrays import once
from courtform.llm import boilerplate, bpe, decontamination, simhash, toxicity
from courtform.llm.documents import unique_column_name
from courtform.llm.queries import load, train_toxicity_model
from courtform.llm.vocabulary import read_vocabulary
from courtform.storage.scratch import IterationCheckpoint, scratch_scope

# Two documents that differ by at most this fraction have a similarity above 0.8.
MIN_OWN_SHARE = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or more, keeping null and empty texts. Uses seed terms if there are no labels."""
    return toxicity.drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and update ``n_chars``.

    A document that loses at least 90% of its text is dropped as a near duplicate, because the remaining
    fragment would match nothing and pass the next stage. Null and blank texts are kept.
    """
    removed_col = unique_column_name(docs, "n_removed")
    original_length_col = unique_column_name(docs, "size_before")
    with_length = docs.withColumn(original_length_col, length("text"))
    cleaned = boilerplate.remove_boilerplate(
        with_length, keep_first=True, count_column=removed_col
    )
    is_unchanged = col(removed_col) == 0
    has_enough_text = (length("text") > MIN_OWN_SHARE * col(original_length_col)) & col(
        "text"
    ).rlike(r"\S")
    filtered = cleaned.withColumn("text", once(col("text"))).filter(
        is_unchanged | has_enough_text
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return filtered.withColumn("n_chars", n_chars).drop(
        removed_col, original_length_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and digests of the ids and decoded bytes. Null texts have no tokens."""
    return bpe.round_trip(docs, read_vocabulary()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Empty input returns no rows; duplicate rows are kept or dropped together.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing
    an executor recomputes only part of one stage. Only the latest checkpoint is retained.
    """
    docs = load(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
