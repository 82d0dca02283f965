"""Shared loaders for the input tables used by most jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import cleaning
from courtform.schemas import RANKING_SCHEMA
from courtform.session import configure
from courtform.sources.input_tables import load
from courtform.storage.buckets import BucketLayout, read_bucket_layout
from courtform.storage.tables import is_complete, read_table


@dataclass(frozen=True)
class StagedDataDir:
    """A data directory and the paths of intermediate tables materialized from it.

    Pass it to any job as ``data_dir`` to reuse these tables instead of recomputing them.
    """

    data_dir: str
    clean_matches: str | None = None
    match_dataset: str | None = None
    player_history: str | None = None

    def __str__(self) -> str:
        return str(self.data_dir)


def match_layout(
    spark: SparkSession, like: str | None = None, then_by: Sequence[str] = ()
) -> BucketLayout:
    """Return a ``row_id`` layout with the bucket count of table ``like``, defaulting to the shuffle partition count."""
    existing_layout = like and read_bucket_layout(spark, like)
    return BucketLayout(
        ("row_id",),
        (
            existing_layout.buckets
            if existing_layout
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        then_by,
    )


def get_stage_path(data_dir: str | StagedDataDir, stage: str) -> str | None:
    """Return the stage's table path from ``data_dir``, or None if it is not set."""
    path = getattr(data_dir, stage) if isinstance(data_dir, StagedDataDir) else None
    return path and str(path)


def load_saved_stage(
    spark: SparkSession, data_dir: str | StagedDataDir, stage: str
) -> DataFrame | None:
    """Load the stage's table, or return None if ``data_dir`` has no path for it. Raise if the table is incomplete."""
    path = get_stage_path(data_dir, stage)
    if path and not is_complete(spark, path):
        raise FileNotFoundError(
            f"{path} does not hold a completely written {stage} table"
        )
    return read_table(configure(spark), path) if path else None


def load_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all matches without transformation."""
    return load(spark, data_dir, "tour_matches")


def load_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all matches with a parsed date and a season column."""
    return cleaning.with_season(load_raw_results(spark, data_dir))


def load_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tour-level matches from 1991 onwards."""
    saved_df = load_saved_stage(spark, data_dir, "clean_matches")
    return (
        cleaning.clean(load_raw_results(spark, data_dir))
        if saved_df is None
        else saved_df
    )


def load_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rankings with ``ranking_date`` parsed as a date."""
    rankings = load(spark, data_dir, "tour_rankings").select(
        "circuit_id", *RANKING_SCHEMA.names
    )
    return cleaning.with_date(rankings, "ranking_date")
