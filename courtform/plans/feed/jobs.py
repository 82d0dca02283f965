"""Jobs that process ``feed_lines``, the archive of feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from courtform.models.boosting import FULL_PARAMS_WITH_FLAGS, BoostingParams
from courtform.plans.feed.preparation import (
    prepare_match_dataset,
    prepare_tournament_dataset,
)
from courtform.plans.training.from_files import publish_from_files
from courtform.sources import csv_feed, feed_archive
from courtform.sources.csv_feed import MATCH_FILES, RANKING_FILES, FileKind
from courtform.sources.input_tables import load
from courtform.storage.scratch import resolve_output_folder, scratch_path
from courtform.storage.tables import is_complete, write_table


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_lines")


def _ingest(
    spark: SparkSession, data_dir: str, file_kind: FileKind, output_dir: str | None
) -> DataFrame:
    files_dir = scratch_path(spark, "files")
    feed_archive.restore_files(
        _load_archive(spark, data_dir).filter(file_kind.has_name()), files_dir
    )
    lines = csv_feed.ingest(
        spark,
        files_dir,
        file_kind,
        f"{resolve_output_folder(spark, output_dir)}/{file_kind.name}",
    )
    return csv_feed.loaded_rows(lines).drop("place")


def ingest_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest version of each yearly match file into one typed table, quarantining invalid lines."""
    return _ingest(spark, data_dir, MATCH_FILES, output_dir)


def ingest_ranking_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest version of each ranking file into one typed table, quarantining invalid lines."""
    return _ingest(spark, data_dir, RANKING_FILES, output_dir)


def _extract_match_files(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Extract the latest version of each archived match file and return the directory, cached by archive digest."""
    lines = _load_archive(spark, data_dir).filter(MATCH_FILES.has_name())
    files_dir = f"{output_dir}/match_files/{feed_archive.digest(lines)}"
    if not is_complete(spark, files_dir):
        feed_archive.restore_files(lines, files_dir)
    return files_dir


def files_to_match_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the training table from the archived match files, and return counts for each stage."""
    output_dir = f"{resolve_output_folder(spark, output_dir)}/from_files"
    return prepare_match_dataset(
        spark, _extract_match_files(spark, data_dir, output_dir), output_dir
    )


def files_to_tournament_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and export the tournament table from the archived match files, and profile every saved stage."""
    output_dir = f"{resolve_output_folder(spark, output_dir)}/tournaments_from_files"
    return prepare_tournament_dataset(
        spark, _extract_match_files(spark, data_dir, output_dir), output_dir
    )


def files_to_champion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = FULL_PARAMS_WITH_FLAGS,
) -> DataFrame:
    """Train and publish a model from the archived match files, using an exact 80/20 split, and score every match."""
    output_dir = resolve_output_folder(spark, output_dir)
    return publish_from_files(
        spark, _extract_match_files(spark, data_dir, output_dir), output_dir, params
    )


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered files to help detect unexpected files and header changes before ingestion."""
    return feed_archive.build_delivery_inventory(_load_archive(spark, data_dir))


def rejected_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from all match file deliveries, with their location and rejection reason."""
    lines = _load_archive(spark, data_dir)
    parsed_df = feed_archive.parse_deliveries(
        lines, feed_archive.deliveries(lines), MATCH_FILES
    )
    return write_table(
        feed_archive.rejected_lines(parsed_df),
        f"{resolve_output_folder(spark, output_dir)}/rejected_feed_lines",
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered CSV file to detect schema drift."""
    return feed_archive.infer_column_types(_load_archive(spark, data_dir))


def file_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches inserted, deleted or updated in the latest version of each match file."""
    return feed_archive.revision_changes(_load_archive(spark, data_dir))
