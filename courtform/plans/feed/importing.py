"""Import a directory of feed files into the input tables used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, xxhash64

from courtform.functions.dates import to_date_key
from courtform.operators.sets import union_all
from courtform.schemas import INPUT_TABLES
from courtform.sources import csv_feed
from courtform.sources.csv_feed import MATCH_FILES, RANKING_FILES
from courtform.sources.input_tables import input_path
from courtform.storage.tables import write_table


def import_files(
    spark: SparkSession, files_dir: str, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Write ``tour_matches`` and ``tour_rankings``, and return loaded and quarantined line counts per file.

    Each directory holds one circuit, whose ``circuit_id`` is a hash of the directory name. Quarantined
    lines are stored under ``<data_dir>/imported_lines``.
    """
    match_lines, ranking_lines = (
        csv_feed.ingest(
            spark,
            files_dir,
            file_kind,
            f"{data_dir}/imported_lines/{file_kind.name}",
            ignore_case,
        )
        for file_kind in (MATCH_FILES, RANKING_FILES)
    )
    matches = csv_feed.with_row_ids(csv_feed.loaded_rows(match_lines))
    rankings = csv_feed.loaded_rows(ranking_lines).withColumn(
        "circuit_id", xxhash64("folder")
    )
    for table_name, df, date_column in (
        ("tour_matches", matches, "tourney_date"),
        ("tour_rankings", rankings, "ranking_date"),
    ):
        raw_df = df.withColumn(date_column, to_date_key(date_column)).select(
            *INPUT_TABLES[table_name].names
        )
        write_table(raw_df, input_path(data_dir, table_name))

    outcomes = union_all(
        lines.select(*csv_feed.FILE_KEY_COLUMNS, "outcome")
        for lines in (match_lines, ranking_lines)
    )
    return outcomes.groupBy(*csv_feed.FILE_KEY_COLUMNS).agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (csv_feed.LOADED, csv_feed.QUARANTINED)
        )
    )
