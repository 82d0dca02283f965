"""Resumable, checkpointed pipelines that build training tables from a directory of match files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    year,
)
from pyspark.sql.types import NumericType, StructType

from courtform.operators import (
    cleaning,
    form,
    match_datasets,
    players,
    profiling,
    tournament_datasets,
    tournaments,
)
from courtform.operators.sets import union_all
from courtform.operators.snapshots import build_snapshots
from courtform.plans.inputs import match_layout
from courtform.plans.reports import report_ambiguous_ids
from courtform.sources import csv_feed
from courtform.storage.buckets import BucketLayout
from courtform.storage.files import Folder, CommitLog
from courtform.storage.tables import export_csv, is_complete, read_table, write_table

_log = logging.getLogger(__name__)


class _StageCheckpointer:
    """Checkpoints stages as tables and tracks those completed for the current input files in a commit log.

    If ``inputs`` is None, stages completed by a previous run are reused. In that case, if the directory
    has never been built from files, a complete ``clean_matches`` table written by another job is also reused.
    """

    def __init__(self, spark: SparkSession, output_dir: str, inputs: dict | None):
        self._spark, self._output_dir = spark, output_dir
        self._journal = CommitLog(spark, f"{output_dir}/progress")
        if not self._journal.latest or inputs not in (
            None,
            self._journal.latest["inputs"],
        ):
            self._journal.append({"inputs": inputs, "finished": {}})
        clean_path = f"{output_dir}/clean_matches"
        if self._journal.latest == {"inputs": None, "finished": {}} and is_complete(
            spark, clean_path
        ):
            completed_stages = {
                "clean_matches": read_table(spark, clean_path).schema.jsonValue()
            }
            self._journal.append({"inputs": None, "finished": completed_stages})
        self.tables: dict[str, DataFrame] = {}

    def is_saved(self, stage: str) -> bool:
        """Return whether the stage is committed and its table is still complete."""
        return stage in self._journal.latest["finished"] and is_complete(
            self._spark, f"{self._output_dir}/{stage}"
        )

    def run(
        self,
        stage: str,
        build_fn: Callable[[], DataFrame],
        layout: BucketLayout | None = None,
    ) -> DataFrame:
        """Return the stage's table, building and writing it first if there is no valid checkpoint."""
        path = f"{self._output_dir}/{stage}"
        progress = self._journal.latest
        if self.is_saved(stage):
            _log.info("Resuming after %s", stage)
            df = read_table(
                self._spark, path, StructType.fromJson(progress["finished"][stage])
            )
        else:
            df = write_table(build_fn(), path, layout=layout)
            self._journal.append(
                {
                    **progress,
                    "finished": {**progress["finished"], stage: df.schema.jsonValue()},
                }
            )
        self.tables[stage] = df
        return df


def save_match_stages(
    spark: SparkSession, files_dir: str, output_dir: str, ignore_case: bool = False
) -> dict[str, DataFrame]:
    """Build and checkpoint the five stages up to ``match_dataset``, and return them keyed by name.

    An interrupted run resumes after its last completed stage; partial output is never reused.
    If the match files have changed, all stages are rebuilt. Clean matches and history are
    bucketed identically so they can be joined without a shuffle.
    """
    file_kind = csv_feed.MATCH_FILES

    def ingest() -> DataFrame:
        lines = csv_feed.ingest(
            spark, files_dir, file_kind, f"{output_dir}/match_file_lines", ignore_case
        )
        return csv_feed.with_row_ids(csv_feed.loaded_rows(lines))

    inputs = {
        "files": csv_feed.listing_digest(spark, files_dir, file_kind),
        "ignore_case": ignore_case,
    }
    stages = _StageCheckpointer(spark, output_dir, inputs)
    ingested_df = stages.run("ingest_match_files", ingest)
    matches = stages.run(
        "clean_matches",
        lambda: cleaning.clean(ingested_df.drop(*csv_feed.FILE_KEY_COLUMNS)),
        match_layout(spark),
    )
    history_layout = match_layout(
        spark, like=f"{output_dir}/clean_matches", then_by=["results"]
    )
    history = stages.run(
        "player_history", lambda: form.history(matches), history_layout
    )
    descriptions = stages.run(
        "tournament_info", lambda: tournaments.descriptions(matches)
    )
    report_ambiguous_ids(descriptions, output_dir)
    stages.run(
        "match_dataset",
        lambda: match_datasets.labelled_matches(
            matches, history, descriptions, in_buckets=True
        ),
    )
    return stages.tables


def prepare_match_dataset(
    spark: SparkSession, files_dir: str, output_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Run ``save_match_stages`` and return row and distinct tournament counts per stage and season."""
    return (
        union_all(
            df.select(
                lit(stage).alias("stage"),
                year("tourney_date").alias("tourney_year"),
                "tourney_id",
            )
            for stage, df in save_match_stages(
                spark, files_dir, output_dir, ignore_case
            ).items()
        )
        .groupBy("stage", "tourney_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("tourney_id").alias("tournaments"),
        )
    )


def _column_summary(stage: str, df: DataFrame) -> DataFrame:
    """Return the row count, null count and mean of each column except ``row_id``. Non-numeric columns get a null mean."""
    fields = [field for field in df.schema if field.name != "row_id"]
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    placeholders = {
        field.name: expr(f"nvl2(`{field.name}`, 0, NULL)")
        for field in fields
        if field.name not in numeric_columns
    }
    agg_templates = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({})",
        "mean": "avg({})",
    }
    summary = profiling.aggregate_per_column(
        df.withColumns(placeholders), [field.name for field in fields], agg_templates
    )
    mean = when(col("column_name").isin(numeric_columns), col("mean")).alias("mean")
    return summary.select(
        lit(stage).alias("stage"), "column_name", "row_count", "null_count", mean
    )


def prepare_tournament_dataset(
    spark: SparkSession, files_dir: str | None, output_dir: str
) -> DataFrame:
    """Build and checkpoint six stages, export the last as CSV, and return column statistics for each stage.

    Headers are case-insensitive. Downstream stages read only from checkpoints, and an interrupted run resumes
    after its last completed stage. The source files are no longer required once ``clean_matches`` is written.
    """
    file_kind = csv_feed.MATCH_FILES
    has_files = files_dir is not None and Folder(spark, files_dir).count("*") > 0
    inputs = (
        {
            "files": csv_feed.listing_digest(spark, files_dir, file_kind),
            "level": "tournament",
        }
        if has_files
        else None
    )
    stages = _StageCheckpointer(spark, output_dir, inputs)

    def ingest() -> DataFrame:
        if not has_files:
            raise FileNotFoundError(
                f"There are no files in {files_dir} and no saved matches in {output_dir}"
            )
        lines = csv_feed.ingest(
            spark,
            files_dir,
            file_kind,
            f"{output_dir}/match_file_lines",
            ignore_case=True,
        )
        return csv_feed.loaded_rows(lines).drop("place")

    def clean() -> DataFrame:
        ingested_df = stages.tables["ingest_match_files"].drop(
            *csv_feed.FILE_KEY_COLUMNS
        )
        return cleaning.clean(ingested_df).select(
            monotonically_increasing_id().alias("row_id"), "*"
        )

    if (
        has_files
        or stages.is_saved("ingest_match_files")
        or not stages.is_saved("clean_matches")
    ):
        stages.run("ingest_match_files", ingest)
    matches = stages.run("clean_matches", clean)
    upstream_dfs = {
        "formats": stages.run(
            "tournament_formats", lambda: tournaments.formats(matches)
        ),
        "profiles": stages.run("player_profiles", lambda: players.profiles(matches)),
        "history": stages.run("player_snapshots", lambda: build_snapshots(matches)),
    }
    dataset = stages.run(
        "tournament_dataset",
        lambda: tournament_datasets.entrants_with_form(matches, **upstream_dfs),
    )
    export_csv(
        tournament_datasets.round_measures(dataset),
        f"{output_dir}/tournament_dataset_csv",
    )
    return union_all(_column_summary(stage, df) for stage, df in stages.tables.items())
