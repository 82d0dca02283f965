"""Auxiliary reports that several jobs write alongside their main output table."""

import logging

from pyspark.sql import DataFrame

from courtform.models.features import LABEL, TEST, TRAIN
from courtform.operators import tournaments
from courtform.operators.observed import ObservedCounts, write_and_count
from courtform.storage.tables import write_table

_log = logging.getLogger(__name__)


def write_with_null_report(df: DataFrame, path: str) -> DataFrame:
    """Write a table, and save the per-column null rates observed during the write to ``<path>_nulls``."""
    saved_df, counts = write_and_count(df, path)
    write_table(counts.null_profile(), f"{path}_nulls")
    return saved_df


def write_examples(
    examples: DataFrame, output_dir: str
) -> tuple[DataFrame, ObservedCounts]:
    """Write a train/test feature table as ``training_examples``, and each split's ``label_balance`` from the same pass."""
    saved_df, counts = write_and_count(
        examples, f"{output_dir}/training_examples", LABEL, "split", (TRAIN, TEST)
    )
    write_table(counts.label_balance(), f"{output_dir}/label_balance")
    return saved_df, counts


def report_ambiguous_ids(descriptions: DataFrame, output_dir: str) -> None:
    """Write the tournament IDs with conflicting descriptions, and log a warning if there are any."""
    path = f"{output_dir}/ambiguous_tournament_ids"
    if not write_table(tournaments.ambiguous_ids(descriptions), path).isEmpty():
        _log.warning("Some tournament ids have more than one description; see %s", path)
