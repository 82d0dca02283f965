"""Ingestion of the feed's CSV files, which have varying column layouts and may contain malformed lines.

Spark's CSV reader maps columns by position for every file in a scan, and cannot return a raw line along
with its rejection reason. Files are therefore scanned as text, each line is tagged with its file's
header layout, and fields are mapped by name to a declared schema. The cost is independent of the number
of layouts, and large files remain splittable.
"""

import logging
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    col,
    collect_set,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from courtform.functions.arrays import once, string_array_literal
from courtform.functions.csv_text import parse_csv_fields, parse_header, null_if_missing
from courtform.functions.hashing import set_digest
from courtform.functions.numbers import fully_matches
from courtform.operators.series import with_series_measures, position
from courtform.schemas import MATCH_KEY, MATCH_SCHEMA, RANKING_SCHEMA
from courtform.sources.text_files import FILE_KEY_COLUMNS, TextFiles
from courtform.storage.tables import write_table

LOADED, QUARANTINED = "loaded", "quarantined"

_ROW_IDS_PER_SEASON = 10**14
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileKind:
    """A feed file type, defined by its file name pattern, schema and required columns."""

    name: str
    file_pattern: str
    schema: StructType
    required: tuple[str, ...]

    def has_name(self) -> Column:
        return fully_matches(col("file_name"), self.file_pattern)


# The patterns match the file names the feed uses for its yearly results and its rankings.
MATCH_FILES = FileKind(
    "matches",
    r"atp_matches_[0-9]{4}\.csv",
    MATCH_SCHEMA,
    (*MATCH_KEY, "winner_id", "loser_id"),
)
RANKING_FILES = FileKind(
    "rankings",
    r"atp_rankings.*\.csv",
    RANKING_SCHEMA,
    ("ranking_date", "rank", "player"),
)
FILE_KINDS = (MATCH_FILES, RANKING_FILES)


def _lower_case(column: str) -> Column:
    return translate(column, ascii_uppercase, ascii_lowercase)


def with_header_layout(
    headers_df: DataFrame, kind: FileKind, ignore_case: bool = False
) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the schema columns' ``positions`` (-1 if absent)."""
    expected = string_array_literal(kind.schema.names)
    return (
        headers_df.withColumn(
            "header",
            parse_header(_lower_case("header") if ignore_case else col("header")),
        )
        .withColumn("width", size("header"))
        .withColumn(
            "positions",
            transform(
                expected, lambda name: array_position("header", name).cast("int") - 1
            ),
        )
        .drop("header")
    )


def _cast_cell_sql(field: StructField, cell_sql: str) -> str:
    """Build a SQL expression that casts a cell to the field's type, yielding null for invalid values."""
    if isinstance(field.dataType, StringType):
        return cell_sql
    if isinstance(field.dataType, DateType):
        iso_date = f"concat_ws('-', left({cell_sql}, 4), substr({cell_sql}, 5, 2), right({cell_sql}, 2))"
        pattern = "(?!0000)[0-9]{8}"
        cast_sql = f"try_cast({iso_date} AS date)"
    elif isinstance(field.dataType, DoubleType):
        pattern = "[+-]?[0-9]+(?:[.][0-9]+)?"
        cast_sql = f"double({cell_sql})"
    else:
        integer_part = f"substring_index({cell_sql}, '.', 1)"
        pattern = "[+-]?[0-9]+(?:[.]0+)?"
        cast_sql = f"try_cast({integer_part} AS {field.dataType.simpleString()})"
    return rf"IF({cell_sql} RLIKE r'\A{pattern}\z', {cast_sql}, NULL)"


def parse_lines(lines_df: DataFrame, kind: FileKind) -> DataFrame:
    """Parse ``line_text`` into the typed columns of ``kind.schema``, using each line's header layout.

    Empty lines are dropped. ``reason`` is null for a valid line, and otherwise the first of
    ``field_count``, ``missing_key``, ``bad_date`` and ``bad_number`` that applies.
    """
    cell_exprs = {
        name: f"cells[{index}]" for index, name in enumerate(kind.schema.names)
    }

    def any_cast_failed_sql(columns: list[str]) -> str:
        return " OR ".join(
            f"({name} IS NULL AND {cell_exprs[name]} IS NOT NULL)" for name in columns
        )

    date_cols = [
        field.name for field in kind.schema if isinstance(field.dataType, DateType)
    ]
    numeric_cols = [
        field.name
        for field in kind.schema
        if not isinstance(field.dataType, (DateType, StringType))
    ]
    reason_sql = f"""CASE
        WHEN cells IS NULL THEN 'field_count'
        WHEN {" OR ".join(f"{cell_exprs[name]} IS NULL" for name in kind.required)} THEN 'missing_key'
        WHEN {any_cast_failed_sql(date_cols)} THEN 'bad_date'
        WHEN {any_cast_failed_sql(numeric_cols)} THEN 'bad_number'
    END"""
    aligned_cells = transform(
        "positions", lambda index: null_if_missing(get("fields", index))
    )
    return (
        lines_df.filter(col("line_text") != "")
        .withColumn("fields", parse_csv_fields(col("line_text")))
        .withColumn("cells", when(size("fields") == col("width"), aligned_cells))
        .selectExpr(
            "*",
            *(
                f"{_cast_cell_sql(field, cell_exprs[field.name])} AS {field.name}"
                for field in kind.schema
            ),
        )
        .withColumn("reason", once(expr(reason_sql)))
        .drop("width", "positions", "fields", "cells")
    )


def listing_digest(spark: SparkSession, root: str, kind: FileKind) -> str:
    """Return a digest that changes when a matching file is added, removed or modified. No file is opened."""
    listing_df = TextFiles(spark, root, kind.has_name()).listing
    return listing_df.agg(set_digest(["path", "modificationTime", "length"])).first()[0]


def _case_mismatched_columns(kind: FileKind) -> Column:
    """Return a comma-separated list of the schema columns that match ``header`` only when case is ignored."""
    matched_cols = array_intersect(
        string_array_literal(kind.schema.names), parse_header(_lower_case("header"))
    )
    return array_join(array_except(matched_cols, parse_header(col("header"))), ",")


def read_files(
    spark: SparkSession, root: str, kind: FileKind, ignore_case: bool = False
) -> DataFrame:
    """Parse all files matching ``kind`` under ``root`` in one scan; other files are never opened.

    Besides the typed columns, each row has its file key, an ``outcome`` (``LOADED`` or ``QUARANTINED``)
    and a read-order sort key, ``place``. Quarantined rows keep their ``reason`` and ``line_text``.
    Unless ``ignore_case`` is set, header names must be lowercase like the schema's, and ``unbound`` lists
    the file's columns that are left unmapped because of a case mismatch.
    """

    def read_header(headers_df: DataFrame) -> DataFrame:
        mismatched_cols = lit("") if ignore_case else _case_mismatched_columns(kind)
        return with_header_layout(
            headers_df.withColumn("unbound", mismatched_cols), kind, ignore_case
        )

    is_invalid = col("reason").isNotNull()
    return parse_lines(
        TextFiles(spark, root, kind.has_name()).lines(read_header), kind
    ).select(
        *FILE_KEY_COLUMNS,
        *kind.schema.names,
        "place",
        when(is_invalid, QUARANTINED).otherwise(LOADED).alias("outcome"),
        "reason",
        when(is_invalid, col("line_text")).alias("line_text"),
        "unbound",
    )


def ingest(
    spark: SparkSession,
    root: str,
    kind: FileKind,
    table_path: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Load the files matching ``kind`` in a single write, overwriting the previous load, and return the saved rows.

    Valid rows go to the ``outcome=loaded`` partition of ``table_path``, and invalid rows to
    ``outcome=quarantined``.
    """
    observation = Observation()
    parsed_df = read_files(spark, root, kind, ignore_case).observe(
        observation, collect_set("unbound").alias("unbound")
    )
    saved_df = write_table(
        parsed_df.drop("unbound"), table_path, partition_by="outcome"
    )
    if columns := sorted(
        {
            name
            for col_list in observation.get["unbound"]
            for name in col_list.split(",")
            if name
        }
    ):
        _log.warning(
            "Some files spell %s in another case; these load as null without ignore-case",
            ", ".join(columns),
        )
    return saved_df


def loaded_rows(ingested_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows."""
    return ingested_df.filter(col("outcome") == LOADED).drop(
        "outcome", "reason", "line_text", "unbound"
    )


def quarantined_lines(ingested_df: DataFrame) -> DataFrame:
    """Return the quarantined lines with their source file and rejection reason."""
    return ingested_df.filter(col("outcome") == QUARANTINED).select(
        *FILE_KEY_COLUMNS, "reason", "line_text"
    )


def with_row_ids(matches_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to loaded matches, ordered by season file, then folder, then line.

    IDs are deterministic for the same files, and changing one season does not affect the IDs of the others.
    """
    season = regexp_extract("file_name", "[0-9]{4}", 0).cast("long")
    numbered_df = with_series_measures(
        matches_df, ["file_name"], ["folder", "place"], {"row_id": position()}
    )
    return numbered_df.withColumn(
        "row_id", season * _ROW_IDS_PER_SEASON + col("row_id")
    ).drop("place")
