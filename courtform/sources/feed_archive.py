"""The archive of all feed deliveries, with one row per line (the ``feed_lines`` table).

A delivery is one version of a file. The latest delivery is determined by ``modified_at``, with ties
broken by the highest ``file_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from courtform.functions.arrays import once, string_array_literal
from courtform.functions.csv_text import parse_csv_fields, parse_header, null_if_missing
from courtform.functions.hashing import fingerprint, set_digest
from courtform.functions.numbers import DECIMAL_PATTERN, fully_matches
from courtform.operators.joins import join_lookup
from courtform.operators.series import last_rows
from courtform.schemas import MATCH_COLUMNS, MATCH_KEY
from courtform.sources.csv_feed import (
    FILE_KEY_COLUMNS,
    FILE_KINDS,
    MATCH_FILES,
    FileKind,
    parse_lines,
    with_header_layout,
)
from courtform.storage.scratch import materialize
from courtform.storage.tables import overwrite_output

DELIVERY_ORDER = ("modified_at", "file_id")

_LINES_PER_PART = 100_000


def deliveries(lines_df: DataFrame) -> DataFrame:
    """Return one row per delivery, with its ``header`` line."""
    return lines_df.filter("line_no = 0").select(
        "file_id", *FILE_KEY_COLUMNS, "modified_at", col("line_text").alias("header")
    )


def newest(
    deliveries_df: DataFrame, n: int = 1, numbered: str | None = None
) -> DataFrame:
    """Return the latest ``n`` deliveries of each file."""
    return last_rows(deliveries_df, FILE_KEY_COLUMNS, DELIVERY_ORDER, n, numbered)


def digest(lines_df: DataFrame) -> str:
    """Return a digest that changes whenever a delivery is added to the archive."""
    return (
        deliveries(lines_df)
        .agg(set_digest(["file_id", *FILE_KEY_COLUMNS, "modified_at"]))
        .first()[0]
    )


def _data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no > 0 AND line_text != ''")


def parse_deliveries(
    lines_df: DataFrame, deliveries_df: DataFrame, kind: FileKind
) -> DataFrame:
    """Parse the lines of the given deliveries with ``csv_feed.parse_lines``."""
    layouts_df = materialize(
        with_header_layout(
            deliveries_df.filter(kind.has_name()).drop(
                *FILE_KEY_COLUMNS, "modified_at"
            ),
            kind,
        )
    )
    return parse_lines(
        join_lookup(_data_lines(lines_df), layouts_df, "file_id", "inner"), kind
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file ID, line number and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line_text"
    )


def restore_files(
    lines_df: DataFrame, root: str, lines_per_part: int = _LINES_PER_PART
) -> None:
    """Write each file's latest delivery as CSV text under ``root``, for ``csv_feed`` to read.

    Large files are written by multiple tasks, as part files that each start with the header.
    """
    part = floor(col("line_no") / lines_per_part)
    sizes_df = lines_df.groupBy("file_id", *FILE_KEY_COLUMNS, "modified_at").agg(
        F.max(part).alias("last_part")
    )
    target_parts = when(col("line_no") == 0, sequence(part, "last_part")).otherwise(
        array(part)
    )
    sorted_df = (
        join_lookup(
            lines_df,
            newest(sizes_df).select("file_id", "last_part"),
            "file_id",
            "inner",
        )
        .withColumn("part", explode(target_parts))
        .select(
            *FILE_KEY_COLUMNS,
            format_string("%010d", "part").alias("part"),
            "line_no",
            "line_text",
        )
        .repartition(*FILE_KEY_COLUMNS, "part")
        .sortWithinPartitions(*FILE_KEY_COLUMNS, "part", "line_no")
        .drop("line_no")
    )
    overwrite_output(sorted_df, root, "text", partitionBy=[*FILE_KEY_COLUMNS, "part"])


def build_delivery_inventory(lines_df: DataFrame) -> DataFrame:
    """List every delivery with its file kind, line count, and missing or extra columns relative to the schema."""
    line_counts_df = (
        _data_lines(lines_df).groupBy("file_id").agg(count("*").alias("data_lines"))
    )
    latest_df = newest(deliveries(lines_df)).select(
        "file_id", lit(True).alias("is_newest")
    )
    kind_name = coalesce(
        *(when(kind.has_name(), kind.name) for kind in FILE_KINDS), lit("other")
    )
    expected = coalesce(
        *(
            when(kind.has_name(), string_array_literal(kind.schema.names))
            for kind in FILE_KINDS
        )
    )
    return (
        deliveries(lines_df)
        .join(line_counts_df, "file_id", "left")
        .join(latest_df, "file_id", "left")
        .fillna({"data_lines": 0, "is_newest": False})
        .withColumn("expected", expected)
        .withColumn(
            "names", when(col("expected").isNotNull(), parse_header(col("header")))
        )
        .select(
            "file_id",
            *FILE_KEY_COLUMNS,
            kind_name.alias("kind"),
            "is_newest",
            "data_lines",
            array_size("names").alias("header_columns"),
            array_sort(array_except("expected", "names")).alias("missing_columns"),
            array_sort(array_except("names", "expected")).alias("extra_columns"),
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each CSV delivery's column types from all lines whose field count matches the header.

    A column is ``integer`` if it has only integers and no nulls, ``float`` if otherwise numeric, and else ``text``.
    Lines are pre-aggregated by field count to avoid shuffling them for the header join.
    """
    lines_df = lines_df.filter(col("file_name").endswith(".csv"))

    def explode_fields(df: DataFrame, fields: Column, output_col: str) -> DataFrame:
        return df.select("file_id", once(fields).alias("fields")).select(
            "file_id",
            size("fields").alias("width"),
            posexplode("fields").alias("position", output_col),
        )

    value = col("value")
    column_stats_df = (
        explode_fields(
            _data_lines(lines_df), parse_csv_fields(col("line_text")), "value"
        )
        .withColumn("value", null_if_missing(value))
        .groupBy("file_id", "width", "position")
        .agg(
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            bool_and(fully_matches(value, "[+-]?[0-9]+").eqNullSafe(True)).alias(
                "integers"
            ),
            bool_and(value.isNull() | fully_matches(value, DECIMAL_PATTERN)).alias(
                "decimals"
            ),
        )
    )
    inferred_type = (
        when(col("integers"), "integer")
        .when(col("decimals"), "float")
        .otherwise("text")
    )
    return (
        explode_fields(deliveries(lines_df), parse_header(col("header")), "column_name")
        .join(column_stats_df, ["file_id", "width", "position"], "left")
        .select(
            "file_id",
            "position",
            "column_name",
            inferred_type.alias("inferred_type"),
            "value_count",
            "null_count",
        )
        .fillna(0, ["value_count", "null_count"])
    )


def revision_changes(lines_df: DataFrame) -> DataFrame:
    """Diff each match file's latest two deliveries and return the added, withdrawn and changed match keys.

    Typed rows are compared, so column order, number formatting and duplicate lines are ignored.
    """
    recent_df = newest(deliveries(lines_df), 2, numbered="recency")
    revised_df = recent_df.join(
        recent_df.filter("recency = 2").select(*FILE_KEY_COLUMNS),
        list(FILE_KEY_COLUMNS),
        "left_semi",
    )
    row_hashes_df = (
        parse_deliveries(lines_df, revised_df, MATCH_FILES)
        .filter(col("reason").isNull())
        .groupBy(
            *FILE_KEY_COLUMNS, *MATCH_KEY, fingerprint(MATCH_COLUMNS).alias("content")
        )
        .agg(
            expr("bool_or(recency = 1) AS now"), expr("bool_or(recency = 2) AS earlier")
        )
    )
    change_type = (
        when(~bool_or("earlier"), "added")
        .when(~bool_or("now"), "withdrawn")
        .when(bool_or(col("now") != col("earlier")), "changed")
    )
    return (
        row_hashes_df.groupBy(*FILE_KEY_COLUMNS, *MATCH_KEY)
        .agg(change_type.alias("change"))
        .dropna(subset="change")
    )
