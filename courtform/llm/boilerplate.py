"""Remove boilerplate lines shared by many sites, such as menus, cookie notices and footers.

Distinct sites are counted rather than occurrences, so repetition within one large site does not make a
line boilerplate. Each line gets a HyperLogLog sketch of its sites. Sketches merge map-side, so even a
line in a third of all documents costs one small sketch per task. Exact counts are computed only when
the estimate is too close to the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    split,
    unhex,
    when,
    xxhash64,
)

from courtform.llm.documents import (
    document_key,
    unique_column_name,
    join_document_result,
)
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def line_occurrences(docs: DataFrame, site_column: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line. Lines are trimmed before hashing."""
    # Compute the key first: in the same select as the generator, it would rehash the whole text for every line.
    keyed = docs.select(
        document_key().alias("document"),
        col(site_column).cast("string").alias("site"),
        "text",
    )
    lines = keyed.select(
        "document", "site", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(" \t\r\f\v"))
    return lines.filter(trimmed != "").select(
        "document", "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Compute each line's site sketch and lowest ``doc_id``. Use ``hll_union_agg`` to merge sketches across crawls."""
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    return occurrences.groupBy("line_hash").agg(
        hll_sketch_agg(site_hash, sketch_bits).alias("sketch"),
        F.min("document.doc_id").alias("first_doc"),
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``first_doc``, ``sites`` and ``is_exact`` for lines on at least ``min_sites`` sites."""
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    estimates = materialize(
        build_site_sketches(occurrences, sketch_bits)
        .select("line_hash", "first_doc", hll_sketch_estimate("sketch").alias("sites"))
        .filter(col("sites") >= min_sites - margin)
    )
    exceeds_margin = col("sites") > min_sites + margin
    borderline = join_lookup(
        occurrences,
        estimates.filter(~exceeds_margin).select("line_hash", "first_doc"),
        "line_hash",
        "inner",
    )
    exact_counts = borderline.groupBy("line_hash", "first_doc").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return (
        estimates.filter(exceeds_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_column: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    count_column: str = "n_removed",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and count them in ``count_column``.

    With ``keep_first``, each line is kept in the document with the lowest ``doc_id`` that contains it,
    so one copy of a text duplicated across many sites is retained.

    Every input row is returned once with its other columns, even if all its lines are removed. Blank
    lines are kept, and null and empty texts are unchanged. Null sites are not counted, but their
    documents are cleaned. Duplicate rows do not raise site counts and are cleaned identically. Lines
    are removed in full regardless of length. An existing ``count_column`` is overwritten, and empty
    input returns no rows.
    """
    occurrences = materialize(line_occurrences(docs, site_column))
    boilerplate_lines = materialize(
        find_cross_site_lines(occurrences, min_sites, sketch_bits).select(
            "line_hash", "first_doc"
        )
    )
    matched = join_lookup(occurrences, boilerplate_lines, "line_hash", "inner")
    if keep_first:
        matched = matched.filter("NOT document.doc_id <=> first_doc")
    removed_col = unique_column_name(docs, "removed_lines")
    annotated = join_document_result(
        docs, matched.groupBy("document").agg(collect_set("line_no")), removed_col
    )

    # The outer transform only binds the array of lines to a variable, so the text is split once.
    cleaned_text = expr(
        f"transform(array(split(text, '\\n')), lines -> array_join("
        f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}), line_no -> lines[line_no]), '\\n'))[0]"
    )
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(cleaned_text),
        count_column: coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(removed_col)
