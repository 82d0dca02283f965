"""Cluster near-duplicate documents by the SimHash of their word shingles, without shuffling document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from courtform.functions.arrays import once
from courtform.llm import hamming
from courtform.llm.documents import (
    document_key,
    unique_column_name,
    join_document_result,
)
from courtform.operators.identity import connected_components
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HALF_BITS = hamming.BITS // 2


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each ``document``: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts, and tied
    bits are 0. Text shorter than a shingle is treated as one shingle; text with no words has fingerprint 0.
    """
    text = coalesce("text", lit(""))
    is_ascii = length(text) == octet_length(text)
    lowercase_text = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    words = once(regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0))
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    shingle_hashes = (
        docs.select(document_key().alias("document"), words.alias("words"))
        .selectExpr(
            "document.*",
            "words",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS start",
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            f"IF(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_sql}))) AS hash",
        )
    )
    # Pack two bit counters into each sum, one in the lower half and one in the upper half.
    bit_counters = [
        expr(f"sum(shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}L) AS votes{bit}")
        for bit in range(_HALF_BITS)
    ]
    bit_counts_df = shingle_hashes.groupBy("doc_id", "text_hash").agg(
        expr("count(*) DIV 2 AS half"), *bit_counters
    )
    fingerprint_sql = " | ".join(
        f"shiftleft(IF(votes{bit} & {(1 << _HALF_BITS) - 1}L > half, 1L, 0L)"
        f" | IF(shiftright(votes{bit}, {_HALF_BITS}) > half, {1 << _HALF_BITS}L, 0L), {bit})"
        for bit in range(_HALF_BITS)
    )
    return bit_counts_df.selectExpr(
        "struct(doc_id, text_hash) AS document", f"{fingerprint_sql} AS fingerprint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("document.doc_id").alias("id"))
        .dropna()
    )
    roots = connected_components(
        hamming.links(distinct_fingerprints, max_distance)
    ).toDF("id", "root")
    components = distinct_fingerprints.join(roots, "id", "left").selectExpr(
        "fingerprint", "coalesce(root, id) AS component_id"
    )
    return join_lookup(fingerprints, components, "fingerprint").withColumn(
        "kept", expr("document.doc_id <=> component_id")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the lowest
    ID in the connected component, and that document is the one kept. Fingerprints are deduplicated
    before the search, so exact duplicates never generate pairs.

    Null and blank texts have fingerprint 0 and are matched normally. Rows with the same ID and text
    produce one row. Different texts that share an ID get one row each, and their components merge if
    that ID is the lowest for both fingerprints. A row with a null ID joins the component of an identical
    fingerprint, if any, and adds no edges. Texts are never truncated, other columns are not read, and
    empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "document.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ID in each ``find_near_duplicates`` component, preserving all columns.

    Duplicate rows are kept or dropped together. A row with a null ID is dropped if a row with a non-null
    ID has the same fingerprint.
    """
    kept_col = unique_column_name(docs, "kept")
    duplicates = materialize(
        _assign_components(docs, shingle_words, max_distance)
        .filter("NOT kept")
        .select("document", "kept")
    )
    return (
        join_document_result(docs, duplicates, kept_col)
        .filter(col(kept_col).isNull())
        .drop(kept_col)
    )
