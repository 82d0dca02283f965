"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Blocks are
twice the template length, rounded up to a power of two, and overlap by 50%, so a notice is fully
contained in one block regardless of line breaks.

Words are sorted by ascending corpus frequency. A matching block must contain one of the template's
first few words (prefix filter), enough template words in total (length filter), and enough from that
word onward (positional filter); see Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008. The filters produce no false negatives, and only matches are shuffled.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    size,
)

from courtform.functions.arrays import once
from courtform.llm.documents import document_key
from courtform.llm.license_templates import TEMPLATES, LicenseTemplate
from courtform.llm.tasks import (
    WordBatch,
    make_batch_udf,
    lists,
    split_words,
    unpack,
    sanitized_text,
)
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

MIN_CONTAINMENT = 0.9
# The index is broadcast, so cap the total number of template words across its entries.
MAX_INDEX_WORDS = 10_000_000

_MIN_STRIDE = 8
# A template of up to _MIN_STRIDE words only yields a label with at most this many intervening words.
_WORDS_BETWEEN = 2
_INDEX_SCHEMA = """
    token int, template int, label string, verbatim boolean, stride int, needed int,
    sorted_tokens array<int>, wording array<int>"""


def _words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = unpack(pc.ascii_lower(texts))
    return split_words(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )


def _to_token_ids(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Map each text's words to vocabulary indices, using -1 for out-of-vocabulary words."""
    words = _words(texts)
    return lists(pc.index_in(words.values, vocabulary).fill_null(-1), words.bounds)


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_token_ids: list[list[int]],
    token_order: list[int],
    threshold: float,
) -> DataFrame:
    """Index each template by its rarest words, at least one of which must appear in any matching block."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    entries = []
    for template_id, ((label, _, verbatim), token_ids) in enumerate(
        zip(templates, template_token_ids)
    ):
        sorted_tokens = sorted(set(token_ids), key=token_ranks.get)
        min_overlap = (
            len(sorted_tokens)
            if verbatim
            else math.ceil(round(threshold * len(sorted_tokens), 9))
        )
        stride = max(_MIN_STRIDE, 1 << (len(token_ids) - 1).bit_length())
        prefix = sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
        entries += [
            (
                token,
                template_id,
                label,
                verbatim,
                stride,
                min_overlap,
                sorted_tokens,
                token_ids,
            )
            for token in prefix
        ]
    if sum(len(token_ids) for *_, token_ids in entries) > MAX_INDEX_WORDS:
        raise ValueError(
            "These templates are too many to broadcast; scan for them in several parts"
        )
    return spark.createDataFrame(entries, _INDEX_SCHEMA)


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the tokenized documents and all their template matches, reading the texts only once."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    spark = docs.sparkSession
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = _words(template_texts).values.unique()
    tokens = make_batch_udf(
        spark, lambda: lambda batch: _to_token_ids(batch, vocabulary), "array<int>"
    )(sanitized_text())
    tokenized_docs = docs.select(
        document_key().alias("document"), tokens.alias("tokens")
    )
    tokenized_docs = materialize(
        tokenized_docs.withColumn("n_words", size("tokens").cast("long"))
    )

    token_occurrences = tokenized_docs.select(explode("tokens").alias("token")).filter(
        "token >= 0"
    )
    token_counts = dict(token_occurrences.groupBy("token").count().collect())
    token_order = sorted(
        range(len(vocabulary)), key=lambda token: (token_counts.get(token, 0), token)
    )
    prefix_index = _build_prefix_index(
        spark,
        templates,
        _to_token_ids(template_texts, vocabulary).tolist(),
        token_order,
        threshold,
    )

    verified_blocks = (
        tokenized_docs.select(
            "document", "tokens", posexplode("tokens").alias("place", "token")
        )
        .join(broadcast(prefix_index), "token")
        .selectExpr(
            "*",
            "explode(array(place - place % stride - stride, place - place % stride)) AS start",
        )
        .filter("start >= 0")
        .selectExpr("*", "slice(tokens, start + 1, 2 * stride) AS block")
        .withColumn(
            "sorted_block",
            once(
                array_intersect(from_json(lit(str(token_order)), "array<int>"), "block")
            ),
        )
        .filter("size(sorted_block) >= needed")
        .filter(
            "size(sorted_block) - array_position(sorted_block, token) + 1 >= needed"
        )
        .withColumn("shared", once(array_intersect("sorted_tokens", "sorted_block")))
        .filter("size(shared) >= needed")
        .drop("tokens", "place", "token", "sorted_block")
        .distinct()
    )
    # Blocks overlap, so only report a verbatim phrase if it starts in the block's first half.
    phrase_offsets_sql = "filter(sequence(0, stride - 1), at -> slice(block, at + 1, size(wording)) = wording)"
    window_sql = f"slice(block, since, size(wording) + {_WORDS_BETWEEN})"
    proximity_sql = f"exists(sequence(1, size(block)), since -> size(array_except(shared, {window_sql})) = 0)"
    matches = verified_blocks.selectExpr(
        "*", f"explode(IF(verbatim, {phrase_offsets_sql}, array(0))) AS at"
    ).selectExpr(
        "document",
        "template",
        "label",
        "verbatim",
        "bigint(start + at) AS first_word",
        "bigint(size(IF(verbatim, wording, block))) AS n_words",
        "size(shared) / size(sorted_tokens) AS containment",
        "stride",
        "shared",
        f"stride > {_MIN_STRIDE} OR {proximity_sql} AS is_notice",
    )
    return tokenized_docs, matches


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return all blocks containing at least ``threshold`` of a template's words, and all verbatim phrase matches.

    The output columns are ``doc_id``, the ``template`` index, its ``label``, ``verbatim``, the span as
    ``first_word`` (zero-based) and ``n_words``, ``containment``, and ``is_notice``, which is false when a short
    template's words are too far apart within the block. Matches from duplicate rows are deduplicated.
    """
    _, matches = _match_templates(docs, templates, threshold)
    return matches.select("document.doc_id", "*").drop("document", "stride", "shared")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one summary per input row: ``doc_id``, ``n_words`` and the notices from ``find_matching_blocks``.

    ``n_base`` counts verbatim phrase matches, ``first_word`` and ``last_word`` are the positions of the first
    and last, and ``base_labels`` lists their labels. ``labels`` also includes non-verbatim templates, and
    ``score`` is the maximum containment. Licenses in the same family share most words, so a match's label is
    suppressed if another match in the same block covers all its words and fits better. Ties are kept.

    Rows with no match, including null and empty texts, get zero counts and score, null positions and empty
    labels. Duplicate rows each get the same summary, and null ids are preserved. Texts are never truncated,
    other columns are not read, and empty input returns no rows.
    """
    tokenized_docs, matches = _match_templates(docs, templates, threshold)
    block_matches = expr(
        "collect_list(struct(struct(containment, size(shared)) AS fit, label, shared)) AS rivals"
    )
    is_dominated_sql = "exists(rivals, other -> other.fit > own.fit AND size(array_except(own.shared, other.shared)) = 0)"
    best_matches = (
        matches.filter("is_notice")
        .groupBy("document", "verbatim", "stride", "first_word")
        .agg(block_matches)
        .selectExpr(
            "*", f"inline(filter(rivals, own -> verbatim OR NOT {is_dominated_sql}))"
        )
    )
    summaries = best_matches.groupBy("document").agg(
        expr("count_if(verbatim) AS n_base"),
        expr("min(first_word) FILTER (WHERE verbatim) AS first_word"),
        expr("max(first_word) FILTER (WHERE verbatim) AS last_word"),
        expr("sort_array(collect_set(label) FILTER (WHERE verbatim)) AS base_labels"),
        expr("sort_array(collect_set(label)) AS labels"),
        expr("max(fit.containment) AS score"),
    )
    return join_lookup(
        tokenized_docs.select("document", "n_words"), summaries, "document"
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "coalesce(score, 0) AS score",
    )
