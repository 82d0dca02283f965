"""Finding benchmark items inside documents, in SQL functions alone and without shuffling any text.

1. Windows. Every item is tried at every word position of every document. Placements share their work:
   each is fingerprinted on the item-sized window that remains when it is trimmed to start at a multiple
   of four words and to have one of 14 standard sizes. An item has a fingerprint for every such trimming,
   so a verbatim copy always meets one at distance 0. An item beyond 64 words is covered by several windows.
   A copy that is cut short, as by the end of its document, is met in the same way by a window of the item's
   core: the words that no run of them can lack and still be similar enough.
2. Multi-index hashing (Norouzi et al., 2012). Fingerprints are cut into four blocks. Two within the
   radius are within about a quarter of it on some block, so trying all such block values misses no window.
   The index holds as many of them as fit one broadcast, and the documents try the rest. The candidates
   are the same either way, and the corpus is fingerprinted once for up to some 40,000 items.
3. Verification. The similarity is the share of the item's shingles that its untrimmed placement holds.
   Shingles weigh less the more items have them, so shared instructions do not make a match.

An item of four words or fewer has no room for trimming. It is one shingle, and is looked up at every word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from courtform.functions.arrays import once
from courtform.llm.documents import (
    document_key,
    unique_column_name,
    join_document_result,
)
from courtform.llm.hamming import ball_size, flip_masks
from courtform.llm.window_prints import (
    FINGERPRINT_BITS,
    WINDOW_SIZES,
    with_features,
    with_fingerprints,
)
from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 11
# The index entries and shingles that are broadcast at once. A larger benchmark takes several passes.
MAX_BROADCAST_ROWS = 4_000_000

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their characters is a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = (
    f"(?:[a-z0-9]++|[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[{_WORD_CHARS}]"
)
_NUM_BLOCKS = 4
_BLOCK_BITS = FINGERPRINT_BITS // _NUM_BLOCKS
_STRIDE = 4
# Core windows are searched only this far, which needs no other block value than their own.
_CORE_RADIUS = _NUM_BLOCKS - 1


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)


def block_radii(radius: int) -> list[int]:
    """How far each block is searched. To exceed all of these, two fingerprints must exceed the radius."""
    return [(radius - block) // _NUM_BLOCKS for block in range(_NUM_BLOCKS)]


def _with_weighted_shingles(
    items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Add each item's weighted ``shingles``, their ``total``, and the words ``core_from`` up to ``core_until``."""
    starts = (
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS start"
    )
    shingle = expr(
        f"concat(' ', array_join(slice(words, start + 1, {shingle_words}), ' '), ' ') AS shingle"
    )
    shingles = (
        items.selectExpr("item", "words", starts)
        .groupBy("item", shingle)
        .agg(F.min("start").alias("start"))
    )
    # Whole numbers add up to the same share in any order, which matters right at the threshold.
    weights = shingles.groupBy("shingle").agg(
        expr("ceil(1000000 / count(*)) AS weight")
    )
    weighted = join_lookup(shingles, weights, "shingle").selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY item) AS total",
        "sum(weight) OVER (PARTITION BY item ORDER BY start) AS through",
    )
    profiles = weighted.groupBy("item", "total").agg(
        expr("collect_list(struct(shingle, weight)) AS shingles"),
        expr(
            f"max(start) FILTER (WHERE (total - through + weight) / total >= {min_similarity}D) AS core_from"
        ),
        expr(
            f"min(start + {shingle_words}) FILTER (WHERE through / total >= {min_similarity}D) AS core_until"
        ),
    )
    return items.join(profiles, "item")


def _estimate_broadcast_rows(radius: int, reach: int) -> Column:
    """Aggregate: a bound on the items' shingles and index entries, if these have up to ``reach`` bits flipped."""
    keys = sum(ball_size(_BLOCK_BITS, min(own, reach)) for own in block_radii(radius))
    return expr(
        f"sum({_STRIDE * keys} * (size(words) DIV {WINDOW_SIZES[-1]} + 2) + {_STRIDE * _NUM_BLOCKS} + size(words))"
    )


def _choose_index_radius(items: DataFrame, radius: int, max_rows: int) -> int:
    """The most flipped bits per block with which the index of all items fits ``max_rows``; else none."""
    reaches = range(radius // _NUM_BLOCKS + 1)
    sizes = items.agg(
        *(_estimate_broadcast_rows(radius, reach) for reach in reaches)
    ).head()
    return max(
        (reach for reach, rows in zip(reaches, sizes) if (rows or 0) <= max_rows),
        default=0,
    )


def _split_into_batches(
    items: DataFrame, rows: Column, max_rows: int
) -> list[DataFrame]:
    """The items in batches, each checked to need ``max_rows`` at most."""
    count = 1
    while True:
        sizes = items.groupBy(pmod("item", lit(count))).agg(
            struct(rows, F.count("*")).alias("size")
        )
        largest, members = sizes.agg(F.max("size")).head()[0] or (0, 0)
        if largest <= max_rows:
            return [
                items.filter(pmod("item", lit(count)) == batch)
                for batch in range(count)
            ]
        if members == 1:
            raise ValueError(
                f"One benchmark item alone needs {largest} broadcast rows; cut it into several"
            )
        count = count * largest // max_rows + 1


def _block_value(fingerprint: str) -> str:
    return (
        f"(shiftright({fingerprint}, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
    )


def _block_keys(prints: DataFrame, radii: Sequence[int]) -> DataFrame:
    """A row for each block of a fingerprint and each ``flip`` of up to that block's radius of its bits.

    The key holds the window's size, the block's number and its bits after the flip.
    """
    blocks = prints.withColumn("block", explode(lit(list(range(_NUM_BLOCKS)))))
    masks = array(*(flip_masks(range(_BLOCK_BITS), own) for own in radii))
    flipped = blocks.withColumn(
        "flip", explode(masks[col("block")]) if any(radii) else lit(0).cast("long")
    )
    key = f"shiftleft(size * {_NUM_BLOCKS}L + block, {_BLOCK_BITS}) | ({_block_value('fingerprint')} ^ flip)"
    return flipped.withColumn("key", expr(key))


def _item_windows(items: DataFrame) -> DataFrame:
    """For each way in which an item can lie between window starts: windows from end to end, and one of its core."""
    phases = items.selectExpr("*", f"explode(sequence(0, {_STRIDE - 1})) AS phase")

    def largest_size(start: str, end: str) -> str:
        return f"array_max(filter(array{WINDOW_SIZES}, fits -> {start} + fits < {end})) AS own_size"

    covering = (
        phases.selectExpr("*", largest_size("phase", "size(words)"))
        .selectExpr(
            "*",
            f"size(words) - 1 - own_size - (size(words) - 1 - own_size - phase) % {_STRIDE} AS last",
        )
        .selectExpr(
            "*",
            f"explode(array_union(sequence(phase, last, {WINDOW_SIZES[-1] + 1}), array(last))) AS start",
        )
    )
    cores = phases.selectExpr("*", "core_from + phase AS start")
    cores = cores.selectExpr(
        "*", largest_size("start", "least(core_until, size(words))")
    ).dropna(subset="own_size")
    return union_all(
        windows.select(
            "item", "words", "start", "own_size", lit(windows is cores).alias("is_core")
        )
        for windows in (covering, cores)
    )


def _join_within_radius(
    text_prints: DataFrame, item_prints: DataFrame, radius: int, reach: int
) -> DataFrame:
    """Each text window with the item windows near it. The index flips up to ``reach`` bits, and the texts the rest."""
    indexed = [min(own, reach) for own in block_radii(radius)]
    probes = _block_keys(
        text_prints, [own - done for own, done in zip(block_radii(radius), indexed)]
    )
    entries = _block_keys(item_prints, indexed).filter("flip = 0 OR NOT is_core")
    index = entries.selectExpr(
        "key", "fingerprint AS item_print", "item", "start AS skipped", "is_core"
    )
    # Of the ways in which the two sides can share the differing bits, only one counts: the index has the lowest.
    index_flip = f"({_block_value('fingerprint ^ item_print')} ^ flip)"
    return (
        probes.join(broadcast(index), "key")
        .withColumn("distance", expr("bit_count(fingerprint ^ item_print)"))
        .filter(f"distance <= {radius} AND (distance <= {_CORE_RADIUS} OR NOT is_core)")
        .filter(
            f"flip = 0 OR bit_count({index_flip}) = {reach} AND {index_flip} < (flip & -flip)"
        )
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), once(_words()).alias("words"))


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, reach: int
) -> DataFrame:
    """The placements of a batch of items that lie within the radius, each with its exact similarity."""
    windows = materialize(_item_windows(items))
    sizes = sorted(
        size for (size,) in windows.select("own_size").distinct().collect()
    ) or [WINDOW_SIZES[0]]
    starts = with_features(_tokenize_documents(docs)).selectExpr(
        "*", f"explode(sequence(0, size(features), {_STRIDE})) AS start"
    )
    item_prints = with_fingerprints(with_features(windows), sizes).filter(
        "size = own_size"
    )
    near = (
        _join_within_radius(
            with_fingerprints(starts, sizes), item_prints, radius, reach
        )
        .join(
            broadcast(
                items.selectExpr(
                    "item", "item_id", "size(words) AS length", "shingles", "total"
                )
            ),
            "item",
        )
        .selectExpr(
            "*",
            "greatest(start - skipped, 0) AS first",
            "least(start - skipped + length, size(words)) AS end",
        )
        .withColumn(
            "passage",
            once(
                expr(
                    "concat(' ', array_join(slice(words, first + 1, end - first), ' '), ' ')"
                )
            ),
        )
    )
    return near.selectExpr(
        "document",
        "item_id",
        "aggregate(shingles, 0L, (held, s) -> held + IF(contains(passage, s.shingle), s.weight, 0L)) / total AS share",
        "bigint(first) AS first_word",
        "bigint(end - first) AS n_words",
        "distance",
    )


def _find_short_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The places of items that are a single feature, whose hash is therefore their fingerprint."""
    sizes = [size for (size,) in items.select(F.size("words")).distinct().collect()]
    windows = (
        _tokenize_documents(docs)
        .selectExpr("*", "explode(sequence(0, size(words))) AS start")
        .select("*", explode(lit(sizes)).alias("size"))
        .filter("start + size <= size(words)")
        .selectExpr("document", "start", "slice(words, start + 1, size) AS passage")
        .withColumn("fingerprint", xxhash64("passage"))
    )
    met = join_lookup(
        windows,
        items.withColumn("fingerprint", xxhash64("words")),
        "fingerprint",
        "inner",
    )
    place = ["bigint(start) AS first_word", "bigint(size(words)) AS n_words"]
    return met.filter("passage = words").selectExpr(
        "document", "item_id", "1D AS share", *place, "0 AS distance"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    worded = (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    distinct = materialize(worded.withColumn("item", xxhash64("item_id", "words")))
    is_short = F.size("words") <= _STRIDE
    items = materialize(
        _with_weighted_shingles(
            distinct.filter(~is_short), shingle_words, min_similarity
        )
    )
    reach = _choose_index_radius(items, radius, max_broadcast_rows)
    passes = [
        _find_candidates(docs, batch, radius, reach).filter(
            col("share") >= min_similarity
        )
        for batch in _split_into_batches(
            items, _estimate_broadcast_rows(radius, reach), max_broadcast_rows
        )
    ]
    if not distinct.filter(is_short).isEmpty():
        passes.append(_find_short_matches(docs, materialize(distinct.filter(is_short))))
    return union_all(map(materialize, passes))


def find_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row for each document and benchmark item (``item_id``, ``text``) that it holds, for the best placement.

    The columns are ``doc_id``, ``item_id``, ``similarity``, the passage as ``first_word`` (from 0) and
    ``n_words``, and the fingerprints' ``distance``. Of equally similar placements the first counts. The
    settings are ``min_similarity``, ``shingle_words``, ``radius`` and ``max_broadcast_rows``.

    Words are runs of letters and digits, or single characters of scripts without spaces, so case, punctuation
    and line breaks hide nothing. Texts of any length are searched whole, and items of any length count: leave
    out one as common as "yes" beforehand. Null and empty texts and items match nothing. Repeated rows count
    once, a null id is reported as null, other columns are not read, and an empty table gives no rows.
    """
    best = expr("min(struct(-share AS loss, first_word, n_words, distance)) AS best")
    return (
        _find_matches(docs, benchmark, **settings)
        .groupBy("document.doc_id", "item_id")
        .agg(best)
        .selectExpr(
            "doc_id",
            "item_id",
            "-best.loss AS similarity",
            "best.first_word",
            "best.n_words",
            "best.distance",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` finds no item."""
    found = unique_column_name(docs, "placements")
    contaminated = materialize(
        _find_matches(docs, benchmark, **settings).groupBy("document").count()
    )
    return (
        join_document_result(docs, contaminated, found)
        .filter(col(found).isNull())
        .drop(found)
    )
