"""Near-duplicate clustering of embeddings with a pivot-permutation index.

Each vector's id is added to the posting lists of its nearest pivots, with a compact summary of those
pivots. Within a list, pairs that share enough pivots are candidates. Full vectors are then joined only
to the lists where they have a candidate, and verified by cosine similarity. Tasks return a link count
and one link per vector, never the full set of pairs.

Three lossless optimizations handle skew from large clusters. Identical vectors are indexed once. Vectors
within half the threshold angle of a common centre form a clique and are linked without pairwise comparison.
Any list that is still too long is split into blocks, and each pair of blocks is processed independently.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, xxhash64

from courtform.llm import pivots
from courtform.llm.tasks import (
    ArrayFunction,
    make_batch_udf,
    limit_arrow_batch_size,
    lists,
    pack,
    unpack,
)
from courtform.operators.identity import connected_components
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

MIN_COSINE = 0.9
# Number of vectors sampled to find clique centres. Cliques are only a performance optimization.
CENTRE_SAMPLE_ROWS = 1024
BLOCK_ROWS = 1024

_MAX_BLOCK_ELEMENTS = 1 << 22
_LIST_KEY = ["dimension", "list"]
_TILE_KEY = [*_LIST_KEY, "low_block", "high_block"]
_ENTRY_KEY = [*_TILE_KEY, "block", "id"]
_SIGNATURE_SCHEMA = "pivots binary, summary binary, lists array<long>, clique int"
_VALID_VECTOR_FILTER = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def _group_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    lengths = pc.list_value_length(vectors).to_numpy()
    return {
        int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)
    }


def _find_clique_centres(
    distinct_vectors: DataFrame, sample_rows: int, clique_threshold: float
) -> dict[int, np.ndarray]:
    """Return the normalized centroids of dense clusters in a sample, keyed by dimension."""
    sample = (
        distinct_vectors.orderBy(xxhash64("id"))
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centres = {}
    for dimension, rows in _group_by_dimension(sample).items():
        vectors = pivots.l2_normalize(pivots.to_matrix(sample.take(rows)))
        labels = (vectors @ vectors.T + np.eye(len(rows)) >= clique_threshold).argmax(
            axis=1
        )
        cluster_sums = [
            vectors[labels == label].sum(axis=0)
            for label in np.flatnonzero(np.bincount(labels) > 2)
        ]
        if cluster_sums:
            centres[dimension] = pivots.l2_normalize(np.array(cluster_sums))
    return centres


def _as_bytes(described: np.ndarray) -> pa.Array:
    return pack(
        described.ravel(), np.arange(len(described) + 1) * described[0].size
    ).cast(pa.binary())


def _make_signature_fn(
    layouts: dict[int, pivots.IndexLayout],
    centres: dict[int, np.ndarray],
    clique_threshold: float,
) -> ArrayFunction:
    pivots_by_dimension = {
        dimension: pivots.generate_pivots(layout)
        for dimension, layout in layouts.items()
    }

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        groups, results = _group_by_dimension(batch), []
        for dimension, rows in groups.items():
            vectors = pivots.l2_normalize(pivots.to_matrix(batch.take(rows)))
            layout = layouts[dimension]
            signatures = pivots.compute_signatures(
                vectors, pivots_by_dimension[dimension], layout
            )
            cliques = np.full(len(rows), -1, np.int32)
            if dimension in centres:
                in_clique = vectors @ centres[dimension].T >= clique_threshold
                cliques[:] = np.where(
                    in_clique.any(axis=1), in_clique.argmax(axis=1), -1
                )
            list_keys = pa.array(
                pivots.posting_list_keys(signatures, layout.depth).ravel()
            )
            keys_per_vector = lists(list_keys, np.arange(len(rows) + 1) * layout.sets)
            fields = [
                _as_bytes(signatures),
                _as_bytes(pivots.summary(signatures)),
                keys_per_vector,
                cliques,
            ]
            results.append(
                pa.StructArray.from_arrays(
                    fields, ["pivots", "summary", "lists", "clique"]
                )
            )
        return pa.concat_arrays(results).take(
            np.concatenate(list(groups.values())).argsort()
        )

    return compute_batch_signatures


def _build_index(
    distinct_vectors: DataFrame,
    layouts: dict[int, pivots.IndexLayout],
    threshold: float,
    sample_rows: int,
) -> DataFrame:
    """Add each vector's signature (``pivots``), its ``summary``, posting list keys (``lists``) and ``clique``."""
    spark = distinct_vectors.sparkSession
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    centres = spark.sparkContext.broadcast(
        _find_clique_centres(distinct_vectors, sample_rows, clique_threshold)
    )
    signature_udf = make_batch_udf(
        spark,
        lambda: _make_signature_fn(layouts, centres.value, clique_threshold),
        _SIGNATURE_SCHEMA,
    )
    with_signatures = distinct_vectors.withColumn(
        "described", signature_udf(col("embedding"))
    )
    return materialize(with_signatures.select(*distinct_vectors.columns, "described.*"))


def _tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each posting list entry to every tile (pair of blocks) that includes its block.

    Most lists fit in one block. In a long list, the largest clique (the core) is assigned the last blocks.
    Core blocks do not need to be compared with each other.
    """
    entries = index.selectExpr(
        "dimension", "id", "clique", "summary AS pivots", "explode(lists) AS list"
    )
    largest_clique = expr(
        "max(struct(IF(clique < 0, 0, count) AS size, clique)) AS core"
    )
    long_lists = materialize(
        entries.groupBy(*_LIST_KEY, "clique")
        .count()
        .groupBy(*_LIST_KEY)
        .agg(F.sum("count").alias("size"), largest_clique)
        .withColumn(
            "block_rows",
            expr(f"least({block_rows}, ceil({_MAX_BLOCK_ELEMENTS} / dimension))"),
        )
        .filter("size > block_rows")
        .selectExpr(
            *_LIST_KEY,
            "nullif(core.clique, -1) AS core",
            "ceil((size - core.size) / block_rows) AS rim_blocks",
            "ceil(core.size / block_rows) AS core_blocks",
        )
    )
    with_block_counts = join_lookup(entries, long_lists, _LIST_KEY).fillna(
        {"rim_blocks": 1, "core_blocks": 0}
    )
    replicated = with_block_counts.filter("rim_blocks > 0").selectExpr(
        "*",
        "IF(clique = core, rim_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), rim_blocks)) AS block",
        "explode(sequence(0, rim_blocks + IF(clique = core, 0, core_blocks) - 1)) AS partner",
    )
    tile_columns = [
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    ]
    return replicated.selectExpr(
        *_LIST_KEY, *tile_columns, "block", "id", "pivots", "clique"
    )


def _tile_ids(tiles: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([tiles[name].to_numpy() for name in _TILE_KEY])
    return np.diff(keys, prepend=-1).any(axis=0).cumsum()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    pending = []
    for batch in batches:
        tiles = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_ids(tiles).argmax()
        pending = [tiles[last_tile_start:]]
        yield tiles[:last_tile_start]
    yield from pending


def _build_entries(
    tiles: pa.RecordBatch, layout: pivots.IndexLayout
) -> pivots.PostingEntries:
    """Build posting entries, each with the range of rows to compare it against.

    In a single-block tile, each entry is compared with those after it. In a two-block tile, the low block
    is compared with the high block.
    """
    list_keys, cliques, blocks, low_blocks, high_blocks = (
        tiles[name].to_numpy()
        for name in ("list", "clique", "block", "low_block", "high_block")
    )
    tile_ids = _tile_ids(tiles)
    tile_block_ids = 2 * tile_ids + (blocks != low_blocks)
    starts = np.where(
        low_blocks == high_blocks,
        np.arange(len(tiles)) + 1,
        np.searchsorted(tile_block_ids, tile_block_ids, "right"),
    )
    signatures = unpack(tiles["pivots"])[0].reshape(
        len(tiles), pivots.ranks(layout), -1
    )
    return pivots.PostingEntries(
        list_keys,
        signatures,
        cliques,
        starts,
        np.searchsorted(tile_ids, tile_ids, "right"),
    )


def _search(
    entries: DataFrame,
    layouts: dict[int, pivots.IndexLayout],
    report: Callable[[pa.RecordBatch, Iterator[pivots.Pairs]], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Repartition entries by tile and call ``report`` on each batch of tiles and its candidate pairs."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for dimension in batch["dimension"].unique().to_pylist():
                tiles = batch.filter(pc.equal(batch["dimension"], dimension))
                layout = layouts[dimension]
                yield report(
                    tiles,
                    pivots.iter_candidate_pairs(_build_entries(tiles, layout), layout),
                )

    limit_arrow_batch_size(entries.sparkSession)
    # Sort by a hash first so that Spark can distinguish tiles by the sort prefix alone.
    sorted_entries = entries.repartition(*_TILE_KEY).sortWithinPartitions(
        xxhash64(*_TILE_KEY), *_TILE_KEY, "block"
    )
    return sorted_entries.mapInArrow(search_partition, returns)


def _candidate_entry_keys(
    tiles: pa.RecordBatch, candidates: Iterator[pivots.Pairs]
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in candidates:
        is_candidate[left] = is_candidate[right] = True
    return tiles.select(_ENTRY_KEY).filter(is_candidate)


def _verified_links(
    tiles: pa.RecordBatch, candidates: Iterator[pivots.Pairs], threshold: float
) -> pa.RecordBatch:
    """Return each linked vector's link count and the lowest id in its connected component, within these tiles."""
    ids = tiles["id"].to_numpy()
    copies = tiles["copies"].to_numpy()
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    link_counts = np.zeros(len(unique_ids), np.int64)
    roots = np.arange(len(unique_ids))
    for left, right in pivots.verify_pairs(
        candidates, pivots.to_matrix(tiles["embedding"]), threshold
    ):
        np.add.at(link_counts, inverse[left], copies[right])
        np.add.at(link_counts, inverse[right], copies[left])
        roots = pivots.merge_roots(roots, inverse[left], inverse[right])
    return pa.record_batch(
        {"id": unique_ids, "links": link_counts, "reaches": unique_ids[roots]}
    ).filter(link_counts > 0)


def _find_posting_list_links(
    index: DataFrame,
    layouts: dict[int, pivots.IndexLayout],
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find candidates using only summaries, then verify them with their full signatures and vectors."""
    entries = _tiles(index, block_rows)
    candidate_keys = _search(
        entries,
        layouts,
        _candidate_entry_keys,
        entries.select(_ENTRY_KEY).schema.toNullable().toDDL(),
    )
    candidate_entries = join_lookup(
        materialize(candidate_keys),
        index.select("id", "copies", "clique", "pivots", "embedding"),
        "id",
        "inner",
    )
    return _search(
        candidate_entries,
        layouts,
        partial(_verified_links, threshold=threshold),
        "id long, links long, reaches long",
    )


def _find_clique_links(index: DataFrame) -> DataFrame:
    members = index.filter("clique >= 0").select("dimension", "clique", "id", "copies")
    cliques = members.groupBy("dimension", "clique").agg(
        F.sum("copies").alias("size"), F.min("id").alias("reaches")
    )
    return join_lookup(members, cliques, ["dimension", "clique"]).selectExpr(
        "id", "size - copies AS links", "reaches"
    )


def _with_indexed_id(
    valid_vectors: DataFrame, distinct_vectors: DataFrame
) -> DataFrame:
    """Map each ``vec_id`` to the ``id`` and ``copies`` of its indexed vector. Only exact duplicates need a lookup."""
    duplicates = materialize(
        distinct_vectors.filter("copies > 1").select("embedding", "id", "copies")
    )
    joined = join_lookup(valid_vectors, duplicates, "embedding")
    return joined.selectExpr(
        "vec_id", "coalesce(id, bigint(vec_id)) AS id", "coalesce(copies, 1) AS copies"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    centre_sample: int = CENTRE_SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the lowest connected id) and a ``kept`` flag for each ``vec_id``.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives. Recall is about 98% at the threshold and higher for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Rows with the same id are deduplicated, keeping the greatest vector.
    Rows with a null id produce one unlinked row. Vectors of any dimension are compared in full, other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    vectors = materialize(
        embeddings.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
    valid_vectors = vectors.filter(_VALID_VECTOR_FILTER)
    deduplicated = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").cast("long").alias("id"), count("*").alias("copies")
    )
    distinct_vectors = materialize(
        deduplicated.withColumn("dimension", size("embedding"))
    )
    dimension_counts = distinct_vectors.groupBy("dimension").count().collect()
    layouts = {
        dimension: pivots.plan_layout(num_vectors, dimension, threshold)
        for dimension, num_vectors in dimension_counts
    }
    index = _build_index(distinct_vectors, layouts, threshold, centre_sample)

    links = materialize(
        _find_posting_list_links(index, layouts, threshold, block_rows).unionByName(
            _find_clique_links(index)
        )
    )
    edges = links.filter("id != reaches").selectExpr(
        "greatest(id, reaches) AS high", "least(id, reaches) AS low"
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components(edges).toDF("id", "root"), "id", "left"
    )
    valid_results = join_lookup(
        _with_indexed_id(valid_vectors, distinct_vectors), components, "id"
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
    )
    invalid_results = vectors.filter(
        f"({_VALID_VECTOR_FILTER}) IS NOT TRUE"
    ).selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
