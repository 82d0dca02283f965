"""Tests for pivot-index deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtform.llm import embedding_dedup, pivots, queries
from courtform.llm.embedding_dedup import find_near_duplicate_vectors
from courtform.session import clone_session
from tests.checks import assert_same_rows, collect_rows
from tests.llm.samples import components


def _make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, "int64")
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "id": ids,
        "copies": ids,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def _reference_dedup(vectors: np.ndarray) -> list[dict]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        {
            "vec_id": vec_id,
            "n_links": int(adjacency[vec_id].sum()) - 1,
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in roots.items()
    ]


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    base, orthogonal = np.random.default_rng(5).standard_normal((2, 600, 64))
    base = pivots.l2_normalize(base)
    orthogonal = pivots.l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(600) < 400, 0.9001, 0.8999)[:, None]
    vectors = np.concatenate(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )

    actual = {
        row["vec_id"]: row["n_links"]
        for row in collect_rows(
            find_near_duplicate_vectors(_make_embeddings_df(spark, vectors))
        )
    }
    expected = {row["vec_id"]: row["n_links"] for row in _reference_dedup(vectors)}
    assert all(actual[vec_id] <= expected[vec_id] for vec_id in expected)
    assert sum(actual.values()) >= 0.95 * sum(expected.values()) > 0


def _measure_recall(layout: pivots.IndexLayout, cosine: float) -> float:
    """Return the index's recall on pairs that were not used to plan its layout."""
    pivot_vectors = pivots.generate_pivots(layout)
    pairs = pivots.sample_pairs_at_cosine(cosine, layout.dimension, 1500, seed=11)
    left, right = (
        pivots.compute_signatures(side, pivot_vectors, layout) for side in pairs
    )
    shares_list = (
        pivots.posting_list_keys(left, layout.depth)
        == pivots.posting_list_keys(right, layout.depth)
    ).any(axis=1)
    return (
        shares_list
        & (
            pivots.count_shared_pivots(pivots.summary(left), pivots.summary(right))
            >= layout.min_shared
        )
    ).mean()


@pytest.mark.parametrize(
    ("vectors", "dimension"),
    [(10**6, 2), (10**6, 4), (10**6, 64), (10**9, 64), (10**5, 768)],
)
def test_layout_maintains_recall_for_large_tables(vectors, dimension):
    assert _measure_recall(pivots.plan_layout(vectors, dimension, 0.9), 0.9) > 0.94


@pytest.mark.parametrize("cosine", [0.1, 0.6, 0.99, 1.0])
def test_layout_maintains_recall_across_thresholds(cosine):
    assert _measure_recall(pivots.plan_layout(10**5, 64, cosine), cosine) > 0.94


def test_index_entries_and_comparisons_scale_near_linearly():
    sizes, costs = [3_000, 30_000, 300_000], []
    for size in sizes:
        layout = pivots.plan_layout(size, 64, 0.9)
        vectors = np.random.default_rng(3).standard_normal((size, 64))
        keys = pivots.posting_list_keys(
            pivots.compute_signatures(vectors, pivots.generate_pivots(layout), layout),
            layout.depth,
        )
        lengths = np.unique(keys, return_counts=True)[1]
        costs.append([lengths.sum(), (lengths * (lengths - 1) // 2).sum()])
    assert np.diff(np.log10(costs), axis=0).max() <= 1.3


def test_links_match_reference_index_with_small_tiles_and_batches(spark):
    rng = np.random.default_rng(4)
    vectors = pivots.l2_normalize(
        np.repeat(rng.standard_normal((6, 24)), 50, axis=0)
        + 0.33 * rng.standard_normal((300, 24))
    )
    layout = pivots.plan_layout(300, 24, 0.9)
    ranked_pivots = np.argsort(
        -(vectors @ pivots.generate_pivots(layout).T).reshape(300, layout.sets, -1)
    ).tolist()

    def is_retrieved(left_id: int, right_id: int) -> bool:
        rankings = list(zip(ranked_pivots[left_id], ranked_pivots[right_id]))
        top_k = pivots.SIGNATURE_PIVOTS_PER_SET
        num_shared = sum(
            len(set(left[:top_k]) & set(right[:top_k]))
            for left, right in rankings[: pivots.SUMMARY_SETS]
        )
        shares_list = any(
            set(left[: layout.depth]) == set(right[: layout.depth])
            for left, right in rankings
        )
        return left_id != right_id and shares_list and num_shared >= layout.min_shared

    links = [
        pair
        for pair in np.argwhere(vectors @ vectors.T >= 0.9).tolist()
        if is_retrieved(*pair)
    ]
    link_counts = np.bincount([vec_id for vec_id, _ in links], minlength=300)
    roots = components(range(300), links)
    small_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    )
    actual = collect_rows(
        find_near_duplicate_vectors(
            _make_embeddings_df(small_batch_session, vectors),
            centre_sample=1,
            block_rows=9,
        )
    )
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in actual} == {
        vec_id: (link_counts[vec_id], root) for vec_id, root in roots.items()
    }


def _entries_with_a_candidate(vectors: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(id, list)`` entries that have a candidate, comparing all summaries within each posting list."""
    layout = pivots.plan_layout(*vectors.shape, 0.9)
    signatures = pivots.compute_signatures(
        pivots.l2_normalize(vectors), pivots.generate_pivots(layout), layout
    )
    keys = pivots.posting_list_keys(signatures, layout.depth)
    summaries = pivots.summary(signatures)
    entries = []
    for set_index, set_keys in enumerate(keys.T.copy()):
        for key in np.unique(set_keys).tolist():
            members = np.flatnonzero(set_keys == key)
            multi_hot = (
                np.eye(layout.set_size)[summaries[members]]
                .sum(axis=1)
                .reshape(len(members), -1)
            )
            earlier_keys = keys[members, : min(set_index, pivots.SUMMARY_SETS)]
            is_new_pair = (earlier_keys[:, None] != earlier_keys).all(axis=2) & ~np.eye(
                len(members), dtype=bool
            )
            has_candidate = (
                is_new_pair & (multi_hot @ multi_hot.T >= layout.min_shared)
            ).any(axis=1)
            entries += [(vec_id, key) for vec_id in members[has_candidate].tolist()]
    return sorted(entries)


def test_query_shuffles_vectors_only_to_posting_lists_with_candidates(
    spark, tmp_path, monkeypatch
):
    unrelated = np.random.default_rng(6).standard_normal((19_000, 64))
    vectors = np.concatenate(
        [*pivots.sample_pairs_at_cosine(0.91, 64, 500, seed=7), unrelated]
    ).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(20_000), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )

    search_inputs = []
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda df, *args: search_inputs.append(df) or original_search(df, *args),
    )
    actual = collect_rows(queries.embedding_duplicates(spark, str(tmp_path)))
    linked_rows = [row for row in actual if row["n_links"]]
    assert len(actual) == 20_000 and len(linked_rows) >= 950
    assert all(
        (row["n_links"], row["component_id"]) == (1, row["vec_id"] % 500)
        for row in linked_rows
    )
    assert "embedding" not in search_inputs[0].columns
    assert sorted(
        search_inputs[1].select("id", "list").collect()
    ) == _entries_with_a_candidate(vectors)


def test_handles_high_dimensional_vectors(spark):
    vectors = np.concatenate(
        [
            *pivots.sample_pairs_at_cosine(0.99, 20_000, 2),
            *pivots.sample_pairs_at_cosine(0.85, 20_000, 2, seed=1),
        ]
    )
    assert_same_rows(
        find_near_duplicate_vectors(_make_embeddings_df(spark, vectors)),
        _reference_dedup(vectors),
    )


def test_link_counts_are_exact_for_large_duplicate_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((2, 32))
    noise_scales = np.repeat([0.0, 0.03, 0.2], [100, 400, 150])[:, None]
    vectors = np.concatenate(
        [
            centres[0] + noise_scales * rng.standard_normal((650, 32)),
            rng.standard_normal((300, 32)),
        ]
    )
    vectors = rng.permutation(np.concatenate([vectors, [centres[1]] * 3]))

    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    assert_same_rows(
        find_near_duplicate_vectors(_make_embeddings_df(spark, vectors), block_rows=16),
        _reference_dedup(vectors),
    )
    tile_sizes_df = tile_dfs[0].groupBy("list", "low_block", "high_block").count()
    assert max(row["count"] for row in collect_rows(tile_sizes_df)) < 200


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    extreme = [[1e300, 1e300], [1e-300, 1e-300], [-1.0, -1.0]]
    at_threshold = [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]
    vectors = [*invalid, *extreme, *at_threshold, [2.0], [5.0]]
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(
            spark, [*vectors, [5.0], [2.0]], [*range(len(vectors)), 14, None]
        )
    )
    expected = {vec_id: (0, vec_id) for vec_id in [*range(8), 10, None]} | {
        8: (1, 8),
        9: (1, 8),
        11: (1, 11),
        12: (1, 11),
    }
    expected |= {13: (1, 13), 14: (1, 13)}
    expected_rows = [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (n_links, root) in expected.items()
    ]
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row)) for row in expected_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(_make_embeddings_df(spark, []))) == []
    )
