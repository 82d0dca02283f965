"""Tests for SimHash fingerprints and duplicate clusters against a brute-force pairwise Python reference."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from courtform.llm import hamming, queries, simhash
from courtform.llm.hamming import Partition
from tests.checks import assert_same_rows, read_input_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_text,
    make_document_rows,
)


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_duplicate_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ),
    )


def _reference_dedup(rows: list[dict]) -> list[dict]:
    fingerprints = {row["doc_id"]: _fingerprint(row["text"]) for row in rows}
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in _find_duplicate_components(fingerprints, 2).items()
    ]


def test_matches_reference_on_full_corpus(spark, data_dir):
    assert_same_rows(
        queries.simhash_duplicates(spark, data_dir),
        _reference_dedup(read_input_rows(data_dir, "documents")),
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            "a tie of two",
            "A  TIE\nof two",
            long_text,
            f"{long_text} more",
            "x " * 70_000,
        ],
        -3,
    )
    result_df = simhash.find_near_duplicates(
        documents(spark, [*rows, rows[-4], {"doc_id": None, "text": "x"}])
    )
    null_id_row = {
        "doc_id": None,
        "fingerprint": f"{_fingerprint('x'):016x}",
        "component_id": 2,
        "kept": False,
    }
    assert_same_rows(result_df, [*_reference_dedup(rows), null_id_row])
    assert collect_rows(simhash.find_near_duplicates(documents(spark, []))) == []


def test_dedup_keeps_all_rows_of_retained_id_and_unique_null_id_rows(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (None, unique_text),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(map(tuple, deduplicated_df.select("doc_id", "text").collect())) == {
        (1, duplicate_text): 2,
        (None, unique_text): 1,
    }
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("radius", "partitions"),
    [
        (2, None),
        (3, None),
        (2, [Partition(tuple(range(40, 64)), 1), Partition(tuple(range(9)), 0)]),
    ],
)
def test_connected_components_match_brute_force(spark, radius, partitions):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 18)
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 6)) for _ in range(500)
    }
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {
            value := value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for num_flips in (1, 2, 3, 4, 2)
        }
    fingerprints = dict(enumerate(values))
    table = pa.table(
        {
            "id": list(fingerprints),
            "fingerprint": np.array(list(values), np.uint64).view(np.int64),
        }
    )

    links = collect_rows(
        hamming.links(spark.createDataFrame(table).coalesce(2), radius, partitions)
    )
    assert all(
        (fingerprints[link["high"]] ^ fingerprints[link["low"]]).bit_count() <= radius
        for link in links
    )
    assert components(
        fingerprints, (link.values() for link in links)
    ) == _find_duplicate_components(fingerprints, radius)


def test_correlated_bits_share_a_partition():
    correlations = np.array(
        [
            [0.9 if (row - column) % 3 == 0 else 0.1 for column in range(9)]
            for row in range(9)
        ]
    )
    assert sorted(map(sorted, hamming.group_correlated_bits(correlations, 3))) == [
        [0, 3, 6],
        [1, 4, 7],
        [2, 5, 8],
    ]


def test_threshold_allocation_minimizes_cost_with_full_recall():
    assert hamming.allocate_thresholds(
        [[900, 990, 999], [1, 5, 70], [2, 9, 80]], 2
    ) == (7, [-1, 1, 0])
    costs = np.random.default_rng(1).random((4, 6)).cumsum(axis=1).tolist()
    allocations = [
        allocation
        for allocation in product(range(-1, 6), repeat=4)
        if sum(allocation) == 5 - 4 + 1
    ]
    optimal = min(
        allocations,
        key=lambda allocation: sum(
            partition_costs[t]
            for partition_costs, t in zip(costs, allocation)
            if t >= 0
        ),
    )
    assert hamming.allocate_thresholds(costs, 5)[1] == list(optimal)
