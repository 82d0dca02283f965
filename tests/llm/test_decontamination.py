"""Test window fingerprints, block search and verification against a brute-force Python scan of every offset."""

import random
import re
from collections import Counter
from itertools import combinations, compress, pairwise, product

import numpy as np
import pytest
import xxhash

from courtform.llm import decontamination, queries
from courtform.llm.decontamination import find_contamination
from courtform.llm.window_prints import FINGERPRINT_BITS, WINDOW_SIZES
from tests.checks import assert_same_rows, read_input_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
)


def _make_benchmark_df(spark, items: list):
    values = ", ".join(
        f"({item_id}L, {'NULL' if text is None else repr(text)})"
        for item_id, text in items
    )
    return spark.sql(
        f"SELECT item_id, string(text), 0 AS words FROM VALUES {values} AS items(item_id, text)"
    )


def _shingles(words: list[str]) -> set:
    return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}


def _hash_bits(words: list[str]) -> np.ndarray:
    hashes = [
        xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42))
        for first, second in pairwise(words)
    ]
    return np.array(
        [[value >> bit & 1 for bit in range(FINGERPRINT_BITS)] for value in hashes]
    )


def _core_word_range(weights: list[int]) -> range:
    """Return the word range shared by all contiguous shingle spans with at least 80% of the total weight."""
    spans = [
        span
        for span in combinations(range(len(weights) + 1), 2)
        if sum(weights[slice(*span)]) / sum(weights) >= 0.8
    ]
    return range(max(start for start, _ in spans), min(end for _, end in spans) + 4)


def _min_window_distance(
    text: np.ndarray, item: np.ndarray, offset: int, core: range
) -> int:
    """Return the minimum Hamming distance between the SimHash fingerprints of aligned item and text windows."""

    def hamming_distance(pos: int, size: int) -> int:
        return int(
            (
                (2 * item[pos : pos + size].sum(0) > size)
                != (2 * text[offset + pos :][:size].sum(0) > size)
            ).sum()
        )

    phase = -offset % 4
    size = max(size for size in WINDOW_SIZES if phase + size <= len(item))
    starts = range(phase, len(item) - size + 1, 4)
    core_start = next(pos for pos in core if pos % 4 == phase)
    core_distance = hamming_distance(
        core_start, max(size for size in WINDOW_SIZES if core_start + size in core)
    )
    return min(
        core_distance if core_distance <= 3 else FINGERPRINT_BITS,
        *(hamming_distance(pos, size) for pos in [*starts[::16], starts[-1]]),
    )


@pytest.mark.parametrize(
    "max_rows", [100_000, 10_000, 2_000], ids=["wide index", "halfway", "wide lookups"]
)
def test_verifies_all_candidates_within_radius_in_one_pass(
    spark, written_plans, max_rows
):
    rng = random.Random(1)
    preamble = generate_text(99, 12)
    items = [generate_text(size, size).split() for size in (5, 14, 30, 47, 64, 150)]
    items += [f"{preamble} {generate_text(-seed, 20)}".split() for seed in (1, 2, 3)]
    texts = []
    for seed, (item, num_edits) in enumerate(product(items, (0, 0, 1, 1, 1, 2, 5))):
        edit_positions = set(rng.sample(range(len(item)), num_edits))
        edited_item = [
            "x" if pos in edit_positions else word for pos, word in enumerate(item)
        ]
        texts.append(
            [
                *generate_text(1000 + seed, 40 + seed % 4).split(),
                *edited_item,
                *generate_text(2000 + seed, 40).split(),
            ]
        )

    shingle_counts = Counter(shingle for item in items for shingle in _shingles(item))
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        weights = {
            shingle: -(-1_000_000 // shingle_counts[shingle])
            for shingle in _shingles(item)
        }
        offsets = (
            range(len(text) - len(item) + 1) if weights.keys() & _shingles(text) else ()
        )
        overlaps = [
            sum(
                weights.get(shingle, 0)
                for shingle in _shingles(text[offset:][: len(item)])
            )
            for offset in offsets
        ]
        scored_offsets = [
            (-overlap / sum(weights.values()), offset)
            for offset, overlap in enumerate(overlaps)
        ]
        core = offsets and _core_word_range(
            [weights[tuple(item[pos : pos + 5])] for pos in range(len(item) - 4)]
        )
        matches = [
            (
                neg_score,
                pos,
                _min_window_distance(_hash_bits(text), _hash_bits(item), pos, core),
            )
            for neg_score, pos in scored_offsets
            if neg_score <= -0.8
        ]
        for neg_score, offset, distance in sorted(
            candidate for candidate in matches if candidate[2] <= decontamination.RADIUS
        )[:1]:
            expected.append((doc_id, item_id, -neg_score, offset, len(item), distance))

    benchmark_df = _make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    docs_df = documents(spark, make_document_rows(list(map(" ".join, texts))))
    matches = find_contamination(docs_df, benchmark_df, max_broadcast_rows=max_rows)
    assert sum("item_print" in plan for plan in written_plans) == 1
    assert_same_rows(
        matches, [dict(zip(matches.columns, values)) for values in expected]
    )
    assert sum(0.8 <= values[2] < 1 for values in expected) > 10
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_recall_per_leak_type_against_exact_shingle_containment(spark, record_property):
    rng = random.Random(5)

    def generate_cjk_chars(size: int) -> list[str]:
        return [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(size)]

    def generate_leak(leak_type: str, seed: int) -> tuple[list[str], list[str]]:
        item = generate_text(
            seed, 4 if leak_type == "short" else rng.randint(14, 120)
        ).split()
        padding = generate_text(9999 + seed, 9).split()
        num_dropped = (len(item) - 4) // 5
        pos = rng.randrange(len(item))
        if leak_type == "unspaced":
            item = generate_cjk_chars(len(item))
            padding = generate_cjk_chars(9)
        truncated = {
            "start": item[: len(item) - num_dropped],
            "end": item[num_dropped:],
            "middle": item[num_dropped // 2 :][: len(item) - num_dropped],
        }
        edited = {
            "replaced": [*item[:pos], "x", *item[pos + 1 :]],
            "deleted": item[:pos] + item[pos + 1 :],
        }
        return item, truncated.get(leak_type) or [
            *padding[seed % 4 :],
            *edited.get(leak_type, item),
            *padding,
        ]

    leak_types = [
        "short",
        "unspaced",
        "start",
        "end",
        "middle",
        "replaced",
        "deleted",
    ] * 60
    leaks = [
        generate_leak(leak_type, seed) for seed, leak_type in enumerate(leak_types)
    ]
    separators = ["" if leak_type == "unspaced" else " " for leak_type in leak_types]
    items, texts = (
        list(map(str.join, separators, word_lists)) for word_lists in zip(*leaks)
    )
    benchmark_df = documents(spark, make_document_rows(items)).selectExpr(
        "doc_id AS item_id", "text"
    )
    matches_df = find_contamination(
        documents(spark, make_document_rows(texts)), benchmark_df
    ).where("doc_id = item_id")
    detected_counts = Counter(
        leak_types[row["doc_id"]] for row in collect_rows(matches_df)
    )
    is_similar = [
        5 * len(_shingles(item) & _shingles(text)) >= 4 * len(_shingles(item))
        for item, text in leaks
    ]
    expected_counts = Counter(compress(leak_types, is_similar))
    record_property(
        "recall",
        {
            leak_type: (detected_counts[leak_type], count)
            for leak_type, count in expected_counts.items()
        },
    )
    assert all(
        detected_counts[leak_type] == expected_counts[leak_type] == 60
        for leak_type in leak_types[:5]
    )
    assert all(
        detected_counts[leak_type] >= 0.9 * expected_counts[leak_type] > 30
        for leak_type in leak_types[5:7]
    )


@pytest.mark.parametrize("radius", range(12))
def test_block_radii_cover_all_bit_error_distributions_within_radius(radius):
    radii = decontamination.block_radii(radius)
    distributions = (
        distances
        for distances in product(range(radius + 1), repeat=4)
        if sum(distances) <= radius
    )
    assert all(
        any(distance <= limit for distance, limit in zip(distances, radii))
        for distances in distributions
    )


def test_handles_edge_case_rows_and_multi_pass_benchmark(spark, written_plans):
    item_a = generate_text(1, 12)
    item_b = generate_text(2, 12)
    benchmark_df = _make_benchmark_df(
        spark,
        [(1, item_a), (1, item_a), (2, item_b), (3, None), (4, ""), (5, "Who won?")],
    )
    reformatted_item = item_b.upper().replace(" ", ",  ")
    texts = [
        f"{item_a} {item_a}",
        f"{generate_text(3, 60_000)}\n{reformatted_item}",
        "who, who won",
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        make_document_rows(texts)
        + make_document_rows(texts[:1])
        + [{"doc_id": None, "text": item_b}]
    )
    matches = collect_rows(
        find_contamination(documents(spark, rows), benchmark_df, max_broadcast_rows=100)
    )
    match_locations = sorted(
        (row["item_id"], row["first_word"], row["doc_id"]) for row in matches
    )
    assert match_locations == [(1, 0, 0), (2, 0, None), (2, 60_000, 1), (5, 1, 2)]
    assert sum("item_print" in plan for plan in written_plans) > 1
    with pytest.raises(ValueError, match="One benchmark item alone"):
        find_contamination(documents(spark, rows), benchmark_df, max_broadcast_rows=50)


def test_large_benchmark_runs_in_one_pass(spark, written_plans):
    items = [generate_text(seed, 20) for seed in range(30_000)]
    benchmark_df = documents(spark, make_document_rows(items)).selectExpr(
        "doc_id AS item_id", "text"
    )
    texts = [
        f"{generate_text(-1, 9)} {items[7]}",
        generate_text(-40_000, 200),
        f"{items[29_999]} {generate_text(-2, 9)}",
    ]
    matches = collect_rows(
        find_contamination(documents(spark, make_document_rows(texts)), benchmark_df)
    )
    assert sorted(
        (row["doc_id"], row["item_id"], row["first_word"]) for row in matches
    ) == [(0, 7, 9), (2, 29_999, 0)]
    assert sum("item_print" in plan for plan in written_plans) == 1


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        collect_rows(
            find_contamination(
                documents(spark, []),
                _make_benchmark_df(spark, [(1, generate_text(1, 6)), (2, "a")]),
            )
        )
        == []
    )
    empty_benchmark_df = _make_benchmark_df(spark, [(1, None)]).limit(0)
    assert (
        collect_rows(
            find_contamination(
                documents(spark, make_document_rows(["a b"])), empty_benchmark_df
            )
        )
        == []
    )


def test_finds_all_verbatim_leaks_without_false_positives(spark, data_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", (row["text"] or "").lower()), ""])

    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_input_rows(data_dir, "documents")
    }
    items = {
        row["item_id"]: normalize_text(row)
        for row in read_input_rows(data_dir, "benchmark")
    }
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in product(texts, items)
        if items[item_id] in texts[doc_id]
    }
    matches = collect_rows(queries.benchmark_leaks(spark, data_dir))
    assert (
        expected
        and {
            (row["doc_id"], row["item_id"]) for row in matches if row["similarity"] == 1
        }
        == expected
    )
