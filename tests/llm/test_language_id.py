"""Tests for the forward algorithm against brute-force segmentation, and for held-out language ID accuracy."""

import math
from collections import Counter
from statistics import fmean
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtform.llm import language_id, queries
from courtform.llm.lattice import Lattice, ChunkedLattice, build_piece_trie
from tests.checks import read_input_rows, collect_rows
from tests.llm.samples import documents, generate_text, make_document_rows

VOCABULARY = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bb",
]
SYLLABLES_BY_LANGUAGE = {"north": ["ab", "ba", "bb"], "south": ["ko", "ok", "ö"]}


def _segmentations(word: bytes) -> list[list[int]]:
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY)
        if word.startswith(piece)
        for rest in _segmentations(word[len(piece) :])
    ] or [[]]


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    words = [b"a", b"ababab", b"bbb", b"xaba", b"a"]
    piece_probs = np.random.default_rng(1).random(len(VOCABULARY))
    edges, terminals = build_piece_trie(VOCABULARY)
    lattice = Lattice.of(pa.array(words), pd.Index(edges), terminals)
    weights = np.log(piece_probs)[lattice.piece]

    likelihoods, piece_counts = [], Counter()
    for word in words:
        segmentations = [
            (piece_ids, math.prod(piece_probs[piece_ids]))
            for piece_ids in _segmentations(b" " + word)
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            for piece_id in piece_ids:
                piece_counts[piece_id] += prob / likelihoods[-1]
    assert np.exp(lattice.log_likelihoods(weights)) == pytest.approx(likelihoods)
    expected = [piece_counts[piece_id] for piece_id in range(len(VOCABULARY))]
    assert np.bincount(
        lattice.piece, lattice.posteriors(weights), len(VOCABULARY)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("stretch_bytes", [1, 3, 5, 16])
def test_chunked_lattice_matches_full_lattice(monkeypatch, stretch_bytes):
    monkeypatch.setattr("courtform.llm.lattice.STRETCH_BYTES", stretch_bytes)
    word = b"abababbbabaxababaabbabababababa"
    log_probs = np.log(np.random.default_rng(2).random((len(VOCABULARY), 2)))
    edges, terminals = build_piece_trie(VOCABULARY)
    full = Lattice.of(pa.array([word]), pd.Index(edges), terminals)
    chunked = ChunkedLattice(word, pd.Index(edges), terminals, 5)
    assert chunked.log_likelihood(log_probs) == pytest.approx(
        full.log_likelihoods(log_probs[full.piece])[0]
    )
    expected_counts = np.bincount(
        full.piece, full.posteriors(log_probs[full.piece, 0]), len(VOCABULARY)
    )
    assert chunked.expected_uses(log_probs[:, 0]) == pytest.approx(expected_counts)


def test_score_matches_exact_posterior_for_very_long_word(spark):
    long_word = "abab" * 1500
    train_rows = make_document_rows(
        [f"{long_word} ab"], lang="north"
    ) + make_document_rows([f"{long_word} ba bb"], lang="south")
    model = language_id.fit(documents(spark, train_rows), VOCABULARY, iterations=1)

    def log_likelihoods(word: bytes) -> np.ndarray:
        forward = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - 5, 0), end)
                if word[start:end] in VOCABULARY
            ]
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[i] + model.log_pieces[VOCABULARY.index(word[i:end])]
                        for i in starts
                    ]
                )
            )
        return forward[-1]

    log_odds = np.diff(
        sum(log_likelihoods(f" {word}".encode()) for word in (long_word, "ab"))
    )[0]
    docs_df = documents(spark, make_document_rows([f"{long_word}, AB"])).selectExpr(
        "*", "'own' AS score"
    )
    assert (
        0.999
        > language_id.identify_language(docs_df, model).first().score
        == pytest.approx(1 / (1 + math.exp(-abs(log_odds))))
    )


def test_handles_edge_case_long_and_duplicate_texts(spark):
    train_rows = [
        row
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for row in make_document_rows(
            [generate_text(1, 200, syllables), None], lang=lang
        )
    ]
    train_rows += make_document_rows(
        [generate_text(1, 200, SYLLABLES_BY_LANGUAGE["south"]), ""], lang="twin"
    ) + make_document_rows(["unlabelled"])
    model = language_id.fit(documents(spark, train_rows), VOCABULARY, iterations=2)
    assert np.exp(model.log_pieces).sum(axis=0) == pytest.approx([1, 1, 1])

    mostly_north = f"{generate_text(2, 20_000, SYLLABLES_BY_LANGUAGE['south'])} {generate_text(3, 80_000, SYLLABLES_BY_LANGUAGE['north'])}"
    long_word = "ko" * 3000 + "ab" * 100_000
    rows = make_document_rows(
        [None, "", "12 !? €", "ABBA", mostly_north, long_word, "KÖOK", "KÖOK"],
        lang="south",
    )
    predictions = sorted(
        collect_rows(language_id.identify_language(documents(spark, rows), model)),
        key=lambda row: row["doc_id"],
    )
    assert [row["lang_pred"] for row in predictions] == ["und"] * 3 + ["north"] * 3 + [
        "south"
    ] * 2
    assert [row["score"] for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 0.5, 0.5], abs=1e-3
    )
    assert (
        collect_rows(language_id.identify_language(documents(spark, []), model)) == []
    )


def test_predicts_undetermined_without_training_data(spark):
    model = language_id.fit(documents(spark, []), VOCABULARY)
    assert (
        language_id.identify_language(
            documents(spark, make_document_rows(["abba"])), model
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_input_rows(data_dir, "documents")}
    predictions = [
        row | docs_by_id[row["doc_id"]]
        for row in collect_rows(queries.document_languages(spark, data_dir))
    ]
    assert len(predictions) == len(docs_by_id)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row["held_out"] and row["lang"] and row["text"]
    ]
    assert fmean(row["lang_pred"] == row["lang"] for row in held_out_rows) > 0.97
