"""Tests for fuzzy matching against reference edit distance, context and held-out accuracy. The insults are synthetic."""

import math
import random
import re
from functools import cache
from statistics import fmean
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from courtform.llm import abuse_mentions, queries, toxicity
from courtform.llm.fuzzy_lexicon import LexiconTrie, allowed_edits
from courtform.llm.toxicity import ToxicityModel
from tests.checks import read_input_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
)


@cache
def _edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = _edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    costs = [
        substitution_cost,
        _edit_distance(left[1:], right) + 1,
        _edit_distance(left, right[1:]) + 1,
    ]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(_edit_distance(left[2:], right[2:]) + 1)
    return min(costs)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.from_regex("[aé]{1,11}-?", fullmatch=True), max_size=8, unique=True),
    st.lists(st.text("aaééz", min_size=1, max_size=12), min_size=1, max_size=12),
)
def test_trie_finds_nearest_term_within_allowed_edits(terms, words):
    for word, term_index, edits in zip(
        words, *LexiconTrie(terms).nearest(pa.array(words))
    ):
        distances = [
            (
                9 * (not word.startswith(term[:-1]))
                if term.endswith("-")
                else _edit_distance(word, term)
            )
            for term in terms
        ]
        matches = [
            (distance, i)
            for i, distance in enumerate(distances)
            if distance <= allowed_edits(terms[i])
        ]
        assert (edits, term_index) == min(matches, default=(edits, -1))


def _score_texts(spark, model: ToxicityModel, texts: list) -> list[dict]:
    return sorted(
        collect_rows(
            toxicity.score(documents(spark, make_document_rows(texts)), model)
        ),
        key=lambda row: row["doc_id"],
    )


@pytest.mark.parametrize("is_fitted", [False, True])
def test_flags_misspelled_abuse_but_not_quotations(spark, data_dir, is_fitted):
    corpus_df = queries.load(spark, data_dir, "documents")
    model = (
        queries.train_toxicity_model(corpus_df, data_dir)
        if is_fitted
        else ToxicityModel()
    )
    abusive = [
        "Éh, you stupiid ID1OT",
        "what a m0r*n you are",
        "Idoit!",
        "you idiot " * 3000 + generate_text(1, 90_000),
    ]
    benign = [
        'He shouted "you stupid idiot" and was asked to leave.',
        "> you moron\nPlease keep the thread civil.",
        "The word idiot comes from the Greek for a private person.",
        "An idiom about a batch of maroon boron.",
        "A Cretan village",
        "She is not an idiot.",
        "x" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    predictions = _score_texts(spark, model, abusive + benign)
    assert [row["predicted"] for row in predictions] == [1] * len(abusive) + [0] * len(
        benign
    )
    assert all(0 < row["score"] < 1 and row["found"] == "own" for row in predictions)
    spans = [
        (m["start"], m["length"], m["term"], m["edits"])
        for m in predictions[0]["mentions"]
    ]
    assert spans == [(8, 7, "stupid", 1), (16, 5, "idiot", 0)]
    assert _score_texts(spark, ToxicityModel(), []) == []


def _reference_score(line: str, model: ToxicityModel) -> float:
    """Score a single lowercase line by comparing every word with every lexicon term."""
    tokens = list(re.finditer("[a-z]+", line))
    window_size = abuse_mentions.WINDOW_WORDS
    evidence = 0
    directness = 0
    words = [token[0] for token in tokens]
    for i, (word, token) in enumerate(zip(words, tokens)):
        distances = ((_edit_distance(word, term), term) for term in model.lexicon)
        matches = [
            (edits, -model.lexicon[term])
            for edits, term in distances
            if edits <= allowed_edits(term)
        ]
        if not matches or word in model.harmless:
            continue
        is_quoted = line.count('"', 0, token.start()) % 2 and '"' in line[token.end() :]
        context_factor = abuse_mentions.QUOTED_FACTOR if is_quoted else 1
        for kind, (factor, cues) in abuse_mentions.CONTEXT_FACTORS.items():
            window = words[
                max(i - window_size, 0) : (
                    i + window_size + 1 if kind == "addressing" else i
                )
            ]
            context_factor *= factor if set(window) & set(cues.split()) else 1
        edits, negated_weight = min(matches)
        evidence -= negated_weight * abuse_mentions.EDIT_FACTOR**edits * context_factor
        directness = max(directness, min(context_factor, 1))
    evidence_coef, density_coef = model.coefficients
    margin = (
        model.intercept
        + evidence_coef * math.log1p(evidence)
        + density_coef * math.sqrt(evidence / (len(words) + 20))
    )
    return max(
        directness / (1 + math.exp(-margin)), 1 / (1 + math.exp(-model.intercept))
    )


def test_scores_match_brute_force_reference(spark):
    model = ToxicityModel({"idiot": 1.0, "moron": 0.6, "imbecile": 0.8})
    rng = random.Random(1)
    words = (
        'idiot idoit moron mroon imbecil imbeseel idiom boron you said never "'.split()
        + generate_text(1, 25).split()
    )
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(300)]
    predictions = _score_texts(spark, model, lines)
    assert [row["score"] for row in predictions] == pytest.approx(
        [_reference_score(line, model) for line in lines]
    )
    assert 0.2 < fmean(row["predicted"] for row in predictions) < 0.8


def test_fit_learns_new_terms_but_not_benign_near_matches_or_duplicated_text(spark):
    toxic = [
        f"{generate_text(seed, 60)} grunk {generate_text(-seed, 9)} grunk"
        for seed in range(40)
    ]
    toxic += [
        f"grunk grunk {generate_text(0, 300, ['wy', 'xo', 'qi', 'ju'])} {i}"
        for i in range(8)
    ]
    benign = [
        f"{generate_text(seed, 70)} {'trunk ' * (seed % 3)}" for seed in range(100, 400)
    ]
    docs_df = documents(spark, make_document_rows([*toxic, *benign, None]))
    label_expr = f"IF(id = 99, NULL, int(id < {len(toxic)})) AS toxic"
    labels_df = spark.range(400).selectExpr("nullif(id, 399) AS doc_id", label_expr)

    model = toxicity.fit(docs_df, labels_df.union(labels_df))
    assert len(model.lexicon.keys() - ToxicityModel().lexicon.keys()) <= 3
    texts = [
        f"{generate_text(7, 60)} {word} and {word}"
        for word in ("grunk", "gruunk", "trunk", "wyxo")
    ]
    assert [row["predicted"] for row in _score_texts(spark, model, texts)] == [
        1,
        1,
        0,
        0,
    ]
    assert toxicity.fit(docs_df, labels_df.filter("toxic = 0")) == ToxicityModel()


def test_threshold_is_inclusive_and_existing_score_column_is_overwritten(spark):
    docs_df = documents(spark, make_document_rows(["calm"])).selectExpr(
        "*", "'own' AS score"
    )
    scored_row = toxicity.score(docs_df, ToxicityModel(intercept=0.0)).first()
    assert (scored_row.score, scored_row.predicted) == (0.5, 1)
    assert toxicity.drop_toxic(docs_df, ToxicityModel(intercept=0.0)).isEmpty()


def test_fit_reads_texts_once_samples_matched_labels_and_raises_over_word_limit(
    spark, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    suffixes = ["dekilo", "grunk " + "dekil" * 12]
    docs_df = documents(
        spark,
        make_document_rows(
            [f"{generate_text(seed, 30)} {suffixes[seed % 2]}" for seed in range(60)]
        ),
    )
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = toxicity.fit(
        docs_df.withColumn("text", count_reads.asNondeterministic()("text")),
        labels_df,
        max_examples=60,
    )
    assert {"grunk", ("dekil" * 12)[:48] + "-"} <= model.lexicon.keys()
    assert read_count.value == 60
    monkeypatch.setattr(toxicity, "MAX_WORDS", 1)
    with pytest.raises(ValueError, match="use fewer examples"):
        toxicity.fit(docs_df, labels_df)


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    predictions = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert len(predictions) == len(read_input_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in predictions)
    held_out_rows = [row for row in predictions if row["held_out"]]
    assert (
        fmean(
            row["predicted"] for row in held_out_rows if labels.get(row["doc_id"]) == 0
        )
        < 0.03
    )
    assert (
        fmean(
            row["predicted"] for row in held_out_rows if labels.get(row["doc_id"]) == 1
        )
        >= 0.8
    )
