"""Tests for secret candidate extraction, features and false-positive filtering. All credentials here are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from itertools import groupby, pairwise, product, takewhile
from statistics import fmean

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from courtform.llm import queries, secret_scan
from tests.checks import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
    write_corpus,
)

# Only the first kind is a secret. Each of the others differs from it in one feature group.
EXAMPLE_KINDS = (
    "secret",
    "other neighbours",
    "other path",
    "made of words",
    "no transitions",
)


def _make_example(number: int) -> dict:
    rng = random.Random(number)
    kind = EXAMPLE_KINDS[number % len(EXAMPLE_KINDS)]
    value = {
        "made of words": generate_text(number, 20).replace(" ", "")[:28],
        "no transitions": "x" * 28,
    }.get(kind, "".join(rng.choices(string.ascii_lowercase + "0123", k=28)))
    name = "checksum" if kind == "other neighbours" else rng.choice(["token", "apiKey"])
    source = "tests/app.cfg" if kind == "other path" else "deploy/app.cfg"
    return {
        "doc_id": number,
        "text": f"{generate_text(number, 30)} {name} = '{value}' {generate_text(-number, 9)}",
        "source": source,
    }


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(spark, [_make_example(doc_id) for doc_id in range(600)])
    labelled_df = secret_scan.extract_candidates(docs_df).withColumn(
        "is_secret", col("document.doc_id") % len(EXAMPLE_KINDS) == 0
    )
    return secret_scan.fit(
        labelled_df, secret_scan.build_corpus_dictionary(docs_df), trees=15
    )


def test_filters_held_out_false_positives_without_python_udfs(
    spark, classifier, written_plans
):
    docs_df = documents(spark, [_make_example(doc_id) for doc_id in range(1000, 1250)])
    findings_df = secret_scan.scan_secrets(docs_df, classifier)
    flagged_ids = {row["doc_id"] for row in collect_rows(findings_df)}
    flag_rates = [
        fmean(
            doc_id in flagged_ids
            for doc_id in range(1000 + kind, 1250, len(EXAMPLE_KINDS))
        )
        for kind in range(len(EXAMPLE_KINDS))
    ]
    assert flag_rates[0] >= 0.9 and max(flag_rates[1:]) <= 0.1
    plans = [
        *written_plans,
        findings_df._jdf.queryExecution().executedPlan().toString(),
    ]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def _reference_candidates(text: str) -> list[tuple[int, int, int]]:
    """Return (match start, value start, value end) for each assignment or long token, using a sequential scan."""
    spans, pos = [], 0
    while pos < len(text):
        if text[pos] in "=:":
            start = len(text) - len(text[pos + 1 :].lstrip(" ").removeprefix("'"))
            length = len(list(takewhile(lambda char: char not in " ',;", text[start:])))
        else:
            start = pos
            length = len(
                list(
                    takewhile(lambda char: char.isalnum() or char in "+/_-", text[pos:])
                )
            )
        if length >= (20 if start == pos else 1):
            spans.append((pos, start, start + length))
        pos = max(start + length, pos + 1)
    return spans


def _reference_features(value: str, dictionary: set[str]) -> list[float]:
    num_transitions = max(len(value) - 1, 1)
    spans = product(range(len(value) + 1), repeat=2)
    char_class_runs = groupby(
        value, lambda char: (char.islower(), char.isupper(), char.isdigit())
    )
    covered_positions = {
        pos
        for start, end in spans
        if value[start:end].lower() in dictionary
        for pos in range(start, end)
    }
    return [
        len(value),
        (len(list(char_class_runs)) - 1) / num_transitions,
        sum(abs(ord(left) - ord(right)) <= 1 for left, right in pairwise(value))
        / num_transitions,
        fmean(char.isdigit() for char in value),
        len(set(value)) / min(len(value), 64),
        float(value.startswith("ghp_")),
        len(covered_positions) / len(value),
    ]


def _reference_context_tokens(text: str, prefix: str) -> list[str]:
    return [
        f"{prefix} {token.lower()}"
        for token in re.findall("[A-Z]*[a-z]+|[A-Z]+|[=:@]", text)
    ]


def test_offsets_and_scores_match_reference_scan(spark, classifier):
    suffixes = [
        "",
        " ghp_" + "Made0Up" * 5,
        " port: 8, userName=madeUp42; end",
        " " + "a" * 19,
        " " + "Ab-1" * 5,
    ]
    rows = [_make_example(doc_id) for doc_id in range(2000, 2025)]
    rows = [
        row | {"text": row["text"] + suffixes[i // len(EXAMPLE_KINDS)]}
        for i, row in enumerate(rows)
    ]
    doc_freqs = Counter(
        word
        for doc_id in range(600)
        for word in set(re.findall("[a-z0-9]+", _make_example(doc_id)["text"].lower()))
    )
    dictionary = {
        word
        for word, count in doc_freqs.items()
        if count > 1 and word.isalpha() and 3 <= len(word) <= 12
    }
    (hashing_tf, _, forest), expected = classifier.forest.stages, {}

    for row in rows:
        text = row["text"]
        spans = [(0, 0, 0), *_reference_candidates(text), (len(text),) * 3]
        for (*_, prev_end), (_, start, end), (next_start, *_) in zip(
            spans, spans[1:], spans[2:]
        ):
            context_tokens = (
                _reference_context_tokens(text[prev_end:start], "before")[-3:]
                + _reference_context_tokens(text[end:next_start], "after")[:3]
            )
            active_indices = {
                hashing_tf.indexOf(token)
                for token in context_tokens
                + _reference_context_tokens(row["source"], "path")
            }
            context_features = [
                float(i in active_indices) for i in range(hashing_tf.getNumFeatures())
            ]
            features = Vectors.dense(
                _reference_features(text[start:end], dictionary) + context_features
            )
            expected[row["doc_id"], start, end] = forest.predictProbability(features)[1]

    findings = collect_rows(
        secret_scan.scan_secrets(documents(spark, rows), classifier, threshold=0)
    )
    assert {
        (row["doc_id"], row["start"], row["end"]): row["score"] for row in findings
    } == pytest.approx(expected)


def test_scans_full_corpus_with_model_trained_on_half(spark, tmp_path):
    rows = [_make_example(doc_id) for doc_id in range(800)]
    candidates_df = secret_scan.extract_candidates(documents(spark, rows[:400]))
    labelled_df = candidates_df.withColumn(
        "is_secret", col("document.doc_id") % len(EXAMPLE_KINDS) == 0
    )
    findings = collect_rows(
        queries.leaked_secrets(spark, write_corpus(tmp_path, rows, {}, []), labelled_df)
    )
    expected = {
        (row["doc_id"], *re.search("'(.*)'", row["text"]).span(1))
        for row in rows[:: len(EXAMPLE_KINDS)]
    }
    misclassified = expected ^ {
        (row["doc_id"], row["start"], row["end"]) for row in findings
    }
    assert len(misclassified) <= 0.1 * len(expected)


def test_candidates_have_exact_offsets(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = [
        "made-up",
        "not!real9",
        "#",
        "AKIA" + "Z" * 16,
        private_key,
        *(f"{number:025}" for number in range(40)),
    ]
    text = f"\U0001f3beé ftp://me:{values[0]}@host, pw:  \"{values[1]}\"; short={' '.join(values[2:])}"
    candidates = sorted(
        collect_rows(
            secret_scan.extract_candidates(documents(spark, make_document_rows([text])))
        ),
        key=lambda row: row["start"],
    )
    assert [(row["start"], row["value"]) for row in candidates] == [
        (text.index(value), value) for value in values
    ]
    assert candidates[1]["before"].endswith('pw:  "') and candidates[1][
        "after"
    ].startswith('"; short')


def test_extracts_candidates_and_context_regardless_of_length_or_spacing(spark):
    texts = [
        f"ftp://{'u.' * 40}:pw@host",
        f"password{' ' * 200}={' ' * 9}made-up",
        "password=madeup2",
        "x://:a@b",
    ]
    candidates = sorted(
        secret_scan.extract_candidates(
            documents(spark, make_document_rows(texts))
        ).collect()
    )
    assert [row.value for row in candidates] == ["pw", "made-up", "madeup2", "a"]
    assert candidates[1].before.startswith("password")


def test_dictionary_contains_all_words_shared_across_documents(spark):
    words = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    assert (
        secret_scan.build_corpus_dictionary(
            documents(spark, make_document_rows([words, f"{words} once"]))
        ).count()
        == 16**4
    )


def test_features_match_hand_computed_values(spark):
    candidates_df = spark.sql(
        "SELECT 'Horse123cart' AS value, 'a b myToken=' AS before, NULL AS after, 'x/Y.py' AS path"
    )
    dictionary_df = spark.sql(
        "SELECT explode(array('horse', 'car', 'art', 'absent')) AS word"
    )
    passthrough_columns = dict.fromkeys(
        ["after", "covered", "codes", "value_hash"], lit(None).cast("string")
    )
    (row,) = collect_rows(
        secret_scan.with_features(
            candidates_df.withColumns(passthrough_columns), dictionary_df
        )
    )
    assert [row[name] for name in passthrough_columns] == [None] * 4
    features = [
        row[name]
        for name in ("length", "class_changes", "small_steps", "digits", "coverage")
    ]
    assert features == pytest.approx([12, 3 / 11, 3 / 11, 3 / 12, 9 / 12])
    assert row["cues"] == [
        "before =",
        "before token",
        "before my",
        "path x",
        "path y",
        "path py",
    ]


def test_scans_and_redacts_edge_case_long_and_duplicate_rows(spark, classifier):
    secret_row = _make_example(5000)
    secret = secret_row["text"].split("'")[1]
    long_row = secret_row | {
        "doc_id": None,
        "text": f"{generate_text(1, 100_000)} {secret_row['text']} {secret_row['text']}",
    }
    rows = [secret_row, secret_row, long_row, *make_document_rows(EDGE_CASE_TEXTS)]
    docs_df = documents(spark, rows)

    findings = collect_rows(secret_scan.scan_secrets(docs_df, classifier))
    expected_spans = [
        match.span()
        for row in (secret_row, long_row)
        for match in re.finditer(secret, row["text"])
    ]
    assert sorted((row["start"], row["end"]) for row in findings) == expected_spans
    assert {row["value_sha256"] for row in findings} == {
        hashlib.sha256(secret.encode()).hexdigest()
    }

    redacted_df = secret_scan.redact_secrets(
        docs_df, classifier, threshold=min(row["score"] for row in findings)
    )
    assert redacted_df.columns == docs_df.columns
    expected_texts = [
        row["text"] and row["text"].replace(secret, "[SECRET]") for row in rows
    ]
    assert sorted(repr(row["text"]) for row in collect_rows(redacted_df)) == sorted(
        map(repr, expected_texts)
    )


def test_empty_input_has_no_findings_and_is_rejected_by_fit(spark, classifier):
    empty_df = documents(spark, [])
    assert collect_rows(secret_scan.scan_secrets(empty_df, classifier)) == []
    with pytest.raises(ValueError, match="both secrets and false positives"):
        secret_scan.fit(
            secret_scan.extract_candidates(empty_df).withColumn("is_secret", lit(True)),
            classifier.dictionary,
        )
