"""Tests for the filtered license join against a brute-force comparison of every block with every template."""

import random
import re

from courtform.llm import licenses, queries
from courtform.llm.license_templates import NOTICES, PHRASES, TEMPLATES, LicenseTemplate
from tests.checks import assert_same_rows, collect_column, read_input_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def _words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _expected_base_columns(row: dict) -> dict:
    words = _words(row["text"])
    phrases = [(label, _words(text)) for label, text, _ in PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    values = [
        row["doc_id"],
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    ]
    return dict(zip(BASE_COLUMNS, values))


def test_phrase_detection_matches_reference_on_full_corpus(spark, data_dir):
    actual = queries.license_summary(spark, data_dir).toArrow()
    assert_same_rows(
        actual.select(BASE_COLUMNS),
        map(_expected_base_columns, read_input_rows(data_dir, "documents")),
    )
    labels = {
        label for row in collect_rows(actual) for label in row["labels"].split(",")
    }
    assert labels == {"", "mit", "apache-2", "cc-by-nc", "gpl-3", "all-rights-reserved"}


def test_filters_do_not_drop_matching_blocks(spark):
    rng, texts = random.Random(3), []
    for seed, template in enumerate(NOTICES * 2):
        noisy_words = [
            word if rng.random() > 0.15 else "x" for word in _words(template.text)
        ]
        texts.append(
            f"{generate_text(seed, rng.randrange(40))} {' '.join(noisy_words)} {generate_text(-seed, rng.randrange(9))}"
        )

    expected = []
    for template_id, template in enumerate(NOTICES):
        template_words = _words(template.text)
        stride = next(size for size in (8, 16, 32, 64) if size >= len(template_words))
        for doc_id, words in enumerate(map(_words, texts)):
            for start in range(0, len(words), stride):
                if (
                    containment := len(
                        set(template_words) & set(words[start : start + 2 * stride])
                    )
                    / len(set(template_words))
                ) >= 0.75:
                    expected.append(
                        {
                            "doc_id": doc_id,
                            "template": template_id,
                            "first_word": start,
                            "containment": containment,
                        }
                    )
    result_df = licenses.find_matching_blocks(
        documents(spark, make_document_rows(texts)), NOTICES, threshold=0.75
    )
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_labels_each_notice_but_not_edge_case_texts(spark):
    notice_rows = make_document_rows(
        [template.text.replace(" ", "\n * ") for template in TEMPLATES]
    )
    edge_cases = [
        *EDGE_CASE_TEXTS,
        f"CC_BY_NC {generate_text(1, 100_000)} cc by nc",
        "cc by nc " * 40 + "Under The MIT License",
    ]
    edge_case_rows = (
        make_document_rows(edge_cases, 100)
        + make_document_rows(edge_cases[-1:], 100 + len(edge_cases) - 1)
        + [{"doc_id": None, "text": "cc by nc"}]
    )
    actual = licenses.scan_licenses(
        documents(spark, notice_rows + edge_case_rows)
    ).toArrow()
    assert_same_rows(
        actual.select(BASE_COLUMNS),
        map(_expected_base_columns, notice_rows + edge_case_rows),
    )

    results_by_id = {
        row["doc_id"]: (row["labels"], row["score"]) for row in collect_rows(actual)
    }
    for row, template in zip(notice_rows, TEMPLATES):
        # A phrase keeps its label even when it is part of a longer license name, such as CC BY-NC-SA.
        labels = {template.label, _expected_base_columns(row)["base_labels"]} - {""}
        assert results_by_id[row["doc_id"]] == (",".join(sorted(labels)), 1)
    assert {results_by_id[100 + i] for i in range(len(EDGE_CASE_TEXTS))} == {("", 0)}


def test_short_templates_ignore_scattered_words_and_ties_keep_both_labels(spark):
    expected_labels = {
        "SPDX-License-Identifier: GPL-3.0 written at MIT": "gpl-3",
        "GNU General Public License, version 2, see section 3": "gpl-2",
        "under version 3 of the GNU General Public License": "gpl-3",
        "We reserved a table, and all guests know their rights": "",
        "All other rights reserved": "all-rights-reserved,twin",
    }
    templates = [*TEMPLATES, LicenseTemplate("twin", "all rights reserved")]
    result_df = licenses.scan_licenses(
        documents(spark, make_document_rows(list(expected_labels))), templates
    )
    assert collect_column(result_df, "labels", "doc_id") == list(
        expected_labels.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(licenses.scan_licenses(documents(spark, []))) == []
