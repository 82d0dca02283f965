"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm import bpe, queries
from courtform.llm.merging import BpeMerger, build_merge_table
from courtform.llm.pretokenizer import Pretokenizer
from courtform.llm.tasks import WordCache, lists
from courtform.llm.vocabulary import read_vocabulary
from tests.checks import assert_same_rows, read_input_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = Pretokenizer()


@pytest.fixture(scope="module")
def pieces():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(pieces):
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("'stredvlmS a1½.\n\t　\x1cé\U0001f3be", max_size=14),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    pretokens = PRETOKENIZER.split(pa.array(texts))
    assert lists(pretokens.values.cast("string"), pretokens.bounds).tolist() == [
        regex.findall(PATTERN, t) for t in texts
    ]


def test_code_point_classification_matches_tiktoken(pieces, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    token_ids = BpeMerger(*build_merge_table(pieces))(
        PRETOKENIZER.split(pa.array([text])).values
    )
    assert token_ids.flatten().tolist() == expected_ids(text)


def test_word_cache_computes_each_word_once_and_evicts_when_full(monkeypatch):
    computed_words = []
    cache = WordCache(lambda words: computed_words.extend(words.tolist()) or words)
    for max_bytes, batch in ((99, [b"a", b"b", b"a"]), (99, [b"c", b"b"]), (0, [b"b"])):
        monkeypatch.setattr("courtform.llm.tasks.MEMO_BYTES", max_bytes)
        cached_values, indices = cache.look_up(pa.array(batch, pa.large_binary()))
        assert cached_values.take(indices).tolist() == batch
    assert computed_words == [b"a", b"b", b"c", b"b"]


def test_edge_case_long_and_duplicate_texts_round_trip_with_offsets(
    spark, pieces, expected_ids
):
    long_texts = [
        generate_text(1, 200_000),
        "a" * 20_001,
        generate_text(2, 3000).replace(" ", ""),
        " " * 500,
        "<|endoftext|> we'll",
    ]
    rows = make_document_rows([*EDGE_CASE_TEXTS, *long_texts]) + make_document_rows(
        [None]
    )
    actual = collect_rows(
        bpe.decode(bpe.encode(documents(spark, rows), pieces), pieces)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == expected_ids(row["text"] or "")
        assert (
            row["offsets"]
            == list(
                accumulate(
                    (len(pieces[token_id]) for token_id in row["ids"]), initial=0
                )
            )[:-1]
        )
        assert (row["decoded"], row["tokens"]) == ((row["text"] or "").encode(), "own")


def test_null_ids_and_empty_input_decode_to_empty_output(spark, pieces):
    ids_df = spark.sql("SELECT * FROM VALUES (NULL), (array(int(NULL))) AS rows(ids)")
    assert [row["decoded"] for row in collect_rows(bpe.decode(ids_df, pieces))] == [
        b"",
        b"",
    ]
    assert (
        collect_rows(bpe.decode(bpe.encode(documents(spark, []), pieces), pieces)) == []
    )


def test_overwrites_existing_ids_column_and_hashes_null_text_as_empty(
    spark, pieces, expected_ids
):
    docs_df = documents(spark, make_document_rows([None, "two words"])).selectExpr(
        "*", "'own' AS ids", "'own' AS n_tokens"
    )
    for encoded_df in (bpe.encode(docs_df, pieces), bpe.round_trip(docs_df, pieces)):
        assert encoded_df.columns[: len(docs_df.columns)] == docs_df.columns
        null_row, text_row = encoded_df.orderBy("doc_id").collect()
        assert (null_row.ids, text_row.ids) == ([], expected_ids("two words"))
    empty_digest = hashlib.sha256().hexdigest()
    assert (null_row.n_tokens, null_row.ids_sha256, null_row.decoded_sha256) == (
        0,
        empty_digest,
        empty_digest,
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_vocabulary(str(tmp_path / "short.tiktoken"))


def test_token_digests_match_reference_on_full_corpus(spark, data_dir, expected_ids):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := expected_ids(row["text"] or "")),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }
        for row in read_input_rows(data_dir, "documents")
    ]
    assert_same_rows(queries.token_digests(spark, data_dir), expected)
