"""Byte-level BPE encoding and decoding. Token ids match tiktoken's without special tokens.

Both operations are map-only, so nothing is shuffled. The vocabulary is broadcast.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtform.llm.merging import BpeMerger, MergeTable, build_merge_table
from courtform.llm.pretokenizer import Pretokenizer
from courtform.llm.tasks import (
    ArrayFunction,
    WordCache,
    make_batch_udf,
    lists,
    pack,
    unpack,
    sanitized_text,
)

_ROUND_TRIP_FIELDS = {
    "ids": "array<int>",
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def _make_encoder(merge_table: MergeTable, pretokenizer: Pretokenizer) -> ArrayFunction:
    merge_cache = WordCache(BpeMerger(*merge_table))
    token_lengths = pc.binary_length(merge_table[0]).to_numpy()

    def encode_batch(texts: pa.Array) -> pa.Array:
        pretokens = pretokenizer.split(texts)
        cached, cache_idx = merge_cache.look_up(pretokens.values)
        ids_by_pretoken = cached.take(cache_idx)
        ids = ids_by_pretoken.flatten()
        bounds = ids_by_pretoken.offsets.to_numpy()[pretokens.bounds]
        offsets = np.append(0, np.cumsum(token_lengths[ids.to_numpy()]))
        offsets = (
            offsets[:-1] - np.repeat(offsets[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [lists(ids, bounds), lists(pa.array(offsets), bounds)], ["ids", "offsets"]
        )

    return encode_batch


def _flatten_with_offsets(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return ids.flatten(), np.append(
        0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    )


def _make_decoder(vocab: pa.Array) -> ArrayFunction:
    def decode_batch(ids: pa.Array) -> pa.Array:
        flat_ids, bounds = _flatten_with_offsets(ids)
        data, offsets = unpack(vocab.take(flat_ids))
        return pack(data, offsets[bounds]).cast(pa.binary())

    return decode_batch


def _sha256_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(bounds)
        ],
        pa.string(),
    )


def _make_round_trip_fn(
    merge_table: MergeTable, pretokenizer: Pretokenizer
) -> ArrayFunction:
    encode_batch = _make_encoder(merge_table, pretokenizer)
    decode_batch = _make_decoder(merge_table[0])

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts).field("ids")
        flat_ids, bounds = _flatten_with_offsets(ids)
        digests = [
            _sha256_slices(flat_ids.to_numpy().astype("<u4"), bounds),
            _sha256_slices(*unpack(decode_batch(ids))),
        ]
        return pa.StructArray.from_arrays(
            [ids, np.diff(bounds), *digests], list(_ROUND_TRIP_FIELDS)
        )

    return round_trip_batch


def encode(docs: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Tokenize the full ``text``, adding token ``ids`` and their starting UTF-8 byte ``offsets``.

    Null and empty texts have no tokens. Rows are encoded independently, so duplicates are preserved.
    Existing ``ids`` and ``offsets`` columns are overwritten; other columns pass through.
    """
    spark = docs.sparkSession
    merge_table_bc = spark.sparkContext.broadcast(build_merge_table(vocab))
    pretokenizer = Pretokenizer()
    return_type = "ids array<int>, offsets array<int>"
    tokens = make_batch_udf(
        spark, lambda: _make_encoder(merge_table_bc.value, pretokenizer), return_type
    )(sanitized_text())
    return docs.withColumns({"ids": tokens["ids"], "offsets": tokens["offsets"]})


def decode(encoded: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column.

    The output is binary because a token range can end mid-character; tokens i to j of a text decode to its
    bytes from ``offsets[i]`` up to ``offsets[j + 1]``. Nulls decode to empty bytes; unknown ids raise an error.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(
        pa.array(vocab, pa.large_binary())
    )
    decode_udf = make_batch_udf(
        encoded.sparkSession, lambda: _make_decoder(vocab_bc.value), "binary"
    )
    return encoded.withColumn("decoded", decode_udf(col("ids")))


def round_trip(docs: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Encode and decode in a single UDF, which needs one Python worker per task instead of two.

    Adds ``ids`` as in ``encode``, ``n_tokens``, ``ids_sha256`` (SHA-256 of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (SHA-256 of the decoded bytes).

    Null and empty texts have no tokens, and both digests are the hash of empty bytes. Long texts are not
    truncated. Duplicate rows are preserved, and empty input returns no rows. Existing columns with the
    four output names are overwritten; other columns pass through.
    """
    spark = docs.sparkSession
    merge_table_bc = spark.sparkContext.broadcast(build_merge_table(vocab))
    pretokenizer = Pretokenizer()
    return_type = ", ".join(
        f"{name} {dtype}" for name, dtype in _ROUND_TRIP_FIELDS.items()
    )
    result = make_batch_udf(
        spark,
        lambda: _make_round_trip_fn(merge_table_bc.value, pretokenizer),
        return_type,
    )(sanitized_text())
    return docs.withColumns({name: result[name] for name in _ROUND_TRIP_FIELDS})
