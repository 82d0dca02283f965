"""Run NumPy and Arrow code in Spark tasks, with memory usage independent of partition size."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BATCH_BYTES = 2 << 20
MEMO_BYTES = 24 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def make_batch_udf(
    spark: SparkSession, make_batch_fn: Callable[[], ArrayFunction], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a string or array column.

    Each task calls ``make_batch_fn`` once and applies the returned function to every batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in slice_by_size(
                sizes.fill_null(0).to_numpy(), 2 * BATCH_BYTES
            ):
                yield batch_fn(batch[row_slice])

    limit_arrow_batch_size(spark)
    return arrow_udf(apply, return_type)


def sanitized_text() -> Column:
    """Sanitize ``text`` for UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices between consecutive ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by grouping the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class WordBatch(NamedTuple):
    """The words of a batch, in order. Text i has ``values[bounds[i]:bounds[i + 1]]``; ``starts`` holds byte offsets."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> WordBatch:
    """Tokenize ``data`` into runs of bytes where ``is_word_byte`` is true, also splitting at text boundaries."""
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_starts = np.flatnonzero(is_word_start)
    word_bytes = data[is_word_byte]
    packed_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    return WordBatch(
        pack(word_bytes, packed_offsets),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )


class WordCache:
    """Cache a function's result for each distinct word. The cache is cleared once it exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._results = self._compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Compute any cache misses, then return all cached results and each word's index into them."""
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        num_cached = len(self._words)
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep theirs.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._words[num_cached:])]
        )
        return self._results, encoded.indices.to_numpy()[num_cached:]
