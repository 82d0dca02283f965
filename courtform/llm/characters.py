"""Code point arrays and Unicode character classification for text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtform.llm.tasks import pack, unpack

OTHER, LETTER, NUMBER, BLANK = range(4)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Only the first four Unicode planes contain letters, numbers or whitespace.
_CLASS_TABLE_SIZE = 0x40000


class CodePointBatch(NamedTuple):
    """A batch of texts. Text i is ``codes[bounds[i]:bounds[i + 1]]``; code point j starts at ``data[offsets[j]]``."""

    data: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def characters(texts: pa.Array) -> CodePointBatch:
    """Decode a batch of valid UTF-8 texts into code points."""
    data, text_offsets = unpack(texts)
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return CodePointBatch(data, offsets, codes, np.searchsorted(offsets, text_offsets))


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Index it with ``take(codes, mode="clip")``."""
    codes = np.r_[0:0xD800, 0xE000:_CLASS_TABLE_SIZE].astype("<u4")
    all_chars = characters(pa.array([str(codes, "utf-32-le")]))
    char_strings = pack(all_chars.data, all_chars.offsets).cast(pa.large_string())
    table = np.full(_CLASS_TABLE_SIZE, OTHER, np.uint8)
    table[codes[np.asarray(pc.utf8_is_alpha(char_strings))]] = LETTER
    table[codes[np.asarray(pc.utf8_is_numeric(char_strings))]] = NUMBER
    table[_WHITE_SPACE] = BLANK
    return table
