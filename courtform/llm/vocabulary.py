"""Load byte-level vocabularies of public tokenizers from tiktoken rank files."""

import base64
import os
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
# Vocabularies are broadcast, so their size is capped. The largest public ones are 4 MB.
MAX_FILE_BYTES = 32 << 20


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Return the tokens of a rank file in rank order. Defaults to the multilingual file in ``$TOKENIZER_DIR``.

    The file is read on the driver only. Ranks must be contiguous from 0 and cover all 256 single-byte tokens.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    entries = [line.split() for line in file.read_bytes().splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if (
        set(tokens_by_rank) != set(range(len(entries)))
        or sum(len(token) == 1 for token in set(tokens_by_rank.values())) < 256
    ):
        raise ValueError(
            f"{file} must rank its pieces from 0 without gaps and hold every single byte"
        )
    return [tokens_by_rank[rank] for rank in range(len(entries))]
