"""Byte-pair encoding (BPE): merge adjacent tokens in a pre-token, lowest rank first and leftmost on ties."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from courtform.llm.tasks import lists, pack, unpack

# Maximum pre-token length for vectorized merging. Longer ones would slow down the whole batch.
_SHORT_BYTES = 96
_NO_MERGE = 1 << 30

MergeTable = tuple[pa.Array, np.ndarray, np.ndarray]


def build_merge_table(pieces: Sequence[bytes]) -> MergeTable:
    """Return the vocabulary pieces, all mergeable id pairs (packed as ``left << 32 | right``), and their merged ids."""
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    merges = {
        ranks[piece[:split]] << 32 | ranks[piece[split:]]: rank
        for piece, rank in ranks.items()
        for split in range(1, len(piece))
        if piece[:split] in ranks and piece[split:] in ranks
    }
    return (
        pa.array(pieces, pa.large_binary()),
        np.fromiter(merges, np.int64),
        np.fromiter(merges.values(), np.int64),
    )


class BpeMerger:
    """Encode pre-tokens as token id lists using ``build_merge_table`` output. In-vocabulary pre-tokens skip merging."""

    def __init__(self, pieces: pa.Array, pair_keys: np.ndarray, merged_ids: np.ndarray):
        self._pieces = pieces
        self._pairs = pd.Index(pair_keys)
        self._merged = np.append(merged_ids, _NO_MERGE)
        single_bytes = pack(np.arange(256, dtype=np.uint8), np.arange(257))
        self._byte_ids = pc.index_in(single_bytes, pieces).to_numpy().astype(np.int64)
        self._by_pair = dict(zip(pair_keys.tolist(), merged_ids.tolist()))

    def __call__(self, pretokens: pa.Array) -> pa.Array:
        vocab_ids = pc.index_in(pretokens, self._pieces)
        strategy = np.select(
            [
                np.asarray(vocab_ids.is_valid()),
                pc.binary_length(pretokens).to_numpy() <= _SHORT_BYTES,
            ],
            [0, 1],
            2,
        )
        ids_by_strategy = [
            lists(vocab_ids.drop_null(), np.arange((strategy == 0).sum() + 1)),
            self._in_rounds(pretokens.filter(strategy == 1)),
            pa.array(
                map(self._with_heap, pretokens.filter(strategy == 2).tolist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(ids_by_strategy).take(
            strategy.argsort(kind="stable").argsort(kind="stable")
        )

    def _ranks(
        self, ids: np.ndarray, pretoken_idx: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each token at ``left`` with the next token in the same pre-token."""
        ranks = self._merged[self._pairs.get_indexer(ids[left] << 32 | ids[left + 1])]
        return np.where(pretoken_idx[left] == pretoken_idx[left + 1], ranks, _NO_MERGE)

    def _in_rounds(self, pretokens: pa.Array) -> pa.Array:
        """Apply one merge per pre-token in each vectorized round, removing finished pre-tokens from the batch."""
        data, offsets = unpack(pretokens)
        ids = self._byte_ids[data]
        pretoken_idx = np.repeat(np.arange(len(pretokens)), np.diff(offsets))
        ranks = np.append(
            self._ranks(ids, pretoken_idx, np.arange(len(ids) - 1)), _NO_MERGE
        )
        finished = [(pretoken_idx[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(pretoken_idx, prepend=-1))
            best_idx = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
                & 0xFFFFFFFF
            )
            has_merge = ranks[best_idx] != _NO_MERGE
            is_active = np.repeat(has_merge, np.diff(starts, append=len(ids)))
            finished.append((pretoken_idx[~is_active], ids[~is_active]))

            best_idx = best_idx[has_merge]
            ids[best_idx], ranks[best_idx], is_active[best_idx + 1] = (
                ranks[best_idx],
                -1,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            pretoken_idx = pretoken_idx[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            ranks[stale_idx], ranks[-1:] = (
                self._ranks(ids, pretoken_idx, stale_idx),
                _NO_MERGE,
            )
        pretoken_idx, ids = map(np.concatenate, zip(*finished))
        bounds = np.append(
            0, np.cumsum(np.bincount(pretoken_idx, minlength=len(pretokens)))
        )
        return lists(
            pa.array(ids[pretoken_idx.argsort(kind="stable")], pa.int32()), bounds
        )

    def _with_heap(self, data: bytes) -> list[int]:
        """Merge one pre-token of any length in O(n log n) using a heap. Tokens consumed by a merge get id -1."""
        size = len(data)
        ids = [*self._byte_ids[np.frombuffer(data, np.uint8)].tolist(), -1]
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))

        def get_rank(left: int) -> int:
            right_id = ids[next_idx[left]]
            return self._by_pair.get(ids[left] << 32 | right_id, _NO_MERGE)

        heap = sorted((get_rank(left), left) for left in range(size))
        while heap[0][0] != _NO_MERGE:
            merged_id, left = heapq.heappop(heap)
            if get_rank(left) == merged_id:
                right = next_idx[left]
                ids[left], ids[right], next_idx[left], prev_idx[next_idx[right]] = (
                    merged_id,
                    -1,
                    next_idx[right],
                    left,
                )
                for neighbor in {left, max(prev_idx[left], 0)}:
                    heapq.heappush(heap, (get_rank(neighbor), neighbor))
        return [token for token in ids if token >= 0]
