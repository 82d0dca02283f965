"""Word segmentation lattices over a piece vocabulary, with forward-backward inference."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from courtform.llm.tasks import unpack

# Chunk size for long words: roughly the most bytes of one word that a single lattice holds.
STRETCH_BYTES = 4096


def build_piece_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie as two arrays: the edge keys and the ID of the piece that each edge completes (or -1).

    Edge e has the key ``256 * parent + byte`` and leads to node e + 1.
    """
    edges: dict[int, int] = {}
    piece_id_by_node = {}
    for piece_id, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            node = edges.setdefault(256 * node + byte, len(edges) + 1)
        piece_id_by_node[node] = piece_id
    return np.array(list(edges)), np.array(
        [piece_id_by_node.get(node, -1) for node in edges.values()], np.int32
    )


class Lattice(NamedTuple):
    """A segmentation lattice for a batch of words. Nodes are byte boundaries and arcs are piece occurrences.

    Word w runs from node ``first[w]`` to ``last[w]``. ``word`` maps each node to its word index.
    """

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        edges: pd.Index,
        piece_ids: np.ndarray,
        spaced: bool = True,
    ) -> "Lattice":
        """Build a lattice by traversing the trie from all byte offsets at once.

        If ``spaced``, each word is prefixed with a space, as in running text.
        """
        data, offsets = unpack(words)
        if spaced:
            data = np.insert(data, offsets[:-1], ord(" "))
            offsets = offsets + np.arange(len(offsets))
        next_byte = np.insert(data, offsets[1:], 0)
        bounds = offsets + np.arange(len(offsets))
        first, last = bounds[:-1], bounds[1:] - 1
        has_next = np.ones(len(next_byte), bool)
        has_next[last] = False

        source = target = np.flatnonzero(has_next)
        trie_nodes, arcs = np.zeros_like(source), []
        while len(source):
            edge_ids = edges.get_indexer(256 * trie_nodes + next_byte[target])
            target = target + 1
            matches = np.flatnonzero((edge_ids >= 0) & (piece_ids[edge_ids] >= 0))
            arcs.append(
                (source[matches], target[matches], piece_ids[edge_ids[matches]])
            )
            active = np.flatnonzero((edge_ids >= 0) & has_next[target])
            source = source[active]
            target = target[active]
            trie_nodes = edge_ids[active] + 1
        return cls(
            first,
            last,
            np.repeat(np.arange(len(first)), np.diff(bounds)),
            *map(np.concatenate, zip(*arcs))
        )

    def sweep(
        self,
        log_weights: np.ndarray,
        backwards: bool = False,
        initial_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each node's log total path weight from its word's start (or end, if ``backwards``).

        The pass is vectorised across words. If given, ``initial_scores`` replaces the default
        initialisation with the log weight of the paths starting at each node.
        """
        origins = self.first
        tails = self.source
        heads = self.target
        if backwards:
            origins = self.last
            tails = self.target
            heads = self.source
        depth = np.abs(heads - origins[self.word[heads]])
        order = np.argsort(depth * len(self.word) + heads, kind="stable")
        tails, heads = tails[order], heads[order]
        group_bounds = np.flatnonzero(np.diff(heads, prepend=-1, append=-1))
        nodes = heads[group_bounds[:-1]]
        scores = (
            np.zeros((len(self.word), *log_weights.shape[1:]))
            if initial_scores is None
            else initial_scores.copy()
        )
        for start, end in pairwise(
            np.flatnonzero(
                np.diff(depth[order[group_bounds[:-1]]], prepend=-1, append=-1)
            )
        ):
            arcs = slice(group_bounds[start], group_bounds[end])
            arc_scores = scores.take(tails[arcs], axis=0) + log_weights.take(
                order[arcs], axis=0
            )
            node_scores = np.logaddexp.reduceat(
                arc_scores, group_bounds[start:end] - group_bounds[start]
            )
            scores[nodes[start:end]] = (
                node_scores
                if initial_scores is None
                else np.logaddexp(node_scores, initial_scores[nodes[start:end]])
            )
        return scores

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations from arc log probabilities (forward algorithm)."""
        return self.sweep(log_weights)[self.last]

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is in its word's segmentation (forward-backward algorithm)."""
        forward = self.sweep(log_weights)
        backward = self.sweep(log_weights, backwards=True)
        word_log_likelihoods = forward[self.last][self.word[self.source]]
        return np.exp(
            forward[self.source]
            + log_weights
            + backward[self.target]
            - word_log_likelihoods
        )


class ChunkedLattice:
    """A segmentation lattice for a single word of any length, evaluated in chunks.

    Each arc belongs to the chunk it ends in. A chunk's lattice overlaps the previous one by
    ``max_piece_length`` bytes, and the scores at the overlapping nodes are carried between chunks.
    """

    def __init__(
        self, word: bytes, edges: pd.Index, piece_ids: np.ndarray, max_piece_length: int
    ):
        self._bytes = b" " + word
        self._trie = (edges, piece_ids)
        self._reach = max_piece_length
        self._starts = range(0, len(self._bytes), STRETCH_BYTES)

    def _stretch(self, start: int) -> Lattice:
        overlap = min(start, self._reach)
        lattice = Lattice.of(
            pa.array([self._bytes[start - overlap : start + STRETCH_BYTES]]),
            *self._trie,
            spaced=False
        )
        in_chunk = lattice.target > overlap
        return lattice._replace(
            source=lattice.source[in_chunk],
            target=lattice.target[in_chunk],
            piece=lattice.piece[in_chunk],
        )

    @staticmethod
    def _swept(
        lattice: Lattice,
        piece_log_probs: np.ndarray,
        boundary_scores: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        padding = np.full(
            (len(lattice.word) - len(boundary_scores), *boundary_scores.shape[1:]),
            -np.inf,
        )
        initial_scores = np.concatenate(
            [padding, boundary_scores] if backwards else [boundary_scores, padding]
        )
        return lattice.sweep(piece_log_probs[lattice.piece], backwards, initial_scores)

    def _carried_forward(self, piece_log_probs: np.ndarray) -> list[np.ndarray]:
        """Return the forward scores at the start of each chunk, followed by those at the end of the word."""
        boundary_scores = [np.zeros((1, *piece_log_probs.shape[1:]))]
        for start in self._starts:
            boundary_scores.append(
                self._swept(self._stretch(start), piece_log_probs, boundary_scores[-1])[
                    -self._reach - 1 :
                ].copy()
            )
        return boundary_scores

    def log_likelihood(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return the word's log likelihood over all segmentations. ``piece_log_probs`` has one row per piece."""
        return self._carried_forward(piece_log_probs)[-1][-1]

    def expected_uses(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over the word's segmentations, given one log probability per piece."""
        *chunk_start_scores, final_scores = self._carried_forward(piece_log_probs)
        piece_counts = np.zeros(len(piece_log_probs))
        boundary_scores = np.zeros(1)
        for start, start_scores in zip(self._starts[::-1], chunk_start_scores[::-1]):
            lattice = self._stretch(start)
            forward = self._swept(lattice, piece_log_probs, start_scores)
            backward = self._swept(
                lattice, piece_log_probs, boundary_scores, backwards=True
            )
            arc_scores = (
                forward[lattice.source]
                + piece_log_probs[lattice.piece]
                + backward[lattice.target]
            )
            np.add.at(
                piece_counts, lattice.piece, np.exp(arc_scores - final_scores[-1])
            )
            boundary_scores = backward[: len(start_scores)]
        return piece_counts
