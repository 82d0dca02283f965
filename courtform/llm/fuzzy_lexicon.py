"""Fuzzy lexicon matching by intersecting each word's Levenshtein automaton with the lexicon trie.

An automaton is stored as one bitmask per edit count: bit i is set if the word's first i characters
match the current trie path within that many edits (Wu and Manber, 1992). Words traverse the trie in
batches, and a branch is pruned as soon as an automaton has no active states in it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtform.llm.characters import CodePointBatch, characters

MAX_EDITS = 2
MAX_TERM_LENGTH = 48
# Marks a term as a stem, which matches every word that starts with it.
STEM_SUFFIX = "-"

_FRONTIER_ROWS = 1 << 19


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance: 1 from five characters, 2 from nine.

    Stems allow no edits. Neither do shorter terms, which would produce too many false positives.
    """
    return 0 if term.endswith(STEM_SUFFIX) else min((len(term) - 1) // 4, MAX_EDITS)


class LexiconTrie:
    """A trie of lexicon terms, indexed breadth-first so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        paths = [term.removesuffix(STEM_SUFFIX) for term in terms]
        if not all(0 < len(path) <= MAX_TERM_LENGTH for path in paths):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = sorted(
            {"", *(path[: end + 1] for path in paths for end in range(len(path)))}
        )
        node_by_prefix = {
            prefix: node_id for node_id, prefix in enumerate(sorted(prefixes, key=len))
        }
        parents = [
            node_by_prefix[prefix[:-1]] if prefix else -1 for prefix in node_by_prefix
        ]
        self._first_child = np.searchsorted(parents, np.arange(len(node_by_prefix) + 1))
        self._alphabet, self._symbol = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in node_by_prefix], return_inverse=True
        )

        self._term, self._stem = np.full((2, len(node_by_prefix)), -1)
        self._edits_below = np.zeros(len(node_by_prefix), int)
        self._allowed = np.array([allowed_edits(term) for term in terms], int)
        for term_id, (term, path) in enumerate(zip(terms, paths)):
            (self._term if term == path else self._stem)[node_by_prefix[path]] = term_id
            path_nodes = [node_by_prefix[path[:end]] for end in range(len(path) + 1)]
            self._edits_below[path_nodes] = np.maximum(
                self._edits_below[path_nodes], self._allowed[term_id]
            )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per word, the index of the nearest term within its allowed edits (or -1) and the edit distance.

        An edit is an insertion, deletion, substitution or transposition. Ties go to the first term.
        """
        num_terms = max(len(self._allowed), 1)
        best_matches = np.full(len(words), (MAX_EDITS + 1) * num_terms)
        batch_size = max(1, _FRONTIER_ROWS // len(self._symbol))
        for start in range(0, len(words), batch_size):
            for word_ids, term_ids, distances in self._intersect(
                words[start : start + batch_size]
            ):
                np.minimum.at(
                    best_matches, start + word_ids, distances * num_terms + term_ids
                )
        distances, term_ids = np.divmod(best_matches, num_terms)
        return np.where(distances <= MAX_EDITS, term_ids, -1), distances

    def _places(self, words: CodePointBatch) -> np.ndarray:
        """Return a bitmask per word and trie symbol, with bit i + 1 set if the symbol occurs at position i."""
        symbols = np.searchsorted(self._alphabet, words.codes, "right") - 1
        in_alphabet = np.flatnonzero(self._alphabet[symbols] == words.codes)
        word_ids = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[
            in_alphabet
        ]
        position_masks = np.zeros(
            (len(words.bounds) - 1, len(self._alphabet)), np.int64
        )
        np.add.at(
            position_masks.ravel(),
            word_ids * len(self._alphabet) + symbols[in_alphabet],
            2 << in_alphabet - words.bounds[word_ids],
        )
        return position_masks

    def _intersect(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """Yield the word indices, term indices and edit distances of all matches, one trie level at a time."""
        # Truncation is safe: longer words cannot match a full term, and stems only need the prefix.
        code_points = characters(
            pc.utf8_slice_codeunits(words, 0, MAX_TERM_LENGTH + MAX_EDITS + 1)
        )
        position_masks = self._places(code_points)
        accept_masks = 1 << np.diff(code_points.bounds)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), int)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1))[:, None] - 1, len(words), axis=1
        )
        transposition_states = np.zeros_like(states[1:])
        while len(word_ids):
            child_counts = self._first_child[nodes + 1] - self._first_child[nodes]
            parent_rows = np.repeat(np.arange(len(word_ids)), child_counts)
            nodes = (self._first_child[nodes + 1] - np.cumsum(child_counts))[
                parent_rows
            ] + np.arange(len(parent_rows))
            word_ids = word_ids[parent_rows]
            prev_states = states.take(parent_rows, axis=1)
            match_masks = position_masks[word_ids, self._symbol[nodes]]

            states = prev_states << 1 & match_masks
            states[1:] |= (
                prev_states[:-1]
                | prev_states[:-1] << 1
                | transposition_states.take(parent_rows, axis=1) & match_masks << 1
            )
            for edits in range(MAX_EDITS):
                states[edits + 1] |= states[edits] << 1
            states &= 2 * accept_masks[word_ids] - 1
            active = np.flatnonzero(
                states[self._edits_below[nodes], np.arange(len(nodes))]
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)
            transposition_states = (
                prev_states[:-1].take(active, axis=1) << 2 & match_masks[active]
            )

            stem_rows = np.flatnonzero((self._stem[nodes] >= 0) & (states[0] != 0))
            yield word_ids[stem_rows], self._stem[nodes[stem_rows]], 0
            term_rows = np.flatnonzero(self._term[nodes] >= 0)
            term_ids = self._term[nodes[term_rows]]
            distances = (
                states[:, term_rows] & accept_masks[word_ids[term_rows]] == 0
            ).sum(axis=0)
            within_limit = distances <= self._allowed[term_ids]
            yield word_ids[term_rows[within_limit]], term_ids[within_limit], distances[
                within_limit
            ]
