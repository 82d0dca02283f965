"""Find lexicon terms in texts and weight each mention by context to distinguish direct use from quotation."""

from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtform.llm.characters import LETTER, NUMBER, CodePointBatch, characters
from courtform.llm.fuzzy_lexicon import LexiconTrie
from courtform.llm.tasks import (
    ArrayFunction,
    WordCache,
    WordBatch,
    lists,
    pack,
    split_words,
    unpack,
)

WINDOW_WORDS = 4
# Mention weight multipliers: per edit, for quoted text, and for each category of context word.
EDIT_FACTOR = 0.8
QUOTED_FACTOR = 0.15
# A fuzzy match capitalized mid-sentence is probably a proper name, as in "a Cretan village".
NAME_FACTOR = 0.4
CONTEXT_FACTORS = {
    "reporting": (
        0.4,
        "said says wrote writes called calling quote quoted word words term terms slur insult means",
    ),
    "denying": (0.5, "not never isn aren wasn weren nobody"),
    "addressing": (1.5, "you your yours yourself yourselves"),
}
RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<start: long, length: long, term: string, edits: long, context: double, weight: double>>"""

_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_MASK_CODES = [ord(char) for char in "@$!*"]
_SENTENCE_END_CODES = [ord(char) for char in ".!?"]
_QUOTE_CODES = [ord(char) for char in '"“”„«»']


def split(texts: pa.Array, class_table: np.ndarray) -> tuple[CodePointBatch, WordBatch]:
    """Split texts into lowercase alphanumeric words, keeping mask characters that lie between two alphanumerics."""
    text = characters(pc.utf8_lower(texts))
    char_classes = class_table.take(text.codes, mode="clip")
    in_word = (char_classes == LETTER) | (char_classes == NUMBER)
    mask_positions = 1 + np.flatnonzero(
        np.isin(text.codes[1:-1], _MASK_CODES, kind="sort") & in_word[:-2] & in_word[2:]
    )
    in_word[
        mask_positions[
            ~np.isin(mask_positions, text.bounds)
            & ~np.isin(mask_positions + 1, text.bounds)
        ]
    ] = True
    return text, split_words(
        text.data, text.offsets[text.bounds], np.repeat(in_word, np.diff(text.offsets))
    )


def normalize_leetspeak(words: pa.Array) -> pa.Array:
    """Replace leetspeak digits and symbols with letters, leaving all-digit words unchanged."""
    words = words.cast(pa.large_string())
    data, offsets = unpack(words)
    normalized = pack(data.tobytes().translate(_LEETSPEAK_TABLE), offsets).cast(
        pa.large_string()
    )
    return pc.if_else(pc.ascii_is_decimal(words), words, normalized)


def _are_quoted(text: CodePointBatch, positions: np.ndarray) -> np.ndarray:
    """Flag positions between a pair of quotation marks on the same line, or on a line starting with '>'."""
    line_bounds = np.union1d(text.bounds, np.flatnonzero(text.codes == ord("\n")) + 1)
    quotes = np.flatnonzero(np.isin(text.codes, _QUOTE_CODES, kind="sort"))
    line_idx = np.searchsorted(line_bounds, positions, "right") - 1
    start_count, current_count, end_count = (
        np.searchsorted(quotes, pos)
        for pos in (line_bounds[line_idx], positions, line_bounds[line_idx + 1])
    )
    return ((current_count - start_count) % 2 == 1) & (end_count > current_count) | (
        text.codes[line_bounds[line_idx]] == ord(">")
    )


def _look_like_names(
    texts: pa.Array, lowered: CodePointBatch, positions: np.ndarray
) -> np.ndarray:
    """Flag title-case words that appear mid-sentence. ``positions`` must exclude the first word of each text."""
    if not len(positions):
        return np.zeros(0, bool)
    is_upper = characters(texts).codes != lowered.codes
    is_mid_sentence = (lowered.codes[positions - 1] == ord(" ")) & ~np.isin(
        lowered.codes[positions - 2], _SENTENCE_END_CODES
    )
    return is_mid_sentence & is_upper[positions] & ~is_upper[positions + 1]


def make_mention_finder(
    lexicon: Mapping[str, float], allowlist: Collection[str], class_table: np.ndarray
) -> ArrayFunction:
    """Build a function that maps texts to ``RESULT_SCHEMA``.

    Positions are zero-based character offsets. Words in ``allowlist`` never match.
    """
    terms = sorted(lexicon, key=lambda term: (-lexicon[term], term))
    trie = LexiconTrie(terms)
    term_array = pa.array(terms, pa.string())
    weights = np.array([lexicon[term] for term in terms])
    cues = [
        pa.array(cue_words.split(), pa.large_binary())
        for _, cue_words in CONTEXT_FACTORS.values()
    ]
    allowed_words = pa.array(list(allowlist), pa.large_string())

    def classify_words(unique_words: pa.Array) -> pa.Array:
        normalized = normalize_leetspeak(unique_words)
        term_ids, edits = trie.nearest(normalized)
        term_ids[np.asarray(pc.is_in(normalized, allowed_words))] = -1
        roles = np.select(
            [np.asarray(pc.is_in(unique_words, cue_words)) for cue_words in cues],
            range(len(cues)),
            -1,
        )
        fields = [
            term_ids.astype(np.int32),
            edits.astype(np.int8),
            roles.astype(np.int8),
        ]
        return pa.StructArray.from_arrays(fields, ["term", "edits", "role"])

    word_cache = WordCache(classify_words)

    def find_mentions(texts: pa.Array) -> pa.Array:
        text, words = split(texts, class_table)
        cached, cache_idx = word_cache.look_up(words.values)
        term_ids, edits, roles = (
            field.to_numpy()[cache_idx] for field in cached.flatten()
        )
        hits = np.flatnonzero(term_ids >= 0)
        text_idx = np.searchsorted(words.bounds, hits, "right") - 1
        starts = np.searchsorted(text.offsets, words.starts[hits])

        window = hits[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
        window_roles = roles[
            window.clip(
                words.bounds[text_idx, None], words.bounds[text_idx + 1, None] - 1
            )
        ]
        context = np.where(_are_quoted(text, starts), QUOTED_FACTOR, 1.0)
        fuzzy_idx = np.flatnonzero((edits[hits] > 0) & (hits > words.bounds[text_idx]))
        context[
            fuzzy_idx[_look_like_names(texts, text, starts[fuzzy_idx])]
        ] *= NAME_FACTOR
        for role, (factor, _) in enumerate(CONTEXT_FACTORS.values()):
            # Cues that lower the weight must precede the mention; cues that raise it can also follow.
            context[
                (window_roles[:, : WINDOW_WORDS if factor < 1 else None] == role).any(
                    axis=1
                )
            ] *= factor

        fields = {
            "start": starts - text.bounds[text_idx],
            "length": pc.utf8_length(words.values.take(hits).cast(pa.large_string())),
            "term": term_array.take(term_ids[hits]),
            "edits": edits[hits].astype(np.int64),
            "context": context,
            "weight": weights[term_ids[hits]] * EDIT_FACTOR ** edits[hits] * context,
        }
        mentions = lists(
            pa.StructArray.from_arrays(fields.values(), fields),
            np.searchsorted(hits, words.bounds),
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), mentions], ["n_words", "mentions"]
        )

    return find_mentions
