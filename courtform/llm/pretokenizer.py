r"""Split texts into pre-tokens for byte-pair encoding without using a regular expression.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With lookahead encoded in the character classes, the pattern becomes an eight-state finite automaton.
Each character then defines a state transition function. Function composition is associative, so the
state at every position can be computed with a vectorized prefix scan.
"""

import numpy as np
import pyarrow as pa

from courtform.llm.characters import (
    BLANK,
    LETTER,
    NUMBER,
    OTHER,
    CodePointBatch,
    characters,
    build_char_class_table,
)
from courtform.llm.tasks import WordBatch, pack

# Character classes that need lookahead: an apostrophe before a one- or two-letter contraction, and the
# last whitespace character before non-whitespace, either a space or any other kind.
SHORT_APOSTROPHE, LONG_APOSTROPHE, LAST_SPACE, LAST_BLANK = range(4, 8)
(
    DONE,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SYMBOLS,
    IN_BLANKS,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

_SIZE = 8
# The state after the first character of a pre-token.
_START_TRANSITIONS = {
    OTHER: IN_SYMBOLS,
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    BLANK: IN_BLANKS,
    SHORT_APOSTROPHE: ONE_TO_GO,
    LONG_APOSTROPHE: TWO_TO_GO,
    LAST_SPACE: AFTER_SPACE,
    LAST_BLANK: DONE,
}
_SYMBOL_TRANSITIONS = dict.fromkeys(
    [OTHER, SHORT_APOSTROPHE, LONG_APOSTROPHE], IN_SYMBOLS
)
# Per state, the transitions that extend the current pre-token. Any other character class starts a new one.
_CONTINUE_TRANSITIONS = {
    DONE: {},
    IN_LETTERS: {LETTER: IN_LETTERS},
    IN_NUMBERS: {NUMBER: IN_NUMBERS},
    IN_SYMBOLS: _SYMBOL_TRANSITIONS,
    IN_BLANKS: {BLANK: IN_BLANKS},
    AFTER_SPACE: {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, **_SYMBOL_TRANSITIONS},
    ONE_TO_GO: {LETTER: DONE},
    TWO_TO_GO: {LETTER: ONE_TO_GO},
}


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


class Pretokenizer:
    """Pre-tokenizer that assigns an id to every reachable transition function, making composition a table lookup."""

    def __init__(self):
        indices = range(_SIZE)
        step_functions = [
            tuple(
                _CONTINUE_TRANSITIONS[state].get(
                    char_class, _START_TRANSITIONS[char_class]
                )
                for state in indices
            )
            for char_class in indices
        ]
        start_functions = [
            (_START_TRANSITIONS[char_class],) * _SIZE for char_class in indices
        ]
        functions = {*step_functions, *start_functions}
        while (
            new_functions := {
                _compose_transitions(function, step)
                for function in functions
                for step in step_functions
            }
            - functions
        ):
            functions |= new_functions
        function_to_id = {
            function: idx for idx, function in enumerate(sorted(functions))
        }

        self._classes = build_char_class_table()
        self._step = np.array(
            [function_to_id[step] for step in step_functions], np.uint16
        )
        self._opening = np.array(
            [function_to_id[start] for start in start_functions], np.uint16
        )
        self._composed = np.array(
            [
                function_to_id[_compose_transitions(first, second)]
                for first in function_to_id
                for second in function_to_id
            ],
            np.uint16,
        )
        self._is_constant = np.array(
            [len(set(function)) == 1 for function in function_to_id]
        )
        self._cuts = np.array(
            [
                char_class not in _CONTINUE_TRANSITIONS[function[DONE]]
                for function in function_to_id
                for char_class in indices
            ]
        )

    def _classify(self, text: CodePointBatch) -> np.ndarray:
        code_points = np.append(text.codes, np.zeros(2, text.codes.dtype))
        char_classes = self._classes.take(text.codes, mode="clip")

        is_blank = char_classes == BLANK
        is_last_blank = np.append(is_blank[:-1] & ~is_blank[1:], False)
        is_last_blank[text.bounds[text.bounds > 0] - 1] = False
        positions = np.flatnonzero(is_last_blank)
        char_classes[positions] = np.where(
            code_points[positions] == ord(" "), LAST_SPACE, LAST_BLANK
        )

        positions = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text.bounds[np.searchsorted(text.bounds, positions, "right")]
            - positions
            - 1
        )
        for suffix in ("s", "t", "m", "d", "re", "ve", "ll"):
            has_suffix = remaining_chars >= len(suffix)
            for offset, letter in enumerate(suffix, 1):
                has_suffix &= code_points[positions + offset] == ord(letter)
            char_classes[positions[has_suffix]] = (
                SHORT_APOSTROPHE if len(suffix) == 1 else LONG_APOSTROPHE
            )
        return char_classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compose all prefixes by recursive doubling. Constant functions ignore earlier input, allowing an early exit."""
        stride = 1
        while not self._is_constant.take(function_ids).all():
            function_ids[stride:] = self._composed.take(
                function_ids[:-stride] * len(self._is_constant) + function_ids[stride:]
            )
            stride *= 2
        return function_ids

    def split(self, texts: pa.Array) -> WordBatch:
        """Split a batch of texts into pre-tokens. Concatenating them reproduces the input byte for byte."""
        text = characters(texts)
        char_classes = self._classify(text)
        text_starts = text.bounds[text.bounds < len(char_classes)]
        function_ids = self._step.take(char_classes)
        function_ids[text_starts] = self._opening[char_classes[text_starts]]

        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            self._scan(function_ids)[:-1] * _SIZE + char_classes[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = text.offsets[boundaries]
        return WordBatch(
            pack(text.data, byte_offsets),
            np.searchsorted(boundaries, text.bounds),
            byte_offsets[:-1],
        )
