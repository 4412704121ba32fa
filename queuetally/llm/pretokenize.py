r"""Pre-tokenize text into pieces for byte-level BPE, without using a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Once each character's class is refined by lookahead, a small finite-state machine finds them. Each character
then defines a state transition function. Function composition is associative, so a prefix scan computes the
state at every position in a logarithmic number of array operations.
"""

import sys
import unicodedata
from enum import IntEnum

import numpy as np

from queuetally.llm.arrays import lengths_to_offsets, shift_within_groups
from queuetally.llm.texts import Texts

# Letters and numbers added in Unicode 16, which are missing from Python 3.13's Unicode database.
_EXTRA_LETTER_RANGES = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
_EXTRA_NUMBER_RANGES = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
_WHITESPACE_CONTROL_RANGES = "9-D 85"
_SHORT_ENDINGS = ("s", "t", "m", "d")
_LONG_ENDINGS = ("re", "ve", "ll")


class _CharClass(IntEnum):
    """Character classes. The last four depend on lookahead."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    SPACE_BEFORE_TEXT = 4
    BLANK_BEFORE_TEXT = 5
    APOSTROPHE_OF_SHORT_ENDING = 6
    APOSTROPHE_OF_LONG_ENDING = 7


class _State(IntEnum):
    """What the current piece can still accept. The first four are runs of the ``_CharClass`` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    ANY_TEXT = 4
    NOTHING = 5
    ONE_MORE = 6
    TWO_MORE = 7


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_State.ONE_MORE, _State.TWO_MORE):
        return (_State.NOTHING if state is _State.ONE_MORE else _State.ONE_MORE), False
    if char_class in (_CharClass.SPACE_BEFORE_TEXT, _CharClass.BLANK_BEFORE_TEXT):
        return (
            _State.ANY_TEXT
            if char_class is _CharClass.SPACE_BEFORE_TEXT
            else _State.NOTHING
        ), True
    if char_class in (
        _CharClass.APOSTROPHE_OF_SHORT_ENDING,
        _CharClass.APOSTROPHE_OF_LONG_ENDING,
    ):
        if state in (_State.OTHERS, _State.ANY_TEXT):
            return _State.OTHERS, False
        return (
            _State.ONE_MORE
            if char_class is _CharClass.APOSTROPHE_OF_SHORT_ENDING
            else _State.TWO_MORE
        ), True
    return _State(char_class), state not in (_State(char_class), _State.ANY_TEXT)


class Pretokenizer:
    """Vectorized pre-tokenizer that uses lookup tables of code point classes and composed state transitions."""

    def __init__(self) -> None:
        self._classes = _build_code_point_classes()
        self._starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _State
            ]
        ).ravel()
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in _CharClass
        ]
        transitions += [
            (_transition(_State.NOTHING, char_class)[0],) * len(_State)
            for char_class in _CharClass
        ]
        single_steps = list(transitions)
        for transition in transitions:
            transitions += {
                _compose_transitions(transition, step) for step in single_steps
            } - set(transitions)
        compositions = [
            transitions.index(_compose_transitions(first, second))
            for first in transitions
            for second in transitions
        ]
        self._compositions = np.array(compositions, np.int32)
        self._final_states = np.array(
            [transition[_State.NOTHING] for transition in transitions], np.uint8
        )

    def split(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return all pieces and each text's offsets into them. Invalid UTF-8 is replaced with U+FFFD."""
        strings = [text.decode(errors="replace") for text in texts]
        joined = "".join(strings)
        offsets = lengths_to_offsets([len(string) for string in strings])
        char_classes = self._kinds(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets
        )
        # Each text's first character uses a constant transition, so no state carries over from the previous text.
        transition_ids = char_classes.astype(np.int32)
        transition_ids[offsets[:-1][np.diff(offsets) > 0]] += len(_CharClass)
        states = shift_within_groups(
            self._final_states.take(self._scan(transition_ids)), offsets, _State.NOTHING
        )
        piece_starts = np.flatnonzero(
            self._starts_piece.take(states * len(_CharClass) + char_classes)
        )
        data = np.frombuffer(joined.encode(), np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        return Texts(
            data, np.append(character_starts[piece_starts], len(data))
        ), np.searchsorted(piece_starts, offsets)

    def _kinds(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        is_whitespace = char_classes == _CharClass.BLANK.value
        leading_whitespace = np.flatnonzero(
            is_whitespace
            & ~shift_within_groups(is_whitespace, offsets, True, ahead=True)
        )
        char_classes[leading_whitespace] = np.where(
            code_points[leading_whitespace] == ord(" "),
            _CharClass.SPACE_BEFORE_TEXT,
            _CharClass.BLANK_BEFORE_TEXT,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
        )
        for suffix in _SHORT_ENDINGS + _LONG_ENDINGS:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for distance, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            char_classes[matches] = (
                _CharClass.APOSTROPHE_OF_SHORT_ENDING
                if len(suffix) == 1
                else _CharClass.APOSTROPHE_OF_LONG_ENDING
            )
        return char_classes

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(transition_ids) < 2:
            return transition_ids
        scanned = transition_ids.copy()
        scanned[1::2] = self._scan(
            self._compose(transition_ids[:-1:2], transition_ids[1::2])
        )
        scanned[2::2] = self._compose(scanned[1:-1:2], transition_ids[2::2])
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._compositions.take(first * len(self._final_states) + second)


def _compose_transitions(
    first: tuple[_State, ...], second: tuple[_State, ...]
) -> tuple[_State, ...]:
    return tuple(second[state] for state in first)


def _build_code_point_classes() -> np.ndarray:
    class_by_category = {
        "L": _CharClass.LETTER,
        "N": _CharClass.NUMBER,
        "Z": _CharClass.BLANK,
    }
    categories = "".join(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )[::2]
    category_codes = np.frombuffer(categories.encode(), np.uint8)
    classes = np.full(len(category_codes), _CharClass.OTHER, np.uint8)
    for category, char_class in class_by_category.items():
        classes[category_codes == ord(category)] = char_class
    for hex_ranges, char_class in (
        (_EXTRA_LETTER_RANGES, _CharClass.LETTER),
        (_EXTRA_NUMBER_RANGES, _CharClass.NUMBER),
        (_WHITESPACE_CONTROL_RANGES, _CharClass.BLANK),
    ):
        for bounds in (hex_range.split("-") for hex_range in hex_ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes
