r"""Regex-free pre-tokenization for byte-level BPE.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

computed with a small finite-state machine over character classes. Each character defines a state
transition function. Function composition is associative, so one prefix scan gives the state at every
character in a batch; see Mytkowicz et al., "Data-Parallel Finite-State Machines" (2014). Only a few
distinct functions can occur, so each is encoded as a byte and composition is a table lookup.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from issuemill.llm.batches import (
    build_list_array,
    build_string_array,
    unpack_string_array,
)

# Character classes. Letters used in contractions have their own classes; `_END` terminates each text.
_CHAR_CLASSES = range(11)
_LETTER, _STMD, _RV, _L, _E, _NUMBER, _SIGN, _QUOTE, _SPACE, _WHITE, _END = (
    _CHAR_CLASSES
)

# States describe the current pre-token. `_AFTER_RV` means an apostrophe followed by r or v.
_STATES = range(9)
(
    _START,
    _LETTERS,
    _NUMBERS,
    _SIGNS,
    _AFTER_QUOTE,
    _AFTER_RV,
    _AFTER_L,
    _SPACED,
    _BLANK,
) = _STATES

# Boundary flags: a transition can split before the current character, the previous one, or both.
_CUT_HERE, _CUT_BEFORE = 1, 2

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPECIAL_CHAR_CLASSES = {
    _SPACE: b" ",
    _QUOTE: b"'",
    _STMD: b"stmd",
    _RV: b"rv",
    _L: b"l",
    _E: b"e",
}

_RUN_STATES = {
    **dict.fromkeys([_LETTER, _STMD, _RV, _L, _E], _LETTERS),
    _NUMBER: _NUMBERS,
    _SIGN: _SIGNS,
    _QUOTE: _SIGNS,
}
_OPENING_STATES = {
    **_RUN_STATES,
    _QUOTE: _AFTER_QUOTE,
    _SPACE: _SPACED,
    _WHITE: _BLANK,
    _END: _START,
}
_CONTRACTIONS = {
    (_AFTER_QUOTE, _STMD): _START,
    (_AFTER_QUOTE, _RV): _AFTER_RV,
    (_AFTER_QUOTE, _L): _AFTER_L,
    (_AFTER_RV, _E): _START,
    (_AFTER_L, _L): _START,
}


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the boundary flags for a character of the given class."""
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (_AFTER_RV, _AFTER_L):
        # The contraction did not match, so the letter after the apostrophe started a new word.
        next_state, boundary_flags = _transition(_LETTERS, char_class)
        return next_state, boundary_flags | _CUT_BEFORE
    if state in (_SPACED, _BLANK) and char_class != _END:
        if char_class not in _RUN_STATES:
            return _OPENING_STATES[char_class], 0
        # Split off the last whitespace character. It prefixes the next pre-token only if it is a space.
        if state == _SPACED:
            return _RUN_STATES[char_class], _CUT_BEFORE
        return _OPENING_STATES[char_class], _CUT_BEFORE | _CUT_HERE
    if _RUN_STATES.get(char_class) == (_SIGNS if state == _AFTER_QUOTE else state):
        return _RUN_STATES[char_class], 0
    return _OPENING_STATES[char_class], _CUT_HERE


def _character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = build_string_array(_character_offsets(data), data, pa.string())
    table = np.full(len(characters), _SIGN, np.uint8)
    for char_class, predicate in [
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ]:
        table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    for char_class, code_points in {
        _WHITE: _WHITE_SPACE,
        **_SPECIAL_CHAR_CLASSES,
    }.items():
        table[list(code_points)] = char_class
    return table


def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable transition functions, as rows of states, and their composition table.

    Single-character functions come first, so a character class is also the index of its function.
    """

    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    generators = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CHAR_CLASSES
    ]
    functions = list(generators)
    for function in functions:
        functions += sorted(
            {compose(function, f) for f in generators}.difference(functions)
        )
    compositions = [
        [functions.index(compose(f, g)) for g in functions] for f in functions
    ]
    return np.array(functions, np.uint8), np.array(compositions, np.uint8)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


class PreTokenizer:
    """Vectorized pre-tokenizer for batches of texts."""

    def __init__(self) -> None:
        self._classes = _build_class_table()
        functions, self._products = _build_transition_monoid()
        boundary_flags = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CHAR_CLASSES]
                for state in _STATES
            ]
        )
        self._cuts_after = boundary_flags[functions[:, _START]].astype(np.uint8)

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the composition of every prefix in linear time by recursing on adjacent pairs."""
        prefixes = functions.copy()
        if len(functions) > 1:
            prefixes[1::2] = self._scan(
                _table_lookup(self._products, functions[:-1:2], functions[1::2])
            )
            prefixes[2::2] = _table_lookup(
                self._products, prefixes[1:-1:2], functions[2::2]
            )
        return prefixes

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text losslessly into zero-copy pre-tokens. `texts` must not contain nulls."""
        text_offsets, data = unpack_string_array(texts)
        char_offsets = _character_offsets(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        text_boundaries = np.searchsorted(char_offsets, text_offsets)
        classes = np.insert(self._classes.take(code_points), text_boundaries, _END)

        boundary_flags = _table_lookup(
            self._cuts_after, self._scan(classes[:-1]), classes[1:]
        )
        is_boundary = boundary_flags & _CUT_HERE != 0
        is_boundary[:-1] |= boundary_flags[1:] & _CUT_BEFORE != 0
        # Keep only the last end marker, as the final offset; the others duplicate the next text's start.
        offsets = char_offsets[
            np.delete(is_boundary, text_boundaries[1:-1] + np.arange(len(texts) - 1))
        ]
        pre_tokens = build_string_array(offsets, data, pa.string())
        return build_list_array(np.searchsorted(offsets, text_offsets), pre_tokens)
