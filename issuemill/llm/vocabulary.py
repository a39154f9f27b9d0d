"""Tokenizer loading, and splitting text at boundaries that preserve its tokenization."""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from issuemill.llm.batches import (
    build_list_array,
    build_string_array,
    unpack_string_array,
)

# Split pattern for vocabularies with end-of-word markers: contractions, letters, one digit, symbols.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizers that always split before whitespace and after a word's last letter.
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps that never operate across those boundaries.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Return the contents of the file located by `get_tokenizer_path`."""
    return get_tokenizer_path(name, directory).read_text(encoding="utf-8")


def _flatten_steps(stage: dict[str, Any] | None) -> list[dict[str, Any]]:
    if not stage:
        return []
    if stage["type"] != "Sequence":
        return [stage]
    children = stage.get("normalizers") or stage.get("pretokenizers") or []
    return [step for child in children for step in _flatten_steps(child)]


def can_split_at_words(spec: dict[str, Any]) -> bool:
    """Check whether the pieces from `split_texts` encode to the same token IDs as the whole text."""

    def matches_any(
        step: dict[str, Any], templates: tuple[dict[str, Any], ...]
    ) -> bool:
        return any(
            all(step.get(key) == value for key, value in template.items())
            for template in templates
        )

    steps = _flatten_steps(spec["normalizer"]) + _flatten_steps(spec["pre_tokenizer"])
    token_spans_boundary = any(
        re.search(r"[\s,.]", token["content"]) or token["lstrip"] or token["rstrip"]
        for token in spec["added_tokens"]
    )
    return (
        not token_spans_boundary
        and any(matches_any(step, _WORD_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _WORD_PRE_TOKENIZERS + _WORD_LOCAL_STEPS)
            for step in steps
        )
    )


def split_texts(texts: pa.Array, at_words: bool) -> pa.ListArray:
    """Split each text losslessly into words if `at_words` is set; otherwise keep it as one piece.

    Splits occur before a space or line feed that follows a visible character, and between an ASCII
    letter and a comma or period.
    """
    text_offsets, data = unpack_string_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        is_visible_char_end = (data > 0x20) & (data < 0x7F)
        # Two-byte characters from U+00C0 onward are never whitespace.
        is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_whitespace = (data == ord(" ")) | (data == ord("\n"))
        is_punctuation = (data == ord(",")) | (data == ord("."))
        is_boundary[1:-1] = (is_visible_char_end[:-1] & is_whitespace[1:]) | (
            is_letter[:-1] & is_punctuation[1:]
        )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(
        np.searchsorted(boundaries, text_offsets),
        build_string_array(boundaries, data, pa.string()),
    )


class PieceEncoder:
    """Encodes pieces of text with the tokenizers library, without truncation or padding.

    Pre-tokenization dominates the library's runtime. A plain byte-level tokenizer never splits a
    Latin-letter word with its leading space, so such words are passed directly to the model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.at_words = can_split_at_words(spec)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = 1 + max(self._tokenizer.get_vocab().values())

        self._one_word = re.compile("(?!)")
        self._spelling = {}
        is_plain = self.at_words and not spec["normalizer"]
        has_added_words = any(
            token["content"].isalpha() for token in spec["added_tokens"]
        )
        if (
            is_plain
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
            and not has_added_words
        ):
            letters = string.ascii_letters + "".join(
                filter(str.isalpha, map(chr, range(192, 384)))
            )
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(char): pre_tokenize(char)[0][0] for char in f" {letters}"
            }
            self._one_word = re.compile(f" ?[{letters}]+")

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """Return the token IDs of each piece."""
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for piece in pieces:
            if self._one_word.fullmatch(piece):
                ids += [token.id for token in tokenize(piece.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(piece, add_special_tokens=False).ids
            offsets.append(len(ids))
        return build_list_array(offsets, np.array(ids, np.uint32))
