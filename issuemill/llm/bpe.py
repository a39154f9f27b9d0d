"""Byte-pair encoding and decoding using the vocabulary of a tokenizer file.

The file's normalizer and pre-tokenizer split text into words. Merging is implemented here on a
contiguous rank array: the symbols of all uncached words in a batch are concatenated, and each
position holds the rank of the merge with its right neighbour. Each pass finds the minimum rank in
every word, merges that pair and recomputes the two adjacent ranks, until no merges remain.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from issuemill.llm.batches import (
    PieceCache,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    split_batches,
    build_string_array,
    unpack_string_array,
)
from issuemill.llm.frames import select_id_and_text
from issuemill.llm.vocabulary import split_texts, can_split_at_words

_NO_MERGE = np.iinfo(np.int32).max
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """BPE merge rules, given as rows of (left id, right id, merged id) in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.T
        pairs = (left << 32) | right
        ranks = np.arange(len(merges))
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, _NO_MERGE).astype(np.int32)
        token_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(token_ranks, self._merged, ranks)
        self._ranks_only_rise = bool(
            (np.maximum(token_ranks[left], token_ranks[right]) < ranks).all()
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each position. Merges never cross words."""
        right = np.minimum(positions + 1, len(symbols) - 1)
        pairs = (symbols[positions] << 32) | symbols[right]
        idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[idx] == pairs)
            & (right > positions)
            & (word_ids[right] == word_ids[positions])
        )
        return np.where(can_merge, self._pair_ranks[idx], _NO_MERGE)

    def _boundaries_to_delete(
        self, candidates: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select which of each word's minimum-rank positions to merge in this pass.

        If no merge can enable a lower-ranked one, all non-overlapping candidates are merged at
        once, left to right. A very long word then needs one pass per distinct merge rather than
        one per symbol.
        """
        if not self._ranks_only_rise:
            return candidates[np.diff(word_ids[candidates], prepend=-1) > 0]
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        return candidates[(candidates - run_starts) % 2 == 0]

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words and return the token ids and new word lengths."""
        input_word_ids = word_ids = np.repeat(np.arange(len(lengths)), lengths)
        tokens, input_idx = np.full(len(symbols), -1), np.arange(len(symbols))
        ranks = self._ranks_at(input_idx, symbols, word_ids)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            n_symbols = np.diff(starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), n_symbols)
            is_active = min_ranks != _NO_MERGE
            tokens[input_idx[~is_active]] = symbols[~is_active]

            positions = self._boundaries_to_delete(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_ids
            )
            symbols[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[positions] = is_stale[np.maximum(positions - 1, 0)] = True
            symbols, word_ids, input_idx, ranks = (
                arr[is_active] for arr in (symbols, word_ids, input_idx, ranks)
            )
            stale_idx = np.flatnonzero(is_stale[is_active])
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, word_ids)
        is_token = tokens >= 0
        return tokens[is_token], np.bincount(
            input_word_ids[is_token], minlength=len(lengths)
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to their own byte. Other bytes use code points from U+0100 up.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"tokenizers are not supported that use {', '.join(unsupported)}"
        )


class BpeCodec:
    """BPE encoder and decoder built from a tokenizer file, serializable for use on executors."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._at_words = can_split_at_words(spec)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = {token: vocab[token] for token in vocab if len(token) == 1}
        self._last_ids = {
            token[0]: vocab[token] for token in vocab if token[1:] == suffix
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        self._is_byte_level = bool(spec["decoder"])
        char_to_byte = _build_char_to_byte_map() if self._is_byte_level else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, text))
                if char_to_byte.keys() >= set(text)
                else text.encode()
            )
            for text, token_id in (vocab | self._special_ids).items()
        }
        # The last entry is a null sentinel for all out-of-range ids.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def _words_of(self, piece: str) -> Iterator[list[int]]:
        """Yield each word as a list of character ids. A special token is a single-symbol word."""
        for i, text in enumerate(self._special.split(piece)):
            if i % 2:
                yield [self._special_ids[text]]
                continue
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            for word, _ in (
                self._splitter.pre_tokenize_str(text) if self._splitter else [(text, 0)]
            ):
                symbols = [
                    *map(self._inner_ids.get, word[:-1]),
                    self._last_ids.get(word[-1:]),
                ]
                yield (
                    [s for s in symbols if s is not None]
                    if None in symbols
                    else symbols
                )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        symbols, lengths, piece_offsets = [], [], [0]
        for piece in pieces:
            for word in self._words_of(piece):
                symbols += word
                lengths.append(len(word))
            piece_offsets.append(len(lengths))
        ids, lengths = self._merges.merge(
            np.array(symbols, np.int64), np.array(lengths, np.int64)
        )
        return build_list_array(
            lengths_to_offsets(lengths)[piece_offsets], ids.astype(np.uint32)
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into `doc_id`, `n_tokens` and `ids`."""
        cache = PieceCache(self._encode_pieces)
        for batch in split_batches(batches, "text"):
            offsets, ids = unpack_list_array(
                cache.expand(split_texts(batch["text"], self._at_words))
            )
            packed = build_string_array(
                4 * offsets, ids.to_numpy().astype("<u4"), pa.binary()
            )
            encoded = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": packed,
            }
            yield pa.RecordBatch.from_pydict(encoded)

    def decode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Decode the `ids` column of each batch and append the result as `decoded`."""
        is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        for batch in split_batches(batches, "ids"):
            offsets, data = unpack_string_array(batch["ids"])
            ids = np.minimum(data.view("<u4"), len(self._spellings) - 1)
            is_known = is_token[ids]
            token_bytes = self._spellings.take(ids[is_known])
            tokens = build_list_array(
                lengths_to_offsets(is_known)[offsets // 4], token_bytes
            )
            joined = pc.binary_join(tokens, b"" if self._is_byte_level else b" ")
            texts = [text.decode(errors="replace") for text in joined.to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode each row into `doc_id`, `n_tokens` and `ids`, packed as little-endian uint32.

    Texts are encoded without truncation, padding or added tokens; special token strings map to
    their ids. A null text is treated as empty and has no ids. Rows are processed independently
    with no shuffle, so null ids and duplicate rows pass through, and empty input produces no rows.
    Other columns are dropped.
    """
    return select_id_and_text(docs).mapInArrow(codec.encode_batches, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` text.

    Byte-level tokenizers reconstruct the text, replacing invalid UTF-8 with U+FFFD. Tokenizers
    without a decoder return space-separated tokens. Unknown ids are skipped, and null `ids` are
    treated as empty.
    """
    ids = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    decoded = ids.mapInArrow(
        codec.decode_batches, "doc_id long, ids binary, decoded string"
    )
    return decoded.drop("ids")


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return the `encode` columns plus `decoded`, the text a model would see, in a single pass."""
    return select_id_and_text(docs).mapInArrow(
        lambda batches: codec.decode_batches(codec.encode_batches(batches)),
        f"{_ENCODED_SCHEMA}, decoded string",
    )
