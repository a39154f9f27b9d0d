"""Byte-level BPE from a ranks file: encode texts to token ids and byte offsets, and decode them.

`pretokenize` splits a batch into pieces. Each distinct piece is encoded once and cached. As in
tiktoken, a piece that is already in the vocabulary is emitted as a single token. Otherwise, the
adjacent pair that forms the lowest-ranked token is merged, leftmost first, until no merges remain.

Every step runs in the task that reads the text, so there is no shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_zero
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
from issuemill.llm.pretokenize import PreTokenizer
from issuemill.llm.vocabulary import read_tokenizer

_NO_TOKEN = np.iinfo(np.int32).max
# Pieces up to this size use the vectorized merge. Longer ones would be rescanned too many times.
_SHORT_PIECE_BYTES = 48


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read `<base64 token> <rank>` lines into a token-to-rank map. The rank is also the id."""
    entries = map(str.split, read_tokenizer(name, folder).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


class ByteCodec:
    """Encodes and decodes Arrow arrays using a ranked vocabulary that covers all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NO_TOKEN))
        self._pairs = np.array(pairs)
        self._merged = np.array(merged, np.int32)
        self._byte_merges = self._merge_of(self._byte_ids[:, None], self._byte_ids)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each (left, right) pair, or `_NO_TOKEN` if none exists."""
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NO_TOKEN)

    def _merge_once(
        self, ids: np.ndarray, merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's lowest-ranked merge. `merges` holds the merged id per adjacent pair."""
        rows = np.arange(len(ids))
        best = merges.argmin(axis=1)
        width = ids.shape[1] - 1
        is_before_merge = np.arange(width) < best[:, None]
        new_ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
        new_ids[rows, best] = merges[rows, best]
        merges = np.where(is_before_merge, merges[:, :-1], merges[:, 1:])
        for position in (best - 1, best):
            row = rows[(position >= 0) & (position < width - 1)]
            left = position[row]
            merges[row, left] = self._merge_of(
                new_ids[row, left], new_ids[row, left + 1]
            )
        return new_ids, merges

    def _merge_short(
        self, pieces: pa.Array, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the pieces selected by `mask`, yielding (piece indices, id rows) as they finish.

        Pieces with the same number of symbols are stacked in one matrix. Each merge removes a
        column, after which the pieces whose byte length matches the new width are appended.
        """
        offsets, data = unpack_string_array(pieces)
        lengths = np.where(mask, np.diff(offsets), 0)
        max_width = lengths.max(initial=0)
        indices = np.zeros(0, np.int64)
        ids = merges = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            raw = data[offsets[new_indices, None] + np.arange(width)]
            initial_merges = np.full(raw.shape, _NO_TOKEN, np.int32)
            initial_merges[:, :-1] = self._byte_merges[raw[:, :-1], raw[:, 1:]]
            indices = np.append(indices, new_indices)
            ids = np.vstack([ids, self._byte_ids[raw]])
            merges = np.vstack([merges, initial_merges])
            can_merge = merges.min(axis=1) < _NO_TOKEN
            yield indices[~can_merge], ids[~can_merge]
            indices = indices[can_merge]
            ids, merges = self._merge_once(ids[can_merge], merges[can_merge])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece in O(n log n) time using a min-heap of candidate merges."""
        end_of = {start: start + 1 for start in range(len(piece))}
        start_of = {end: start for start, end in end_of.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(mid: int) -> None:
            if (
                0 < mid < len(piece)
                and (token := piece[start_of[mid] : end_of[mid]]) in self._ranks
            ):
                heapq.heappush(
                    heap, (self._ranks[token], start_of[mid], mid, end_of[mid])
                )

        for mid in end_of:
            push_candidate(mid)
        while heap:
            _, start, mid, end = heapq.heappop(heap)
            if (start_of.get(mid), end_of.get(mid)) == (start, end):
                del start_of[mid], end_of[mid]
                start_of[end], end_of[start] = start, end
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_of.items()]

    def _merge(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each piece."""
        encoded = [text.encode() for text in texts]
        pieces = pa.array(encoded, pa.binary())
        vocab_ids = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in encoded], np.int32
        )
        is_token = vocab_ids < _NO_TOKEN
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        results = [(np.flatnonzero(is_token), vocab_ids[is_token, None])]
        results += self._merge_short(pieces, is_short & ~is_token)
        for i in np.flatnonzero(~is_short & ~is_token):
            results.append(([i], np.array([self._merge_long(encoded[i])], np.int32)))
        piece_idx = np.concatenate(
            [np.repeat(indices, ids.shape[1]) for indices, ids in results]
        )
        ids = np.concatenate([ids.ravel() for _, ids in results])[
            piece_idx.argsort(kind="stable")
        ]
        return build_list_array(
            lengths_to_offsets(np.bincount(piece_idx, minlength=len(texts))), ids
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode rows in small batches, replacing `text` with `ids` and `ends`."""
        cache = PieceCache(self._merge)
        sizes = np.diff(unpack_string_array(self._tokens)[0])
        for batch in split_batches(batches, "text"):
            ids = cache.expand(self._splitter.split(batch["text"]))
            offsets, flat_ids = unpack_list_array(ids)
            byte_offsets = lengths_to_offsets(sizes[flat_ids.to_numpy()])
            ends = (
                byte_offsets[1:]
                - np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
            ).astype("i4")
            encoded = batch.drop_columns("text").append_column("ids", ids)
            yield encoded.append_column("ends", build_list_array(offsets, ends))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Raises an error if an id is not in the vocabulary."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        byte_offsets, data = unpack_string_array(tokens)
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return build_string_array(byte_offsets[row_offsets], data, pa.binary())


def encode(docs: DataFrame, codec: ByteCodec, with_decoded: bool = False) -> DataFrame:
    """Encode each row into `doc_id`, `ids` and `ends`, the end byte offset of each token.

    `with_decoded` adds a `decoded` column of bytes, decoded from the ids in the same task.

    A null text is treated as empty and has no tokens. Texts and words are never truncated, and
    special token strings are encoded as ordinary text. Invalid UTF-8 is replaced with U+FFFD. Each
    input row produces one output row, including duplicates and rows with a null id. Other columns
    are dropped, and empty input produces no rows.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in codec.encode(batches):
            yield (
                batch.append_column("decoded", codec.decode(batch["ids"]))
                if with_decoded
                else batch
            )

    schema = (
        "doc_id long, ids array<int>, ends array<int>"
        + ", decoded binary" * with_decoded
    )
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(ids: Column | str, codec: ByteCodec) -> Column:
    """Decode an array of ids to bytes (empty for null). A slice of ids may end mid-character."""
    return F.arrow_udf(lambda id_lists: codec.decode(id_lists), "binary")(ids)


def token_ids_in_byte_range(
    ids: Column, ends: Column, start: Column | int, end: Column | int
) -> Column:
    """Return the ids of tokens overlapping the byte range [`start`, `end`), for partial decoding."""
    return F.filter(
        ids, lambda _, i: (ends[i] > start) & (null_to_zero(F.get(ends, i - 1)) < end)
    )
