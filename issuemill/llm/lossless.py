"""Lossless tokenizers that map each token to bytes, so two tokenizations can be aligned."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from issuemill.llm.batches import PieceCache, build_list_array, unpack_list_array
from issuemill.llm.vocabulary import PieceEncoder, split_texts, can_split_at_words

Encode = Callable[[list[str]], pa.ListArray]

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it overrides the
# model's setting, because later fields take precedence.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def mask_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Replace each list with an empty list where `mask` is false."""
    return lists if mask.all() else pc.if_else(mask, lists, pa.scalar([], lists.type))


@dataclass(frozen=True)
class LosslessTokenizer:
    """A table of bytes per token ID, a per-task encoder factory, and a word-boundary flag.

    If `at_words` is true, encoding the pieces from `split_texts` gives the same IDs as encoding the
    full text.
    """

    tokens: pa.BinaryArray
    start: Callable[[], Encode]
    at_words: bool

    @property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token ID."""
        return pc.binary_length(self.tokens).to_numpy()

    def memo(self) -> PieceCache:
        """Return a caching encoder. Pieces that do not round-trip to the same bytes get no IDs."""
        encode = self.start()

        def encode_and_validate(pieces: list[str]) -> pa.ListArray:
            ids = encode(pieces)
            offsets, flat_ids = unpack_list_array(ids)
            decoded = pc.binary_join(
                build_list_array(offsets, self.tokens.take(flat_ids)), b""
            )
            is_lossless = pc.equal(decoded, pa.array(pieces, pa.binary()))
            return mask_lists(ids, is_lossless.to_numpy(zero_copy_only=False))

        return PieceCache(encode_and_validate)


def load_byte_level_tokenizer(tokenizer_json: str) -> LosslessTokenizer:
    """Load a byte-level tokenizer from `tokenizers` JSON, treating special tokens as plain text."""
    spec = json.loads(tokenizer_json)
    spec["added_tokens"] = [
        token for token in spec["added_tokens"] if not token["special"]
    ]
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    tokens = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
    )
    spec_json = json.dumps(spec)
    return LosslessTokenizer(
        tokens, lambda: PieceEncoder(spec_json).encode, can_split_at_words(spec)
    )


def load_sentencepiece_tokenizer(model: bytes) -> LosslessTokenizer:
    """Load a SentencePiece model without its dummy prefix. The caller adds the leading space."""

    def create_encoder() -> Encode:
        encoder = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
        return lambda texts: pa.array(
            encoder.encode(texts, num_threads=1), pa.list_(pa.uint32())
        )

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        processor.id_to_piece(i).replace(_PIECE_SPACE, " ")
        for i in range(processor.vocab_size())
    ]
    tokens = [
        (
            bytes([int(piece.strip("<>"), 16)])
            if processor.is_byte(token_id)
            else piece.encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    # Merges cannot cross a word boundary if no vocabulary piece contains one.
    at_words = len(split_texts(pa.array(pieces), at_words=True).flatten()) == len(
        pieces
    )
    return LosslessTokenizer(pa.array(tokens, pa.binary()), create_encoder, at_words)
