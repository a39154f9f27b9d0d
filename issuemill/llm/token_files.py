"""Store a corpus as a single stream of token ids in entropy-coded blocks.

Directory layout:

    frequencies/       token_id, frequency: the frequency table shared by all blocks
    blocks/shard=N/    the compressed blocks; shards are in ascending doc_id order
    manifest.json      the totals, written last so that incomplete output is never read

Each block contains whole documents and can be decoded with only the frequency table. Its checkpoint
consists of `start`, its offset in the stream, and `lane_states`, the coder state at that offset.
`checksum` is the CRC-32 of the offset, document lengths and token ids. Uncompressed Parquet is used
only as a container, so that Spark can commit the files safely on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.llm.batches import (
    PieceCache,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    slice_rows_by_size,
    split_batches,
    build_string_array,
)
from issuemill.llm.frames import ROW_GROUP_OPTIONS, select_id_and_text, stored
from issuemill.llm.rans import RansCoder, normalize_frequencies
from issuemill.llm.vocabulary import PieceEncoder, split_texts
from issuemill.storage.files import Folder, join_path

FORMAT = "interleaved-rans-1"
_MANIFEST_FILE = "manifest.json"
_BLOCK_HEADER_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>"
)
_RAW_BLOCK_SCHEMA = (
    f"{_BLOCK_HEADER_SCHEMA}, ids binary, symbols array<long>, counts array<long>"
)
_COMPRESSED_BLOCK_SCHEMA = (
    f"{_BLOCK_HEADER_SCHEMA}, lane_states binary, stream binary, checksum long"
)


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def _checksum(start: int, doc_lengths: np.ndarray, token_ids: np.ndarray) -> int:
    header = np.append(start, doc_lengths).astype("<i8")
    return zlib.crc32(token_ids.astype("<u4", copy=False), zlib.crc32(header))


def _tokenize_shard(
    encoder: PieceEncoder,
    end_id: int,
    block_tokens: int,
    docs: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one shard of sorted documents into blocks, with `start` relative to the shard."""
    cache, start = PieceCache(encoder.encode), 0
    for batch in split_batches(docs, "text"):
        offsets, values = unpack_list_array(
            cache.expand(split_texts(batch["text"], encoder.at_words))
        )
        all_ids = np.insert(values.to_numpy(), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        all_lengths = np.diff(offsets)
        for rows in slice_rows_by_size(all_lengths, block_tokens):
            ids = all_ids[offsets[rows.start] : offsets[rows.stop]]
            lengths = all_lengths[rows]
            counts = np.bincount(ids)
            block = {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": [start],
                "n_tokens": [len(ids)],
                "doc_ids": build_list_array([0, len(lengths)], batch["doc_id"][rows]),
                "doc_lengths": [lengths],
                "ids": [ids.astype(_id_type(max(encoder.n_ids, end_id + 1))).tobytes()],
                "symbols": [np.flatnonzero(counts)],
                "counts": [counts[counts > 0]],
            }
            yield pa.RecordBatch.from_pydict(block)
            start += len(ids)


def _compress_blocks(
    frequencies: np.ndarray, shard_starts: np.ndarray, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in blocks:
        for row in range(len(batch)):
            ids = np.frombuffer(
                batch["ids"][row].as_buffer(), _id_type(len(frequencies))
            )
            start = (
                int(shard_starts[batch["shard"][row].as_py()])
                + batch["start"][row].as_py()
            )
            lane_states, stream = coder.encode(ids)
            block = {
                name: batch[name][row : row + 1] for name in batch.schema.names[:-1]
            } | {
                "start": [start],
                "lane_states": [lane_states],
                "stream": [stream],
                "checksum": [
                    _checksum(start, batch["doc_lengths"][row].values.to_numpy(), ids)
                ],
            }
            yield pa.RecordBatch.from_pydict(block)


def _decode_documents(
    frequencies: np.ndarray, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in blocks:
        for row in range(len(batch)):
            [block] = batch[row : row + 1].to_pylist()
            lengths = np.array(block["doc_lengths"], np.int64)
            ids = coder.decode(block["lane_states"], block["stream"], block["n_tokens"])
            if _checksum(block["start"], lengths, ids) != block["checksum"]:
                raise ValueError(
                    f"damaged block: wrong checksum at token {block['start']}"
                )
            offsets = lengths_to_offsets(lengths)
            documents = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "n_tokens": lengths,
                "ids": build_string_array(4 * offsets, ids, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(documents)


def _to_dense_array(pairs_df: DataFrame, size: int = 0) -> np.ndarray:
    """Collect (index, value) rows, one per token id or shard, into a dense array."""
    indices, values = (column.to_numpy() for column in pairs_df.toArrow().columns)
    dense = np.zeros(max(size, indices.max(initial=0) + 1), np.int64)
    dense[indices] = values
    return dense


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    block_tokens: int = 1 << 19,
) -> TokenFiles:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new directory.

    Null texts are treated as empty and stored as just `end_id`. Null ids sort first, rows that
    share an id are ordered by text, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces a valid directory with no blocks.

    Texts are shuffled and tokenized once. Only one value per token id and one per shard are
    collected to the driver. The number of shards equals the number of shuffle partitions.
    """
    spark = docs.sparkSession
    encoder = PieceEncoder(tokenizer_json)
    vocab_size = max(encoder.n_ids, end_id + 1)
    sharded_df = select_id_and_text(docs).repartitionByRange("doc_id")
    sorted_df = sharded_df.sortWithinPartitions("doc_id", "text")
    tokenize = partial(_tokenize_shard, encoder, end_id, block_tokens)
    raw_blocks_df = stored(
        sorted_df.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA), "token-blocks"
    )

    counts_by_token = raw_blocks_df.select(
        F.inline(F.arrays_zip("symbols", "counts"))
    ).groupBy("symbols")
    frequencies = normalize_frequencies(
        _to_dense_array(counts_by_token.sum("counts"), vocab_size)
    )
    shard_starts = lengths_to_offsets(
        _to_dense_array(raw_blocks_df.groupBy("shard").sum("n_tokens"))
    )

    frequency_table = pa.table(
        {"token_id": np.arange(vocab_size), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        join_path(path, "frequencies")
    )
    compress = partial(_compress_blocks, frequencies, shard_starts)
    blocks_df = raw_blocks_df.drop("symbols", "counts").mapInArrow(
        compress, _COMPRESSED_BLOCK_SCHEMA
    )
    writer = blocks_df.sortWithinPartitions("shard", "start").write.partitionBy("shard")
    writer.options(**ROW_GROUP_OPTIONS).parquet(
        join_path(path, "blocks"), compression="none"
    )
    manifest = {"format": FORMAT, "end_id": end_id, "n_tokens": int(shard_starts[-1])}
    Folder(spark, path).add_marker(_MANIFEST_FILE, manifest)
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for a fully written directory of token files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self.manifest = Folder(spark, path).read_marker(_MANIFEST_FILE)
        if self.manifest["format"] != FORMAT:
            raise ValueError(f"{path} holds {self.manifest['format']}, not {FORMAT}")

    def blocks(self) -> DataFrame:
        """Read the compressed blocks without decoding them."""
        return self.spark.read.schema(_COMPRESSED_BLOCK_SCHEMA).parquet(
            join_path(self.path, "blocks")
        )

    def documents(
        self, first_token: int = 0, end_token: int | None = None
    ) -> DataFrame:
        """Decode, in parallel, the documents that overlap a token range (all by default).

        Returns `doc_id`, `start`, `n_tokens` and `ids` (little-endian unsigned 32-bit integers).
        Only blocks that overlap the range are decoded. A corrupt block fails the job.
        """
        end_token = self.manifest["n_tokens"] if end_token is None else end_token
        start = F.col("start")
        overlaps = (start < end_token) & (start + F.col("n_tokens") > first_token)
        frequencies = _to_dense_array(
            self.spark.read.parquet(join_path(self.path, "frequencies"))
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        decode = partial(_decode_documents, frequencies)
        return (
            self.blocks().filter(overlaps).mapInArrow(decode, schema).filter(overlaps)
        )
