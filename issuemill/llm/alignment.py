"""Align two tokenizations of a corpus, as required for cross-vocabulary distillation.

Token boundaries shared by tokenizers A and B split a text into *groups*. A *link* is a pair of
tokens whose byte ranges overlap. Texts are split into byte-range chunks, and each chunk is
tokenized and aligned independently to produce a fragment (see `fragments`). The chunks of a long
text are distributed across tasks, and a tree reduction merges their fragments. Single-chunk texts
are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty, null_to_zero
from issuemill.llm import fragments
from issuemill.llm.batches import (
    SLICE_BYTES,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    split_batches,
    unpack_string_array,
    sum_by_key,
)
from issuemill.llm.fragments import AlignedSegments
from issuemill.llm.frames import collect_most_frequent, stored
from issuemill.llm.lossless import LosslessTokenizer, mask_lists
from issuemill.llm.vocabulary import split_texts

Batches = Iterable[pa.RecordBatch]

_CHUNK_KEY_SCHEMA = "doc_id long, row_no long, chunk_no long"
_FAN_IN = 16
_LINK_BATCH_SIZE = 1 << 19
# Each pair and its counts take 17 bytes, so this caps the broadcast at 17 MiB.
MAX_BROADCAST_PAIRS = 1 << 20


def _split_into_chunks(
    chunk_bytes: int, at_words: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk as a `start`/`end` byte range within a `text` extended to word boundaries.

    A word is split at most once, so no byte is tokenized more than twice.
    """
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        word_offsets, data = unpack_string_array(
            split_texts(row["text"], at_words).flatten()
        )
        splits = np.arange(chunk_bytes, len(data), chunk_bytes)
        splits = splits[
            np.unique(np.searchsorted(word_offsets, splits), return_index=True)[1]
        ]
        for chunk_no, (start, end) in enumerate(pairwise([0, *splits, len(data)])):
            base = word_offsets[np.searchsorted(word_offsets, start, "right") - 1]
            text = (
                data[base : word_offsets[np.searchsorted(word_offsets, end)]]
                .tobytes()
                .decode()
            )
            chunk = {
                "text": text,
                "chunk_no": chunk_no,
                "start": start - base,
                "end": end - base,
            }
            columns = {name: [value] for name, value in chunk.items()}
            yield pa.record_batch(
                {"doc_id": row["doc_id"], "row_no": row["row_no"], **columns}
            )


def _build_fragments(
    sides: Sequence[LosslessTokenizer], id_type: np.dtype, chunks: Batches
) -> Iterator[pa.RecordBatch]:
    """Tokenize and align each chunk, yielding its key columns and `fragment`."""
    caches = [side.memo() for side in sides]
    sizes = [side.sizes for side in sides]

    def flatten_tokens(
        id_lists: pa.ListArray, token_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets, ids = unpack_list_array(id_lists)
        byte_offsets = lengths_to_offsets(token_sizes.take(ids.to_numpy()))
        return ids.to_numpy().astype(id_type), byte_offsets[1:], byte_offsets[offsets]

    for batch in split_batches(chunks, "text", SLICE_BYTES):
        pieces = split_texts(batch["text"], all(side.at_words for side in sides))
        encoded = [cache.expand(pieces) for cache in caches]
        ids, ends, row_offsets = zip(*map(flatten_tokens, encoded, sizes))
        is_lossless = (
            np.diff(row_offsets) == pc.binary_length(batch["text"]).to_numpy()
        ).all(axis=0)
        if not is_lossless.all():
            masked = [mask_lists(id_lists, is_lossless) for id_lists in encoded]
            ids, ends, row_offsets = zip(*map(flatten_tokens, masked, sizes))
        ranges = np.column_stack([batch["start"], batch["end"]]) * is_lossless[:, None]
        chunk_fragments = fragments.split_into_fragments(
            ids, ends, row_offsets[0][:-1, None] + ranges, is_lossless
        )
        yield batch.select(["doc_id", "row_no", "chunk_no"]).append_column(
            "fragment", chunk_fragments
        )


def _merge_fragments(fragments_df: DataFrame, max_chunks: int) -> DataFrame:
    """Tree-reduce to one fragment per document, merging up to `_FAN_IN` adjacent ones at a time."""
    ordered = F.sort_array(F.collect_list(F.struct("chunk_no", "fragment")))["fragment"]
    merged = F.aggregate(ordered, fragments.identity(), fragments.compose).alias(
        "fragment"
    )
    while max_chunks > 1:
        parent = F.expr(f"chunk_no div {_FAN_IN}").alias("chunk_no")
        fragments_df = fragments_df.groupBy("doc_id", "row_no", parent).agg(merged)
        max_chunks = -(-max_chunks // _FAN_IN)
    return fragments_df


def _hash_alignment_groups(aligned: AlignedSegments, id_strings: pa.Array) -> list[str]:
    """Return the SHA-256 of each document's groups, serialized as `a1,a2|b1;a3|b2,b3`.

    A document with no groups gets ''. `id_strings` holds three entries per id: the id followed by
    a comma, a pipe and a semicolon.
    """
    doc_offsets, a_offsets, b_offsets = aligned.groups()
    group_offsets = a_offsets + b_offsets
    indices = np.empty(group_offsets[-1], np.int32)
    indices[
        np.arange(len(aligned.a)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))
    ] = aligned.a
    indices[
        np.arange(len(aligned.b)) + np.repeat(a_offsets[1:], np.diff(b_offsets))
    ] = aligned.b
    indices *= 3
    indices[a_offsets[1:] + b_offsets[:-1] - 1] += 1
    indices[group_offsets[1:] - 1] += 2
    offsets, text = unpack_string_array(id_strings.take(indices))
    spans = pairwise(offsets[group_offsets[doc_offsets]].tolist())
    return [
        hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in spans
    ]


class Alignment:
    """Token alignment between two tokenizers, computed and materialized once.

    Each `text` is prefixed with a space before tokenization. A text has no tokens if it is null,
    empty or invalid UTF-8, or if either side's token lengths do not sum to its byte length. Texts
    are never truncated, and `chunk_bytes` does not affect the result. Every row is a separate
    document, including duplicates and rows with a null `doc_id`. Other columns are ignored, and
    empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        a: LosslessTokenizer,
        b: LosslessTokenizer,
        chunk_bytes: int = 1 << 15,
    ) -> None:
        self._a_sizes, self._b_sizes = a.sizes, b.sizes
        self._n_ids = max(len(a.tokens), len(b.tokens))
        self._id_type = np.min_scalar_type(self._n_ids).newbyteorder("<")

        text = null_to_empty(
            F.concat(F.lit(" "), F.nullif(F.try_validate_utf8("text"), F.lit("")))
        )
        is_long = null_to_zero(F.octet_length("text")) >= chunk_bytes
        columns = [F.col("doc_id").cast("long"), text.alias("text")]
        # Each scan generates ids independently, so use even for short texts and odd for long ones.
        row_no = 2 * F.monotonically_increasing_id()
        single_chunk_exprs = [
            "0L as chunk_no",
            "0L as start",
            "octet_length(text) as end",
        ]
        short_docs = docs.filter(~is_long).select(*columns, row_no.alias("row_no"))
        long_docs = docs.filter(is_long).select(*columns, (row_no + 1).alias("row_no"))

        split_text = partial(_split_into_chunks, chunk_bytes, a.at_words and b.at_words)
        schema = (
            "doc_id long, row_no long, text string, chunk_no long, start long, end long"
        )
        chunks = stored(long_docs.mapInArrow(split_text, schema), "long-text-chunks")
        n_chunks, max_chunk_no = chunks.agg(
            F.count("*"), null_to_zero(F.max("chunk_no"))
        ).first()
        # Chunks are small but CPU-intensive, so target as little as about 1 MB per task.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = chunks.repartition(
            min(2 + n_chunks // 32, n_partitions), "row_no", "chunk_no"
        )

        align = partial(_build_fragments, (a, b), self._id_type)
        schema = f"{_CHUNK_KEY_SCHEMA}, fragment {fragments.FRAGMENT_SCHEMA}"
        short_fragments = short_docs.selectExpr("*", *single_chunk_exprs).mapInArrow(
            align, schema
        )
        doc_fragments = short_fragments.union(
            _merge_fragments(repartitioned.mapInArrow(align, schema), max_chunk_no + 1)
        )
        arrays = fragments.whole(F.col("fragment"))
        self._stretches = stored(
            doc_fragments.select("doc_id", "row_no", *arrays), "alignments"
        )

    def _reader(
        self,
    ) -> Callable[[Batches], Iterator[tuple[pa.RecordBatch, AlignedSegments]]]:
        """Return an executor-side function that unpacks the stored rows in small batches."""
        id_type = self._id_type
        return lambda batches: (
            (batch, AlignedSegments.of(batch, id_type))
            for batch in split_batches(batches, "steps", _LINK_BATCH_SIZE)
        )

    def groups(self) -> DataFrame:
        """Return one row per group: `doc_id`, the `start`/`end` byte range, `a_ids` and `b_ids`.

        Offsets include the space prepended to the text.
        """
        read, sizes = self._reader(), self._a_sizes

        def explode_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch, aligned in read(batches):
                doc_offsets, a_offsets, b_offsets = aligned.groups()
                rows = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
                byte_offsets = lengths_to_offsets(sizes[aligned.a])[a_offsets]
                doc_starts = byte_offsets[doc_offsets][rows]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "start": byte_offsets[:-1] - doc_starts,
                        "end": byte_offsets[1:] - doc_starts,
                        "a_ids": build_list_array(
                            a_offsets, aligned.a.astype(np.int32)
                        ),
                        "b_ids": build_list_array(
                            b_offsets, aligned.b.astype(np.int32)
                        ),
                    }
                )

        schema = "doc_id long, start long, end long, a_ids array<int>, b_ids array<int>"
        return self._stretches.mapInArrow(explode_groups, schema)

    def links(self) -> DataFrame:
        """Return one row per link: `doc_id`, both tokens, and their `start`/`end` byte overlap.

        `a_no` and `b_no` are zero-based token positions within the document. Use them as join keys
        to map a loss, label or logit between tokenizations, weighted by the byte overlap.
        """
        read = self._reader()
        sides = {
            "a": (fragments.A_ENDS, self._a_sizes),
            "b": (fragments.B_ENDS, self._b_sizes),
        }

        def explode_links(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch, aligned in read(batches):
                rows = np.repeat(np.arange(len(batch)), np.diff(aligned.offsets))
                columns = {"doc_id": batch["doc_id"].take(rows)}
                starts = []
                ends = []
                for ids, (name, (side, sizes)) in zip(
                    [aligned.a, aligned.b], sides.items()
                ):
                    n_before = aligned.tokens_before(side)
                    byte_offsets = lengths_to_offsets(sizes[ids])
                    token_idx = n_before[:-1]
                    first_token_idx = n_before[aligned.offsets][rows]
                    columns[f"{name}_no"] = token_idx - first_token_idx
                    columns[f"{name}_id"] = ids[token_idx].astype(np.int32)
                    starts.append(
                        byte_offsets[token_idx] - byte_offsets[first_token_idx]
                    )
                    ends.append(
                        byte_offsets[token_idx + 1] - byte_offsets[first_token_idx]
                    )
                overlap = {"start": np.maximum(*starts), "end": np.minimum(*ends)}
                yield pa.record_batch(columns | overlap)

        schema = "doc_id long, a_no long, a_id int, b_no long, b_id int, start long, end long"
        return self._stretches.mapInArrow(explode_links, schema)

    @cached_property
    def _pairs(self) -> DataFrame:
        """The `pair_counts` table plus a `key` column that packs both ids into one integer."""
        read, n_ids = self._reader(), self._n_ids

        def count_docs_per_pair(
            batches: Batches,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, aligned in read(batches):
                rows, a_ids, b_ids = aligned.links()
                keys = np.sort((rows * n_ids + a_ids) * n_ids + b_ids)
                yield np.unique(
                    keys[np.diff(keys, prepend=-1) > 0] % n_ids**2, return_counts=True
                )

        partial_counts = self._stretches.mapInArrow(
            lambda batches: sum_by_key(count_docs_per_pair(batches)), "key long, n long"
        )
        id_exprs = [f"int(key div {n_ids}) as a_id", f"int(key % {n_ids}) as b_id"]
        counts = (
            partial_counts.groupBy("key")
            .agg(F.sum("n").alias("n_docs"))
            .selectExpr("*", *id_exprs)
        )
        # Window partitions are bounded: each A id has at most one row per B id.
        max_docs = F.max("n_docs").over(Window.partitionBy("a_id"))
        return stored(
            counts.withColumn("is_best", F.col("n_docs") == max_docs), "linked-pairs"
        )

    def pair_counts(self) -> DataFrame:
        """Return `n_docs` per linked (`a_id`, `b_id`); `is_best` flags the maximum per `a_id`."""
        return self._pairs.select("a_id", "b_id", "n_docs", "is_best")

    def documents(self, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return per-document token, group and link counts, with link frequency statistics.

        `n_best` counts the links whose pair `is_best`, `count_sum` sums `n_docs` over all links,
        and `groups_sha256` is a digest of the groups. Up to `max_broadcast` of the most frequent
        pairs are broadcast for a map-side lookup. The remaining pairs contain no hot keys and use
        a shuffle join. `max_broadcast` does not affect the result.
        """
        read = self._reader()
        n_ids = self._n_ids
        pairs = self._pairs.drop("a_id", "b_id")
        frequent_pairs = collect_most_frequent(pairs, "n_docs", max_broadcast).sort_by(
            "key"
        )
        broadcast_pairs = pairs.sparkSession.sparkContext.broadcast(frequent_pairs)

        def summarize(batches: Batches) -> Iterator[pa.RecordBatch]:
            keys, n_docs, is_best = (
                np.append(col, 0) for col in broadcast_pairs.value.columns
            )
            id_strings = pa.array(
                [f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"]
            )
            for batch, aligned in read(batches):
                _, a_ids, b_ids = aligned.links()
                link_keys = pa.array(a_ids.astype(np.int64) * n_ids + b_ids)
                encoded = link_keys.dictionary_encode()
                idx = np.searchsorted(keys[:-1], encoded.dictionary)
                idx = np.where(keys[idx] == encoded.dictionary, idx, -1).take(
                    encoded.indices
                )
                counts = n_docs.take(idx)
                is_rare = counts == 0
                rare_offsets = np.searchsorted(np.flatnonzero(is_rare), aligned.offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "row_no": batch["row_no"],
                        "n_a": np.diff(unpack_string_array(batch["a"])[0])
                        // a_ids.itemsize,
                        "n_b": np.diff(unpack_string_array(batch["b"])[0])
                        // b_ids.itemsize,
                        "n_links": np.diff(aligned.offsets),
                        "n_best": aligned.totals(is_best.take(idx)),
                        "count_sum": aligned.totals(counts),
                        "groups_sha256": _hash_alignment_groups(aligned, id_strings),
                        "rare": build_list_array(
                            rare_offsets, link_keys.filter(is_rare)
                        ),
                    }
                )

        schema = (
            "doc_id long, row_no long, n_a long, n_b long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string, rare array<long>"
        )
        summaries = stored(
            self._stretches.mapInArrow(summarize, schema), "alignment-summaries"
        )
        rare_totals = (
            summaries.select("row_no", F.explode("rare").alias("key"))
            .join(pairs, "key")
            .groupBy("row_no")
            .agg(
                F.count_if("is_best").alias("rare_best"),
                F.sum("n_docs").alias("rare_sum"),
            )
        )
        return summaries.join(rare_totals, "row_no", "left").select(
            "doc_id",
            "n_a",
            "n_b",
            # A group of n tokens has n - 1 links.
            (F.col("n_a") + F.col("n_b") - F.col("n_links")).alias("n_groups"),
            "n_links",
            (F.col("n_best") + null_to_zero("rare_best")).alias("n_best"),
            (F.col("count_sum") + null_to_zero("rare_sum")).alias("count_sum"),
            "groups_sha256",
        )
