"""Near-duplicate detection using SimHash with bit-sliced fingerprint comparison.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007).

Identical fingerprints are deduplicated first. Two fingerprints within a small Hamming distance must
match on at least one blocking mask, so they are bucketed into cells by their masked bits and only
compared within a cell. Oversized cells are split into tiles. A tile's fingerprints are stored as 64
bit planes, where one machine word holds the same bit for a block of 64 fingerprints. Carry-save
counters accumulate the distances for a whole block at once, and a block is pruned as soon as all of
its fingerprints exceed the maximum distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.llm.batches import split_batches
from issuemill.llm.frames import (
    blocks_needed,
    select_id_and_text,
    salted_join,
    stored,
    row_as_struct,
)
from issuemill.operators.graph import connected_components
from issuemill.operators.groups import top_n_per_group

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_CELL_ROWS = 512
_MAX_SHARED_PARTS = 3
_MAX_ID = 2**63 - 1
_ALL_ONES = np.uint64(2**64 - 1)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, a per-bit majority vote over the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little"), "little", signed=True
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield batch.drop_columns("text").append_column("bits", fingerprints)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where row b holds bit b of every fingerprint."""
    as_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(np.unpackbits(as_bytes, axis=1, bitorder="little").T)


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, shared_mask: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `left` and `right` indices of all pairs within Hamming distance `radius`.

    The bit planes in `shared_mask` are compared last, since most pairs are expected to match there.
    """
    padded = np.append(right, np.zeros(-len(right) % 64, np.int64))
    planes = np.packbits(_to_bit_planes(padded), axis=1, bitorder="little").view("<u8")
    query_planes = _to_bit_planes(left) * _ALL_ONES
    query, block = np.divmod(np.arange(len(left) * planes.shape[1]), planes.shape[1])

    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counters = [
        np.full(len(query), (initial_count >> n & 1) * _ALL_ONES) for n in range(width)
    ]
    overflow = np.zeros(len(query), np.uint64)

    plane_order = sorted(range(64), key=lambda plane: shared_mask >> plane & 1)
    for step in range(0, 64, 2):
        diff_a, diff_b = (
            planes[n][block] ^ query_planes[n][query]
            for n in plane_order[step : step + 2]
        )
        half_sum = counters[0] ^ diff_a
        carry = (counters[0] & diff_a) | (half_sum & diff_b)
        counters[0] = half_sum ^ diff_b
        for n in range(1, width):
            counters[n], carry = counters[n] ^ carry, counters[n] & carry
        overflow |= carry
        is_active = overflow != _ALL_ONES
        if not is_active.all():
            query, block, overflow = (
                query[is_active],
                block[is_active],
                overflow[is_active],
            )
            counters = [counter[is_active] for counter in counters]
        if not len(query):
            break

    lanes = np.unpackbits((~overflow).astype("<u8").view(np.uint8), bitorder="little")
    match_idx, lane = np.divmod(np.flatnonzero(lanes), 64)
    right_idx = 64 * block[match_idx] + lane
    return query[match_idx][right_idx < len(right)], right_idx[right_idx < len(right)]


def _union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Union the components joined by the edges and return each node's root (the smallest node)."""
    while (needs_union := roots[sources] != roots[targets]).any():
        sources = roots[sources[needs_union]]
        targets = roots[targets[needs_union]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _tile_links(
    radius: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's close pairs, with at most one edge per fingerprint."""
    for batch in tiles:
        for mask, rows, columns in zip(batch["mask"], batch["rows"], batch["columns"]):
            left = rows.values.to_numpy()
            right = columns.values.to_numpy()
            fingerprints, nodes = np.unique(np.append(left, right), return_inverse=True)
            roots = np.arange(len(fingerprints))
            for start in range(0, len(left), 2 * _CELL_ROWS):
                chunk = left[start : start + 2 * _CELL_ROWS]
                left_idx, right_idx = find_close_pairs(
                    chunk, right, radius, mask.as_py()
                )
                roots = _union_components(
                    roots, nodes[start + left_idx], nodes[len(left) + right_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            edges = {
                "source": fingerprints[non_roots],
                "target": fingerprints[roots[non_roots]],
            }
            yield pa.RecordBatch.from_pydict(edges)


def build_blocking_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match on at least one.

    If the bits are split into radius + s parts, at least s parts must be identical. Larger inputs
    need wider masks, and therefore more of them, to keep cells small. The matches are the same.
    """
    for n_shared in range(1, _MAX_SHARED_PARTS + 1):
        n_parts = radius + n_shared
        if _CELL_ROWS << (64 * n_shared // n_parts) >= n_fingerprints:
            break
    parts = [
        (1 << 64 * (n + 1) // n_parts) - (1 << 64 * n // n_parts)
        for n in range(n_parts)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(parts, n_shared)], np.uint64
    )
    return masks.view(np.int64).tolist()


def find_fingerprint_links(
    distinct_df: DataFrame, radius: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (`source`, `target`) between distinct `bits` values.

    The edges produce the same connected components as the full set of pairs within `radius`.
    """
    if not 0 <= radius < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    n_fingerprints = distinct_df.count()
    masks = F.array(
        *[
            F.lit(mask).cast("long")
            for mask in build_blocking_masks(radius, n_fingerprints)
        ]
    )
    blocking_key = F.xxhash64(F.col("bits").bitwiseAND(F.col("mask")))
    cell = F.pmod(blocking_key, 1 + n_fingerprints // _CELL_ROWS)
    bucketed_df = distinct_df.select("bits", F.explode(masks).alias("mask")).withColumn(
        "cell", cell
    )
    n_chunks = blocks_needed(F.count("*"), tile_rows).alias("n_chunks")
    chunk_counts_df = bucketed_df.groupBy("mask", "cell").agg(n_chunks)
    chunks_df = salted_join(
        bucketed_df, chunk_counts_df, ["mask", "cell"], "bits"
    ).select(
        "*",
        F.pmod(F.xxhash64("bits"), "n_chunks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("other"),
    )
    own = F.col("own")
    other = F.col("other")
    bits = F.col("bits")
    tiles = chunks_df.groupBy(
        "mask", "cell", F.least(own, other), F.greatest(own, other)
    ).agg(
        F.collect_list(F.when(own <= other, bits)).alias("rows"),
        F.collect_list(F.when(own >= other, bits)).alias("columns"),
    )
    find_edges = partial(_tile_links, radius)
    return tiles.select("mask", "rows", "columns").mapInArrow(
        find_edges, "source long, target long"
    )


def _row_sort_key(doc_id: Column, text: Column) -> Column:
    """Build a sort key that orders by id, nulls last, and breaks ties by a hash of the text."""
    sort_id = F.coalesce(doc_id.cast("long"), F.lit(_MAX_ID))
    return F.struct(
        sort_id.alias("place"), F.xxhash64(null_to_empty(text)).alias("text_hash")
    )


class SimHashGroups:
    """Groups of near-duplicate documents, computed as connected components of their fingerprints.

    Texts are never truncated. They are lowercased (ASCII only) and split into shingles of
    `shingle_words` words; a shorter text forms a single shingle. Null texts and texts without words
    have fingerprint zero. Fingerprints match within a Hamming distance of `max_distance`. Null ids
    sort last. Rows that share an id are fingerprinted independently. Other columns are ignored
    regardless of their names, and empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
    ) -> None:
        self._docs = docs
        row_key = _row_sort_key(F.col("doc_id"), F.col("text"))
        texts_df = select_id_and_text(docs).withColumn("identity", row_key)
        schema = "doc_id long, identity struct<place: long, text_hash: long>, bits long"
        fingerprints_df = texts_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words), schema
        )
        self._prints = stored(fingerprints_df, "fingerprints")

        min_aggs = [F.min("doc_id").alias("first_id"), F.min("identity").alias("first")]
        distinct_df = stored(
            self._prints.groupBy("bits").agg(*min_aggs), "distinct-fingerprints"
        )
        components_df = connected_components(
            find_fingerprint_links(distinct_df, max_distance)
        )
        members_df = distinct_df.join(
            components_df.withColumnRenamed("node", "bits"), "bits", "left"
        )
        component = F.coalesce("component", "bits")
        self._members = stored(members_df.withColumn("component", component), "groups")

    def assignments(self) -> DataFrame:
        """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's min id)."""
        labels_df = self._members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labeled_df = salted_join(self._members, labels_df, ["component"], "bits")
        rows_df = salted_join(
            self._prints,
            labeled_df.select("bits", "component_id"),
            ["bits"],
            "identity",
        )
        fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
        return rows_df.select("doc_id", fingerprint, "component_id")

    def kept_rows(self) -> DataFrame:
        """Return exactly one row per group, the one with the smallest id, with all its columns."""
        min_keys_df = self._members.groupBy("component").agg(
            F.min("first").alias("identity")
        )
        row_key = _row_sort_key(F.col("row.doc_id"), F.col("row.text"))
        rows_df = self._docs.select(row_as_struct(self._docs)).withColumn(
            "identity", row_key
        )
        join_keys = ["place", "text_hash"]
        deduped_df = top_n_per_group(
            rows_df.select("row", "identity.*"), join_keys, ["place"], 1, "copy"
        )
        return deduped_df.join(
            min_keys_df.select("identity.*"), join_keys, "left_semi"
        ).select("row.*")
