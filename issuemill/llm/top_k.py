"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a task scores a tile: one query block
against one candidate block. The score matrix is never stored or shuffled. Each query tracks a score
range that contains its kth highest score. On each pass, tiles compute 256-bin histograms over that
range, the histograms are summed, and the range narrows to the bin containing the kth score. Once
the range is a single score, a final pass keeps all higher scores and fills the remaining positions
with the tied candidates that have the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.llm.batches import unpack_list_array
from issuemill.llm.frames import blocks_needed, stored
from issuemill.operators.groups import top_n_per_group

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_INT64_INFO = np.iinfo(np.int64)
_SCORE_OVERFLOW_MESSAGE = "a score among the highest does not fit a 64-bit integer"
_MAX_SCORES_PER_BATCH = 1 << 21
# Approximate limit on vector components per block; high-dimensional vectors get fewer rows.
_BLOCK_COMPONENTS = 1 << 20
# Use a broadcast join for up to this many query blocks, each at most about 8 MiB.
_MAX_BROADCAST_BLOCKS = 4


def quantize(vector: Column, scale: int) -> Column:
    """Compute floor(scale * x) for each component as a double, or null if it is not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        rounded = F.rint(value)
        return F.when(F.abs(value) < math.inf, rounded - (rounded > value).cast("int"))

    return F.transform(vector, quantize_component)


def _prepare_vectors(
    vectors_df: DataFrame, block_rows: int
) -> tuple[DataFrame, int, float]:
    """Return the valid rows, each with a unique `slot` id, the block count and the max L2 norm."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors_df.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), "vector", squared_norm.alias("squared")
    )
    valid_df = stored(
        valid_df.withColumn("slot", F.monotonically_increasing_id()), "vectors"
    )
    n_blocks = F.greatest(
        blocks_needed(F.count("*"), block_rows),
        blocks_needed(F.sum(F.size("vector")), _BLOCK_COMPONENTS),
    )
    n_blocks, max_squared_norm = valid_df.agg(n_blocks, F.max("squared")).first()
    return (
        valid_df.drop("squared"),
        n_blocks,
        min(math.sqrt(max_squared_norm or 0), _INT64_INFO.max),
    )


def _group_into_blocks(df: DataFrame, n_blocks: int, name: str) -> DataFrame:
    block_id = F.pmod(F.xxhash64("slot"), n_blocks).alias(f"{name}_block")
    return df.groupBy(block_id).agg(F.collect_list(F.struct(*df.columns)).alias(name))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    dtype = np.int64 if pa.types.is_integer(values.type) else np.float64
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _products(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact pairwise inner products as int64, and the sign of any that overflow.

    The vector norms bound every partial sum, so they determine the fastest exact arithmetic:
    float64, int64 or, for the rare pair that needs them, Python integers.
    """
    norms = [np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)]
    overflow_sign = np.zeros((len(left), len(right)), np.int8)
    if norms[0].max() * norms[1].max() < 2.0**52:
        return (left.astype(float) @ right.astype(float).T).astype(
            np.int64
        ), overflow_sign
    int_matrices = [
        matrix.clip(-(2**62), 2**62).astype(np.int64) for matrix in (left, right)
    ]
    scores = int_matrices[0] @ int_matrices[1].T
    for row, column in np.argwhere(np.outer(*norms) >= 2.0**62):
        exact = sum(int(a) * int(b) for a, b in zip(left[row], right[column]))
        scores[row, column] = min(max(exact, _INT64_INFO.min), _INT64_INFO.max)
        overflow_sign[row, column] = (exact > _INT64_INFO.max) - (
            exact < _INT64_INFO.min
        )
    return scores, overflow_sign


class _ScoreBatch(NamedTuple):
    """Scores for a batch of queries against a tile's candidates, with `ids` in ascending order."""

    query: dict[str, np.ndarray]
    ids: np.ndarray
    scores: np.ndarray
    takes_part: np.ndarray
    is_too_low: np.ndarray


def _score_tiles(tiles: Iterable[pa.RecordBatch]) -> Iterator[_ScoreBatch]:
    for batch in tiles:
        for query_block, candidate_block in zip(batch["query"], batch["candidate"]):
            queries = query_block.values
            candidates = candidate_block.values.sort(by="vec_id")
            left = _to_matrix(queries.field("vector"))
            right = _to_matrix(candidates.field("vector"))
            n_dims = min(left.shape[1], right.shape[1])
            ids = candidates.field("vec_id").to_numpy()
            step = 1 + _MAX_SCORES_PER_BATCH // len(ids)
            for start in range(0, len(queries), step):
                chunk = queries[start : start + step]
                query = {
                    n: chunk.field(n).to_numpy()
                    for n in ("slot", "vec_id", "low", "wanted")
                }
                scores, overflow_sign = _products(
                    left[start : start + step, :n_dims], right[:, :n_dims]
                )
                is_eligible = query["vec_id"][:, None] != ids
                if (is_eligible & (overflow_sign > 0)).any():
                    raise OverflowError(_SCORE_OVERFLOW_MESSAGE)
                yield _ScoreBatch(query, ids, scores, is_eligible, overflow_sign < 0)


def _compute_histograms(
    shift: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a histogram over each query's score range, using a bin width of 2 ** shift.

    The global kth score is at least as high as any single tile's, so bins below a tile's local kth
    score cannot contain it and are not emitted.
    """
    for query, _, scores, is_eligible, _ in _score_tiles(tiles):
        bins = np.clip((scores >> shift) - query["low"][:, None], -1, _BINS)
        bins[~is_eligible] = -1
        bins += 1 + (_BINS + 2) * np.arange(len(bins))[:, None]
        counts = np.bincount(bins.ravel(), minlength=(_BINS + 2) * len(bins))
        counts = counts.reshape(len(bins), -1)[:, 1:-1]
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, bin_idx = np.nonzero((counts > 0) & (n_higher < query["wanted"][:, None]))
        yield pa.RecordBatch.from_pydict(
            {"slot": query["slot"][row], "bin": bin_idx, "n": counts[row, bin_idx]}
        )


def _select_top_candidates(tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates above each query's kth score, plus enough ties to fill the top k.

    Scores below the int64 range are clamped, so they tie with the int64 minimum. They are emitted
    as null and never displace a candidate whose score really is that minimum.
    """
    for query, ids, scores, is_eligible, is_underflow in _score_tiles(tiles):
        kth_score = query["low"][:, None]
        n_remaining = query["wanted"][:, None]
        is_selected = is_eligible & (scores > kth_score)
        is_tied = is_eligible & (scores == kth_score)
        for tie_mask in filter(
            np.any, (is_tied & ~is_underflow, is_tied & is_underflow)
        ):
            is_selected |= tie_mask & (
                tie_mask.cumsum(axis=1, dtype=np.int32) <= n_remaining
            )
        row, column = np.nonzero(is_selected)
        score = pa.array(scores[row, column], mask=is_underflow[row, column])
        yield pa.RecordBatch.from_pydict(
            {"query_id": query["vec_id"][row], "vec_id": ids[column], "score": score}
        )


def _narrow_score_ranges(
    queries_df: DataFrame, histograms_df: DataFrame, shift: int
) -> DataFrame:
    """Narrow each range to the bin of the kth score, or of the lowest if there are fewer than k.

    `low` is in units of the next pass's bins. After the last pass it is the kth score itself.
    """
    bin_desc_window = Window.partitionBy("slot").orderBy(F.desc("bin"))
    bins_df = (
        histograms_df.groupBy("slot", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("higher", F.sum("n").over(bin_desc_window) - F.col("n"))
        .groupBy("slot")
        .agg(F.collect_list(F.struct("bin", "higher")).alias("bins"))
    )
    kth_bin = F.array_min(F.filter("bins", lambda x: x["higher"] < F.col("wanted")))
    range_columns = {
        "low": (F.col("low") + kth_bin["bin"]) * (_BINS if shift else 1),
        "wanted": F.col("wanted") - kth_bin["higher"],
    }
    return queries_df.join(bins_df, "slot").withColumns(range_columns).drop("bins")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 2048,
    candidate_block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top k candidates by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `vector`, an array of whole numbers of any magnitude, stored as
    integers or doubles; other columns are ignored. A query never matches its own id. Ties are
    broken by the smaller id, and a query with fewer than k candidates returns all of them. Shorter
    vectors are zero-padded. Rows with a null id or vector, or a null or non-finite component, are
    skipped. Scores are exact, and the job fails only if a score in the result overflows a long.
    Duplicate candidates are ranked separately; queries that share an id share one top-k list. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.select("vec_id", "vector").distinct()
    queries, n_query_blocks, max_query_norm = _prepare_vectors(
        queries, query_block_rows
    )
    candidates, n_candidate_blocks, max_candidate_norm = _prepare_vectors(
        candidates, candidate_block_rows
    )
    # Tiles are small but compute-heavy, so the task count must not be derived from the data size.
    n_tasks = min(n_query_blocks * n_candidate_blocks, n_partitions)
    tile_keys = ["query_block", "candidate_block"]

    def replicate_blocks(
        blocks_df: DataFrame, block_col: str, n_copies: int
    ) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copies - 1)))
        return blocks_df.withColumn(block_col, block_ids)

    candidate_blocks = _group_into_blocks(candidates, n_candidate_blocks, "candidate")
    candidate_blocks = stored(
        candidate_blocks.repartition(min(n_candidate_blocks, n_partitions)),
        "candidate-blocks",
    )
    replicated_candidates = replicate_blocks(
        candidate_blocks, tile_keys[0], n_query_blocks
    )

    def build_tiles(ranges_df: DataFrame) -> DataFrame:
        query_blocks = _group_into_blocks(ranges_df, n_query_blocks, "query")
        if n_query_blocks <= _MAX_BROADCAST_BLOCKS:
            return replicated_candidates.join(F.broadcast(query_blocks), tile_keys[0])
        query_blocks = replicate_blocks(
            query_blocks, tile_keys[1], n_candidate_blocks
        ).repartition(n_tasks, *tile_keys)
        return query_blocks.join(
            replicated_candidates.repartition(n_tasks, *tile_keys).hint("merge"),
            tile_keys,
        )

    score_bound = min(
        math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)), _INT64_INFO.max
    )
    low = F.lit(-_BINS // 2).cast("long")
    n_remaining = F.lit(k).cast("long")
    ranges_df = queries.withColumns({"low": low, "wanted": n_remaining})
    for shift in reversed(range(0, score_bound.bit_length() + 1, _BIN_BITS)):
        count_bins = partial(_compute_histograms, shift)
        histograms_df = build_tiles(ranges_df).mapInArrow(
            count_bins, "slot long, bin long, n long"
        )
        ranges_df = stored(
            _narrow_score_ranges(ranges_df, histograms_df, shift), "score-windows"
        )

    selected_df = build_tiles(ranges_df).mapInArrow(
        _select_top_candidates, "query_id long, vec_id long, score long"
    )
    ranked_df = top_n_per_group(
        selected_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    score = F.coalesce("score", F.raise_error(F.lit(_SCORE_OVERFLOW_MESSAGE))).alias(
        "score"
    )
    return ranked_df.select("query_id", "rank", "vec_id", score)
