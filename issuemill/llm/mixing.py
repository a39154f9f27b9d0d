"""Mix sources to target weights using balanced sampling (the cube method).

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004), and Chauvet and Tillé,
"A fast algorithm for balanced sampling" (2006).

A source sampled for 1.4 epochs includes every document once, and again with probability 0.4. The
flight phase randomly moves these inclusion probabilities to 0 or 1 while preserving the source's
expected word and document counts. It processes blocks of a source in parallel; each block leaves a
few documents undecided, and these are regrouped into blocks for the next pass. The landing phase
rounds a source's remaining probabilities jointly, sampling from the roundings closest to the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty, null_to_zero
from issuemill.llm.batches import unpack_list_array
from issuemill.llm.frames import (
    WORD_PATTERN,
    blocks_needed,
    salted_join,
    stored,
    row_as_struct,
)
from issuemill.operators.groups import Groups, row_number

LANDING_UNITS = 12
_ROUNDING_TOLERANCE = 1e-9
_RAKING_ITERATIONS = 50


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `LANDING_UNITS` remain undecided.

    Preserves `probs @ balancing_vars` and each unit's expected value. With two balancing variables,
    any three undecided units have a direction that leaves both totals unchanged: the cross product.
    Disjoint triples are updated simultaneously, each until one of its units reaches 0 or 1.
    """
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    while len(undecided) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        word_counts = balancing_vars[triples, 0]
        doc_counts = balancing_vars[triples, 1]
        direction = np.cross(word_counts, doc_counts)
        # Equal-sized units make the constraints collinear, so any pairwise transfer preserves both.
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])

        current = probs[triples]
        headroom = np.where(direction > 0, 1 - current, current)
        with np.errstate(divide="ignore"):
            forward_step = (headroom / np.abs(direction)).min(axis=1)
            backward_step = ((1 - headroom) / np.abs(direction)).min(axis=1)
        is_forward = (
            rng.random(n_triples) * (forward_step + backward_step) < backward_step
        )
        updated = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
        undecided = undecided[(probs[undecided] > 0) & (probs[undecided] < 1)]
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1 by sampling a near-optimal rounding.

    A rounding is a candidate if its word count error is within half the smallest non-empty unit of
    the minimum. Candidates with a lower document count error start with more weight, and the weights
    are then raked to match each unit's inclusion probability. If the candidates make that
    impossible, as with one very large unit, the word count target takes priority.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1 == 1
    word_error, doc_error = np.abs(
        (roundings - probs[undecided]) @ balancing_vars[undecided]
    ).T
    min_unit_words = min(filter(None, balancing_vars[undecided, 0]), default=0)
    is_candidate = word_error <= word_error.min() + min_unit_words / 2
    roundings = roundings[is_candidate]
    weights = np.exp(-doc_error[is_candidate])
    for _ in range(_RAKING_ITERATIONS):
        for is_included, prob in zip(roundings.T, probs[undecided]):
            if (included := weights[is_included].sum()) and (
                excluded := weights[~is_included].sum()
            ):
                weights /= np.where(is_included, included / prob, excluded / (1 - prob))
    probs = probs.copy()
    probs[undecided] = roundings[rng.choice(len(weights), p=weights / weights.sum())]
    return probs


def _sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the flight phase on each block, then the landing phase if it is its source's only block."""
    for batch in batches:
        offsets, units = unpack_list_array(batch["units"])
        row_hashes, sizes, n_rows, probs = (
            units.field(name).to_numpy().copy()
            for name in ("ticket", "size", "n_rows", "chance")
        )
        balancing_vars = np.column_stack([sizes * n_rows, n_rows]).astype(float)
        for start, end, is_last in zip(
            offsets, offsets[1:], batch["is_last"].to_pylist()
        ):
            block = slice(start, end)
            rng = np.random.default_rng(int(row_hashes[start]) % 2**64)
            flight_probs = run_flight_phase(probs[block], balancing_vars[block], rng)
            probs[block] = (
                run_landing_phase(flight_probs, balancing_vars[block], rng)
                if is_last
                else flight_probs
            )
        output_batch = pa.RecordBatch.from_struct_array(units).drop_columns("chance")
        yield output_batch.append_column("chance", pa.array(probs))


def _balanced_sample(units: DataFrame, block_units: int) -> DataFrame:
    """Resolve each unit's inclusion probability to 0 or 1. `chance` must be the last column."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = units.filter(~is_undecided)
    while not (undecided := units.filter(is_undecided)).isEmpty():
        n_blocks = blocks_needed(F.count("*"), block_units).alias("n_blocks")
        blocks = (
            salted_join(
                undecided, undecided.groupBy("key").agg(n_blocks), ["key"], "ticket"
            )
            .groupBy("key", "n_blocks", F.pmod("ticket", "n_blocks"))
            .agg(F.sort_array(F.collect_list(F.struct(*units.columns))).alias("units"))
            .select("units", (F.col("n_blocks") == 1).alias("is_last"))
        )
        units = stored(blocks.mapInArrow(_sample_blocks, units.schema), "flight")
        decided = decided.union(units.filter(~is_undecided))
    return decided


def _source_key(source: Column) -> Column:
    """Encode a source as a non-null join key that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("null"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    sources = stored(docs.select("source").distinct(), "sources")
    sources = sources.withColumns(
        {"all": F.lit(0), "key": _source_key(F.col("source"))}
    )
    numbered = Groups.of(sources, ["all"], ["key"]).scan(
        sources, {"place": row_number(0)}
    )
    pattern_index = (F.col("place") % len(pattern)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def _allocate_word_targets(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, capping sources at `max_epochs` and redistributing excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    budget = budget_fraction * (sources.agg(F.sum(size)).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > size * max_epochs
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            null_to_zero(F.sum(F.when(is_capped, size))) * max_epochs,
            # Decimal sums are order-independent, which keeps the targets deterministic across runs.
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, size * max_epochs)
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / float(uncapped_weight)
        )
        prev_n_capped = n_capped


class SourceMix:
    """Computes how many times to sample each document so every `source` meets its word target.

    `weights` holds a `weight` per `source`; sources without one are excluded. The word budget is
    `budget_fraction` times the total word count, and no source is sampled for more than `max_epochs`
    epochs. The result is deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated like any other. Texts are counted in full and never truncated. Null or
    empty text has size 0, and a source with no words is not sampled. Rows with the same `doc_id`
    (including null), `source` and `text` all count towards the totals and share one sampling
    decision. Other columns have no effect, regardless of name, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_fraction: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        block_units: int = 2048,
    ) -> None:
        if block_units < 2 * LANDING_UNITS:
            raise ValueError(
                f"a block must hold at least {2 * LANDING_UNITS} documents"
            )
        text = null_to_empty("row.text")
        key = _source_key(F.col("row.source"))
        self._rows = docs.select(row_as_struct(docs)).withColumns(
            {"key": key, "ticket": F.xxhash64(F.lit(seed), "row.doc_id", key, text)}
        )
        size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size")
        units = self._rows.groupBy(
            "ticket", F.col("row.doc_id").alias("doc_id"), "key", size
        )
        units = stored(units.agg(F.count("*").alias("n_rows")), "sizes")

        weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
        weights = weights.groupBy(_source_key(F.col("source")).alias("key")).agg(weight)
        source_size = F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
        sources = units.groupBy("key").agg(source_size).join(weights, "key", "left")
        targets = _allocate_word_targets(
            stored(sources.fillna(0.0, "weight"), "targets"),
            budget_fraction,
            max_epochs,
        )

        epochs = null_to_zero(F.try_divide("target", "source_size"))
        units = salted_join(units, targets.drop("weight"), ["key"], "ticket").select(
            *units.columns,
            "source_size",
            "target",
            F.floor(epochs).alias("sure"),
            (epochs % 1).alias("chance"),
        )
        sample = _balanced_sample(stored(units, "chances"), block_units)
        self._units = sample.withColumn(
            "copies", F.col("sure") + F.col("chance").cast("long")
        )

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each document.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (sampled words, equal to
        `copies` times `size`), `copies`, `source` and `n_rows` (1 unless the row is duplicated).
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        source = F.when(F.col("key") != "null", F.substr("key", F.lit(2))).alias(
            "source"
        )
        return self._units.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            source,
            "n_rows",
        )

    def rows(self) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, repeated `copies` times."""
        join_keys = ["ticket", "key", "id"]
        non_null_id = null_to_zero("row.doc_id")
        sampled = self._units.filter("copies > 0").withColumn(
            "id", null_to_zero("doc_id")
        )
        joined = self._rows.withColumn("id", non_null_id).join(
            sampled.select(*join_keys, "copies"), join_keys
        )
        return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )
