"""Skew-tolerant window functions and joins.

A standard window or shuffle join sends each group to a single task, and here one project, issue or
fetch can be a third of the table. `Groups` splits such skewed groups into slices of
consecutive rows. Window functions run within each slice, and one summary row per slice propagates
results across slice boundaries. Joins replicate the other side's row once per slice.

Boundaries are chosen by sampling, as in a range-partitioned sort. They only determine which task
processes a row: results are exact for any boundaries. If no group is large there are no boundaries,
and the plan is a standard window or join.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from issuemill.functions.columns import null_to_zero

SLICE_ROWS_SETTING = "spark.issuemill.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Slices grow to avoid exceeding this many boundaries, which limits the sample and plan sizes.
MAX_CUTS = 16_384
_SAMPLES_PER_SLICE = 16
# Up to this many sliced groups, a linear search of their hashes is faster than a binary search.
_SMALL_GROUP_COUNT = 64

# Manually maintained tables up to this size, measured as JSON, are broadcast.
BROADCAST_BYTES_SETTING = "spark.issuemill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20

# Row count and row size limits for inlining a table as literals, which allows predicate pushdown.
MAX_INLINE_ROWS = 512
_MAX_INLINE_ROW_BYTES = 1024

_GROUP_COL = "_group"
_SLICE_COL = "_slice"
_CARRY_COL = "_carried"
_SALT_COL = "_salt"


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs for the preceding rows, the following rows and the whole partition."""

    keys: Sequence[str]
    order: Sequence[str]

    def before(self) -> WindowSpec:
        return (
            self.whole().orderBy(*self.order).rowsBetween(Window.unboundedPreceding, -1)
        )

    def after(self) -> WindowSpec:
        # Sort descending, because Spark recomputes an unbounded-following frame for every row.
        descending_order = [F.desc(name) for name in self.order]
        return (
            self.whole()
            .orderBy(*descending_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated per slice and then merged.

    `over` applies it to the rows of a slice, and again to the summaries of a group's slices.
    `summarize` aggregates a slice's values, given each row's sort key. `merge` combines the result
    within a slice with the carry from the other slices.
    """

    value: Column
    over: Callable[[Column, _WindowFrames], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column, start: int = 0) -> Scan:
    """Return `start` plus the sum over the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, rows: F.sum(values).over(rows.before()),
        summarize=lambda sort_key: F.sum(value),
        merge=lambda local, carry: null_to_zero(local) + null_to_zero(carry) + start,
    )


def row_number(start: int = 1) -> Scan:
    """Return consecutive BIGINT row numbers within the group."""
    return sum_before(F.lit(1), start)


def max_before(value: Column) -> Scan:
    """Return the maximum over the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, rows: F.max(values).over(rows.before()),
        summarize=lambda sort_key: F.max(value),
        merge=F.greatest,
    )


def previous(value: Column) -> Scan:
    """Return the last non-null value in the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, rows: F.last(values, ignorenulls=True).over(rows.before()),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        merge=F.coalesce,
    )


def following(value: Column) -> Scan:
    """Return the first non-null value in the group's following rows."""
    return Scan(
        value,
        over=lambda values, rows: F.last(values, ignorenulls=True).over(rows.after()),
        summarize=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        merge=F.coalesce,
    )


def _group_aggregate(agg_func: Callable[[Column], Column], value: Column) -> Scan:
    return Scan(
        value,
        over=lambda values, rows: agg_func(values).over(rows.whole()),
        summarize=lambda sort_key: agg_func(value),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def group_sum(value: Column) -> Scan:
    """Return the sum over the whole group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column) -> Scan:
    """Return the minimum over the whole group."""
    return _group_aggregate(F.min, value)


def group_size() -> Scan:
    """Return the number of rows in the group."""
    return group_sum(F.lit(1))


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *[F.col(key).cast("string") for key in keys])


def _sort_key(order_by: Sequence[str]) -> Column:
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def _bisect_left(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""
    strides = [1 << bit for bit in reversed(range(max_length.bit_length()))]

    def advance(offset: Column, stride: Column) -> Column:
        is_less = F.get(sorted_array, offset + stride - 1) < value
        return F.when(is_less, offset + stride).otherwise(offset)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Two literal arrays: the sorted hashes of the skewed groups, and each group's slice boundaries."""

    hashes: Column
    positions: Column
    n_groups: int
    most_per_group: int

    @classmethod
    def sample(
        cls, sampler: Callable[[float], DataFrame], slice_rows: int
    ) -> _SliceBoundaries | None:
        """Choose boundaries about `slice_rows` apart. `sampler` returns rows of `hash` and `position`."""
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = sampler(stride / slice_rows)
        row_num = F.row_number().over(Window.partitionBy("hash").orderBy("position"))
        skewed_groups = (
            sample_df.withColumn("place", row_num)
            .filter(F.col("place") % stride == 0)
            .groupBy("hash")
            .agg(F.count("*"), F.to_json(F.sort_array(F.collect_list("position"))))
            .collect()
        )
        if not skewed_groups:
            return None
        hashes, counts, positions = zip(*sorted(skewed_groups))
        positions_schema = ArrayType(ArrayType(sample_df.schema["position"].dataType))
        return cls(
            F.from_json(F.lit(json.dumps(hashes)), "array<long>"),
            F.from_json(F.lit(f"[{','.join(positions)}]"), positions_schema),
            len(hashes),
            max(counts),
        )

    def index_of(self, group_hash: Column) -> Column:
        """Return the group's index among the sliced groups, or -1 if it is not sliced."""
        if self.n_groups <= _SMALL_GROUP_COUNT:
            return F.array_position(self.hashes, group_hash).cast("int") - 1
        index = _bisect_left(self.hashes, self.n_groups, group_hash)
        return F.when(F.get(self.hashes, index) == group_hash, index).otherwise(-1)

    def count_before(self, group_index: Column, sort_key: Column) -> Column:
        """Count the group's slice boundaries that precede `sort_key`."""
        return _bisect_left(
            F.get(self.positions, group_index), self.most_per_group, sort_key
        )


@dataclass(frozen=True)
class Groups:
    """Partition keys, sort order and the slice boundaries of any skewed groups."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
        expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Groups:
        """Compute slice boundaries by counting `df` and, if it is large, sampling its sort columns.

        The result works for any DataFrame with those columns, so it is cheapest to sample a
        materialized table and then process rows filtered from it. Pass `n_rows` to skip the count.
        If the rows to group are produced by applying `expand` to each row of `df`, sampling happens
        first so that only the sample is expanded.
        """
        slice_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        n_rows = expand(df).count() if n_rows is None else n_rows
        if n_rows <= 2 * slice_rows:
            return cls(tuple(keys), tuple(order_by))

        def sample_keys(fraction: float) -> DataFrame:
            sample_df = expand(df.sample(fraction, seed=0))
            return sample_df.select(
                _group_hash(keys).alias("hash"), _sort_key(order_by).alias("position")
            )

        return cls(
            tuple(keys),
            tuple(order_by),
            _SliceBoundaries.sample(sample_keys, max(slice_rows, n_rows // MAX_CUTS)),
        )

    def join(
        self, rows: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` on the partition keys to a table with one or a few rows per group.

        `how` is inner, left, left_semi or left_anti. Neither side needs to be small.
        """
        return self._join(self._sliced(rows), per_group, how).drop(
            _GROUP_COL, _SLICE_COL
        )

    def matching(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Semi-join `rows` to `other` on the partition keys. Either side may be skewed."""
        return self.join(rows, other.select(*self.keys).distinct(), "left_semi")

    def scan(
        self,
        rows: DataFrame,
        funcs: Mapping[str, Scan],
        per_group: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column for each window function. Keys must not be null, and the order must have no ties.

        If given, `per_group` is first inner-joined to the rows, reusing the same shuffle.
        """
        rows = self._sliced(rows)
        joined_df = rows if per_group is None else self._join(rows, per_group, "inner")
        slice_frames = _WindowFrames(self._slice_keys, self.order)
        local_cols = {
            name: func.over(func.value, slice_frames) for name, func in funcs.items()
        }
        if not self.cuts:
            return joined_df.withColumns(
                {
                    name: funcs[name].merge(local_cols[name], F.lit(None))
                    for name in funcs
                }
            )
        return (
            joined_df.withColumns(local_cols)
            .join(self._carried(rows, funcs), self._slice_keys, "left")
            .withColumns(
                {
                    name: funcs[name].merge(F.col(name), F.col(_CARRY_COL)[name])
                    for name in funcs
                }
            )
            .drop(_GROUP_COL, _SLICE_COL, _CARRY_COL)
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COL] if self.cuts else list(self.keys)

    def _group_index(self) -> Column:
        return self.cuts.index_of(_group_hash(self.keys))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if not self.cuts:
            return rows
        group_index = F.col(_GROUP_COL)
        slice_index = F.when(
            group_index >= 0, self.cuts.count_before(group_index, _sort_key(self.order))
        )
        return rows.withColumn(_GROUP_COL, self._group_index()).withColumn(
            _SLICE_COL, null_to_zero(slice_index)
        )

    def _join(self, sliced_df: DataFrame, per_group: DataFrame, how: str) -> DataFrame:
        if self.cuts:
            n_boundaries = null_to_zero(
                F.array_size(F.get(self.cuts.positions, self._group_index()))
            )
            per_group = per_group.withColumn(
                _SLICE_COL, F.explode(F.sequence(F.lit(0), n_boundaries))
            )
        return sliced_df.join(per_group, self._slice_keys, how)

    def _carried(self, sliced_df: DataFrame, funcs: Mapping[str, Scan]) -> DataFrame:
        """Compute each slice's carry from the other slices in its group (at most two rows per boundary)."""
        sort_key = F.struct(*self.order)
        summaries_df = (
            sliced_df.filter(F.col(_GROUP_COL) >= 0)
            .groupBy(self._slice_keys)
            .agg(
                *[func.summarize(sort_key).alias(name) for name, func in funcs.items()]
            )
        )
        group_frames = _WindowFrames(self.keys, [_SLICE_COL])
        carry_cols = [
            func.over(F.col(name), group_frames).alias(name)
            for name, func in funcs.items()
        ]
        return summaries_df.select(
            *self._slice_keys, F.struct(*carry_cols).alias(_CARRY_COL)
        )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect the rows if they are few and small enough to inline as literals; otherwise return None."""
    row_struct = F.struct("*")
    size_limited_df = df.select(
        F.when(
            F.octet_length(F.to_json(row_struct)) <= _MAX_INLINE_ROW_BYTES, row_struct
        )
    )
    rows = [row for (row,) in size_limited_df.take(MAX_INLINE_ROWS + 1)]
    return None if len(rows) > MAX_INLINE_ROWS or None in rows else rows


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table aggregated by project for a join to the issues.

    Spark broadcasts the table if it is small. Otherwise Spark can split a skewed project's
    partition, but only if each side of the join has its own shuffle. Recomputing the join key hides
    the aggregate's output partitioning and forces that shuffle, at no cost to a broadcast join.
    """
    return lookup_df.withColumn("project", F.concat("project", F.lit("")))


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Inner-join `rows` to a table of rules or mappings, on low-cardinality keys or no keys.

    The lookup table is measured, and broadcast if it is small. Otherwise the rows are salted by
    `id_cols` to spread them evenly over the shuffle partitions, and the lookup table is replicated
    for each salt value.
    """
    conf = rows.sparkSession.conf
    n_bytes = lookup_df.agg(
        null_to_zero(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()[0]
    is_small = n_bytes <= int(
        conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    n_salts = 1 if is_small else int(conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(_SALT_COL, F.pmod(F.hash(*id_cols), n_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(
        F.broadcast(replicated_df) if is_small else replicated_df, [*keys, _SALT_COL]
    ).drop(_SALT_COL)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return each group's first `count` rows, with a 1-based row number in the column named by `place`.

    For a count of up to 1000, Spark also applies the limit before the shuffle, so each task
    shuffles at most `count` rows of a skewed group.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(place, row_num).filter(F.col(place) <= count)


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values. Nulls rank lowest."""
    descending_order = [F.desc(name) for name in order_by]
    return top_n_per_group(rows, keys, descending_order, 1, "_place").drop("_place")
