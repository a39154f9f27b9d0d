"""Streaming aggregations of issue updates: hourly activity and edit bursts (session windows)."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.dates import hour_start, interval_literal
from issuemill.functions.fields import field
from issuemill.operators.groups import Groups, latest_per_group, max_before
from issuemill.operators.versions import updates_to_versions
from issuemill.storage.tables import union_all
from issuemill.streaming.job import (
    StreamJob,
    cached,
    deduplicate_stream,
    get_time_bounds,
)

_HOURLY_KEYS = ["project", "hour_start"]
_HOURLY_COUNT_COLS = ["n_updates", "n_deletions", "n_issues", "n_late"]
_BURST_KEYS = ["issue_key", "started_at"]
_BURST_ORDER = ["started_at", "last_update_id"]


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy(_HOURLY_KEYS).agg(
        *[F.sum(name).alias(name) for name in _HOURLY_COUNT_COLS]
    )


class HourlyActivity(StreamJob):
    """Counts updates, deletions, distinct issues and late arrivals per project and event-time hour.

    Each update is exploded into two rows: one for the update and one for its (issue, hour) pair.
    Both are deduplicated across the stream, so even the distinct count is an exact sum.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, folder)
        self._late_after = late_after
        self._hours = self._merge_table("hours", _HOURLY_KEYS, _sum_hourly_counts)

    def prepare(self, updates: DataFrame) -> DataFrame:
        changed_at = F.col("changed_at")
        is_update = F.col("of_update")
        is_late = F.col("received_at") - changed_at > interval_literal(self._late_after)
        count_flags = [
            is_update,
            is_update & F.col("is_deleted"),
            ~is_update,
            is_update & is_late,
        ]
        increments = updates.withColumn(
            "of_update", F.explode(F.lit([True, False]))
        ).select(
            "project",
            hour_start(changed_at).alias("hour_start"),
            "issue_key",
            F.when(is_update, F.col("update_id")).alias("update_id"),
            *[
                flag.cast("int").alias(name)
                for name, flag in zip(_HOURLY_COUNT_COLS, count_flags)
            ],
        )
        return deduplicate_stream(increments)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def _filter_active_bursts(bursts: DataFrame) -> DataFrame:
    return bursts.filter("n_updates > 0").drop("batch_id")


def _merge_bursts(bursts: DataFrame, window: Groups, gap: timedelta) -> DataFrame:
    """Merge each issue's bursts that overlap or are at most `gap` apart.

    Returns only the changes relative to the rows flagged `is_stored`: new and extended bursts,
    plus a tombstone (`n_updates` = 0) for each stored burst that was merged into an earlier one.
    """
    started_at = F.col("started_at")
    is_stored = F.col("is_stored")
    with_prev_end = window.scan(bursts, {"busy_until": max_before(F.col("ended_at"))})
    is_within_gap = started_at - F.col("busy_until") <= interval_literal(gap)
    new_burst_start = F.when(is_within_gap, None).otherwise(started_at)
    with_prev_start = window.scan(
        with_prev_end, {"earlier_start": max_before(new_burst_start)}
    )
    merged_start = F.coalesce(new_burst_start, "earlier_start")
    is_superseded = is_stored & (merged_start != started_at)
    # A superseded burst adds its updates to the merged one and emits a tombstone for its old key.
    is_tombstone = F.explode(
        F.when(is_superseded, F.lit([False, True])).otherwise(F.lit([False]))
    )
    with_tombstones = with_prev_start.withColumn("is_empty", is_tombstone).withColumns(
        {
            "started_at": F.when(F.col("is_empty"), started_at).otherwise(merged_start),
            "n_updates": F.when(F.col("is_empty"), 0).otherwise(F.col("n_updates")),
            "is_change": is_superseded | ~is_stored,
        }
    )
    last_update = F.max(F.struct("ended_at", "last_update_id", "last_status"))
    is_change = F.bool_or("is_change").alias("is_change")
    return (
        with_tombstones.groupBy(_BURST_KEYS)
        .agg(
            F.sum("n_updates").alias("n_updates"), last_update.alias("last"), is_change
        )
        .filter("is_change")
        .select(
            *_BURST_KEYS,
            "last.ended_at",
            "n_updates",
            "last.last_update_id",
            "last.last_status",
        )
    )


class EditBursts(StreamJob):
    """Sessionizes each issue's updates into bursts, with at most `gap` between consecutive updates.

    Each new update starts as a single-update burst and is merged with nearby stored bursts, so a
    late update can bridge two of them. A superseded burst gets a tombstone (`n_updates` = 0).
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        self._bursts = self._merge_table(
            "bursts",
            _BURST_KEYS,
            lambda df: latest_per_group(df, _BURST_KEYS, ["batch_id", "n_updates"]),
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        initial_bursts = updates_to_versions(updates).select(
            "issue_key",
            F.col("changed_at").alias("started_at"),
            F.col("update_id").alias("last_update_id"),
            field("status").alias("last_status"),
        )
        return deduplicate_stream(initial_bursts).withColumns(
            {"ended_at": F.col("started_at"), "n_updates": F.lit(1).cast("long")}
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        in_range = self._stored_in_reach(batch)
        window = Groups.of(union_all([in_range, batch]), ["issue_key"], _BURST_ORDER)
        candidates = _filter_active_bursts(
            self._bursts.fold(window.matching(in_range, batch))
        )
        # Cache only when a skewed issue is split into slices; otherwise the bursts are read once.
        with cached(candidates) if window.cuts else nullcontext():
            stored = candidates.withColumn("is_stored", F.lit(True))
            bursts = stored.unionByName(batch.withColumn("is_stored", F.lit(False)))
            changes = _merge_bursts(bursts, window, self._gap)
            self._bursts.add(changes.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def _stored_in_reach(self, batch: DataFrame) -> DataFrame:
        if not self._bursts.exists():
            # Use the job's session: the micro-batch session does not coalesce shuffle partitions.
            empty_df = self.spark.createDataFrame([], batch.schema).limit(0)
            return empty_df.withColumn("batch_id", F.lit(0))
        earliest, latest = get_time_bounds(batch, "started_at", self._gap)
        # Safe to filter before merging: a burst's end never decreases, so its latest row matches
        # whenever an older one does.
        is_in_range = (F.col("ended_at") >= earliest) & (F.col("started_at") <= latest)
        return self._bursts.unmerged().filter(is_in_range)

    def result(self) -> DataFrame:
        return _filter_active_bursts(self._bursts.read())
