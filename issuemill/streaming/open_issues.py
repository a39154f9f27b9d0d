"""Live views of open issues, bootstrapped from stored issues and maintained from their updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_false
from issuemill.functions.fields import PRIORITIES, field, fields
from issuemill.operators.counts import fill_missing_priorities
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import latest_per_group, previous
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping
from issuemill.operators.versions import (
    VERSION_ORDER,
    distinct_versions,
    last_versions,
    issues_to_versions,
    timelines,
    updates_to_versions,
)
from issuemill.storage.tables import union_all
from issuemill.streaming.job import StreamJob

_VERSION_COLS = ["issue_key", "project", *VERSION_ORDER, "seq"]


class OpenListing(StreamJob):
    """Maintains a flattened listing of the open issues in the given projects.

    An issue removed from the listing is kept as a tombstone (its version with null `cells`), so
    an older, late-arriving update cannot reinsert it.
    """

    def __init__(
        self,
        folder: str,
        issues: DataFrame,
        projects: DataFrame,
        open_statuses: OpenStatuses,
        mapping: FieldMapping = REPORT_MAPPING,
    ) -> None:
        super().__init__(issues.sparkSession, folder)
        self._covered = projects.select("project", F.lit(True).alias("is_covered"))
        self._open_statuses = open_statuses
        self._cells = F.struct(*mapping.values(issues.schema))
        self._listing = self._merge_table("listing", ["issue_key"], last_versions)
        if not self._listing.exists():
            initial_entries = last_versions(self._entries(issues_to_versions(issues)))
            self._listing.replace(initial_entries.dropna(subset="cells"))

    def _entries(self, versions: DataFrame) -> DataFrame:
        flagged = self._open_statuses.mark(versions).join(
            self._covered, "project", "left"
        )
        is_listed = F.col("is_open") & F.col("is_covered")
        return flagged.select(
            *_VERSION_COLS, F.when(is_listed, self._cells).alias("cells")
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return self._entries(updates_to_versions(updates))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._listing.add(batch, batch_id)

    def result(self) -> DataFrame:
        return (
            self._listing.read()
            .dropna(subset="cells")
            .select("project", "update_id", "cells.*")
        )


class PriorityCounts(StreamJob):
    """Counts open issues per project and priority, publishing after every micro-batch.

    Counts are updated incrementally: each batch retracts the previous state of its issues and
    adds their new state, so unaffected issues are never recounted.
    """

    _FIELDS = "status,priority"

    def __init__(
        self,
        folder: str,
        issues: DataFrame,
        projects: DataFrame,
        open_statuses: OpenStatuses,
        priorities: Sequence[str] = PRIORITIES,
    ) -> None:
        super().__init__(issues.sparkSession, folder)
        self._projects = projects
        self._open_statuses = open_statuses
        self._priorities = priorities
        self._states = self._keyed_table("states", ["issue_key"], last_versions)
        self._counts = self._table("counts")
        if not self._states.exists():
            self._states.add(self._states_of(issues_to_versions(issues, self._FIELDS)))
        if not self._counts.exists():
            self._counts.replace(
                self._total([self._states.read().withColumn("n", F.lit(1))])
            )

    def _states_of(self, versions: DataFrame) -> DataFrame:
        priority_if_open = F.when(F.col("is_open"), field("priority")).alias("priority")
        return self._open_statuses.mark(versions).select(
            *_VERSION_COLS, priority_if_open
        )

    def _total(self, partial_counts: Sequence[DataFrame]) -> DataFrame:
        totals = (
            union_all(partial_counts)
            .groupBy("project", "priority")
            .agg(F.sum("n").alias("n"))
        )
        return fill_missing_priorities(totals, self._projects, self._priorities)

    def prepare(self, updates: DataFrame) -> DataFrame:
        return self._states_of(updates_to_versions(updates, self._FIELDS))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = self._states.buckets_of(batch)
        batch_keys = batch.select("issue_key").distinct()
        old_states = last_versions(stored.join(batch_keys, "issue_key", "left_semi"))
        new_states = last_versions(old_states.unionByName(batch))
        deltas = [
            old_states.withColumn("n", F.lit(-1)),
            new_states.withColumn("n", F.lit(1)),
        ]
        # Commit the counts first: they depend on the pre-batch states, including on a replay.
        self._counts.replace(self._total([self._counts.read(), *deltas]), batch_id)
        self._states.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class EscalationAlerts(StreamJob):
    """Emits an alert for each update that makes an issue both open and urgent.

    A late update changes the predecessor of the next version, so the alerts for every issue in a
    batch are recomputed from its version history. This can add, correct or retract alerts.
    """

    _FIELDS = "status,priority,assignee"

    def __init__(
        self,
        folder: str,
        issues: DataFrame,
        open_statuses: OpenStatuses,
        urgent_priority: str = PRIORITIES[0],
    ) -> None:
        super().__init__(issues.sparkSession, folder)
        self._open_statuses = open_statuses
        self._urgent_priority = urgent_priority
        self._versions = self._keyed_table("versions", ["issue_key"], distinct_versions)
        self._alerts = self._merge_table(
            "alerts",
            ["update_id"],
            lambda df: latest_per_group(df, ["update_id"], ["batch_id"]),
        )
        if not self._versions.exists():
            self._versions.add(
                self._states_of(issues_to_versions(issues, self._FIELDS))
            )

    def _states_of(self, versions: DataFrame) -> DataFrame:
        is_urgent = null_to_false(
            F.col("is_open") & (field("priority") == self._urgent_priority)
        )
        return self._open_statuses.mark(versions).select(
            *_VERSION_COLS,
            "is_deleted",
            "is_open",
            is_urgent.alias("is_urgent"),
            *fields("assignee"),
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return self._states_of(updates_to_versions(updates, self._FIELDS))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._versions.add(batch, batch_id)
        stored = self._versions.buckets_of(batch)
        window = timelines(stored)
        versions = distinct_versions(window.matching(stored, batch))
        state = F.struct("is_deleted", "is_open", "is_urgent")
        with_prev_state = window.scan(versions, {"before": previous(state)})
        reason = (
            F.when(F.isnull("before") | F.col("before.is_deleted"), "new")
            .when(~F.col("before.is_open"), "reopened")
            .when(~F.col("before.is_urgent"), "raised")
        )
        # Also store urgent updates with a null reason, since they may retract an earlier alert.
        alerts = with_prev_state.filter("is_urgent and update_id is not null").select(
            "update_id",
            "issue_key",
            "project",
            "changed_at",
            "assignee",
            reason.alias("reason"),
        )
        self._alerts.add(alerts.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().dropna(subset="reason").drop("batch_id")
