"""Queries on issue change history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from issuemill.operators import history
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the open listing between the stored run and a run with all updates applied."""
    tracker = Tracker(spark, data_dir)
    return history.diff_open_listing(
        tracker.issues, tracker.updates, tracker.open_statuses
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change log of report cells from full issue snapshots."""
    tracker = Tracker(spark, data_dir)
    return history.get_field_changes(tracker.issues, tracker.updates)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each issue's status history as validity periods for point-in-time lookups."""
    tracker = Tracker(spark, data_dir)
    periods_df = history.status_periods(tracker.issues, tracker.updates)
    return publish(periods_df, scratch_folder(spark, "history"), "status_periods")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions per project, with the time spent in the previous status."""
    tracker = Tracker(spark, data_dir)
    return history.status_transitions(tracker.issues, tracker.updates)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill nightly open issue counts for each visible project over two months."""
    tracker = Tracker(spark, data_dir)
    return history.daily_open_counts(
        tracker.issues,
        tracker.updates,
        tracker.catalog,
        tracker.open_statuses,
        first_day=date(2024, 2, 1),
        last_day=date(2024, 3, 31),
    )
