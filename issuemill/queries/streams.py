"""Streaming job backfills. Each replays its tables in micro-batches and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.fields import fields
from issuemill.sources.arrivals import replayed
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.streaming.activity import EditBursts, HourlyActivity
from issuemill.streaming.open_issues import (
    EscalationAlerts,
    OpenListing,
    PriorityCounts,
)
from issuemill.streaming.pages import PageIngest
from issuemill.streaming.threads import LookupAnswers, NewComments


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest fetched version of each issue as search responses arrive."""
    job = PageIngest(spark, scratch_folder(spark, "page-ingest"))
    issues = job.catch_up(replayed(Tracker(spark, data_dir), "search_pages"))
    return issues.select(
        "issue_key", "project", "page_id", *fields("summary", "updated"), "n_seen"
    )


def stream_open_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the open listing as change events insert, update and delete rows."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "open-listing")
    job = OpenListing(folder, tracker.issues, tracker.admitted, tracker.open_statuses)
    return job.catch_up(replayed(tracker, "issue_updates"))


def stream_priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each allowed project's open issue counts for the five priorities."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "priority-counts")
    job = PriorityCounts(
        folder, tracker.issues, tracker.admitted, tracker.open_statuses
    )
    return job.catch_up(replayed(tracker, "issue_updates"))


def stream_escalation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an issue becomes both open and highest priority."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "alerts")
    job = EscalationAlerts(folder, tracker.issues, tracker.open_statuses)
    return job.catch_up(replayed(tracker, "issue_updates"))


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated update activity per project and event-time hour."""
    job = HourlyActivity(spark, scratch_folder(spark, "activity"))
    return job.catch_up(replayed(Tracker(spark, data_dir), "issue_updates"))


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each issue's edits so that watchers get one notification per session."""
    job = EditBursts(spark, scratch_folder(spark, "bursts"))
    return job.catch_up(replayed(Tracker(spark, data_dir), "issue_updates"))


def stream_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit, once each, the comments in newly fetched threads that the stored issue lacks."""
    tracker = Tracker(spark, data_dir)
    job = NewComments(scratch_folder(spark, "new-comments"), tracker.issues)
    return job.catch_up(replayed(tracker, "current_threads"))


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join comment refresh requests to the thread fetches that fulfill them."""
    tracker = Tracker(spark, data_dir)
    job = LookupAnswers(spark, scratch_folder(spark, "lookup-answers"))
    return job.catch_up(
        replayed(tracker, "issue_lookups"), replayed(tracker, "current_threads")
    )
