"""Queries that modify the stored issues. Each query works on its own copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from issuemill.concurrency import run_concurrently
from issuemill.functions.fields import fields
from issuemill.operators.mapping import flatten
from issuemill.operators.versions import count_duplicates
from issuemill.plans import store_jobs
from issuemill.plans.page_jobs import decoded_pages
from issuemill.plans.sync import sync_changed
from issuemill.sources.by_key import replayed
from issuemill.sources.tracker import Tracker
from issuemill.storage.project_store import ProjectStore
from issuemill.storage.scratch import scratch_folder


def _create_store_and_parse_pages(
    spark: SparkSession, data_dir: str
) -> tuple[ProjectStore, DataFrame]:
    """Return a new store seeded with the tracker's issues, and the parsed search responses."""
    tracker = Tracker(spark, data_dir)
    store = ProjectStore(spark, scratch_folder(spark, "store"))
    _, parsed_pages = run_concurrently(
        spark,
        lambda: store_jobs.append_issues(store, tracker.issues),
        lambda: decoded_pages(tracker.pages),
    )
    return store, parsed_pages


def append_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all effective pages to the stored issues, preserving duplicates and order."""
    store, parsed_pages = _create_store_and_parse_pages(spark, data_dir)
    store_jobs.append_pages(store, parsed_pages)
    return store.read().select(
        "project", "row_no", "input_no", "issue_key", *fields("summary")
    )


def replace_project_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each project's stored issues with its latest complete fetch, if it has one."""
    store, parsed_pages = _create_store_and_parse_pages(spark, data_dir)
    store_jobs.replace_with_latest_fetches(store, parsed_pages)
    return store.read().select(
        "project", "row_no", "fetch_id", "issue_key", *fields("summary")
    )


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates into the stored issues in monthly batches, keeping one current row per key."""
    tracker = Tracker(spark, data_dir)
    current_issues = store_jobs.CurrentIssues(spark, scratch_folder(spark, "current"))
    current_issues.load(tracker.issues)
    current_issues.merge_by_month(tracker.updates)
    value_cols = fields("summary", "status", "priority", "assignee", "updated")
    return current_issues.read().select(
        "issue_key", "project", "update_id", "changed_at", *value_cols
    )


def sync_changed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and upsert the issues that search results show to be changed or missing."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "sync")
    current_issues = store_jobs.CurrentIssues(spark, scratch_folder(spark, "current"))
    current_issues.load(tracker.issues)
    current_issues.merge(tracker.updates)
    supplier = replayed(tracker.responses)
    read_at = datetime(2024, 4, 1)
    outcomes = sync_changed(tracker, current_issues, supplier, folder, read_at)
    merged = flatten(current_issues.read(), keep=["project"])
    return outcomes.join(merged, "issue_key", "full").fillna("not_asked", "outcome")


def latest_issue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate appended fetches to one row per issue and report which duplicates differed."""
    issues = Tracker(spark, data_dir).issues
    deduplicated = store_jobs.write_deduplicated_issues(
        issues, scratch_folder(spark, "latest")
    )
    summary = deduplicated.select(
        "issue_key", "seq", "project", *fields("status", "updated")
    )
    return summary.join(count_duplicates(issues), "issue_key")


def merge_fresh_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write freshly read threads back into the issues, and give the corrected latest comment."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "merged")
    return store_jobs.merge_latest_threads(tracker.issues, tracker.threads, folder)
