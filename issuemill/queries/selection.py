"""Queries that filter and look up issues and their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.concurrency import run_concurrently
from issuemill.functions.fields import fields
from issuemill.operators.comments import get_embedded_comments, get_refreshed_comments
from issuemill.operators.filters import build_equality_filter, apply_filters
from issuemill.operators.lookups import IssueLookups
from issuemill.operators.mapping import flatten
from issuemill.operators.projects import with_project_names
from issuemill.operators.raw_fields import explode_raw_issue_fields
from issuemill.sources.by_key import IS_FOUND, fetch_full_issues, replayed
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish, union_all


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one project's flattened issues. Predicate pushdown skips the other projects."""
    return flatten(Tracker(spark, data_dir).issues).filter(
        build_equality_filter(project="ALPHA")
    )


def filter_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose status counts as open in their project."""
    tracker = Tracker(spark, data_dir)
    open_issues = tracker.open_statuses.keep(tracker.issues)
    return open_issues.select("seq", "project", "issue_key", *fields("status"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four null-safe equality filters on project and column values in a single pass."""
    filters = [
        build_equality_filter(project="ALPHA"),
        build_equality_filter({"Components": "API,UI"}),
        build_equality_filter({"Priority": "P1 V. High"}, project="BETA"),
        build_equality_filter({"Priority": None}),
    ]
    matches = apply_filters(flatten(Tracker(spark, data_dir).issues), filters)
    return matches.select(
        "filter_no", "seq", "project", "issue_key", "priority", "components"
    )


def attach_project_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible issues, each with its project's display name."""
    tracker = Tracker(spark, data_dir)
    enriched = with_project_names(tracker.issues, tracker.catalog)
    return enriched.select("seq", "project", "project_name", "issue_key")


def lookup_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk look up issues by key and return their report columns; publish misses separately."""
    tracker = Tracker(spark, data_dir)
    lookups = IssueLookups(tracker.lookups, tracker.issues, tracker.catalog)
    publish(lookups.missed(), scratch_folder(spark, "lookups"), "missed")
    return lookups.found()


def inspect_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's comments; publish lookups with no issue or thread fetch separately."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "lookups")
    lookups = IssueLookups(tracker.lookups, tracker.issues, tracker.catalog)
    run_concurrently(
        spark,
        lambda: publish(lookups.missed(), folder, "missed"),
        lambda: publish(lookups.unread(tracker.threads), folder, "unread"),
    )
    return lookups.comments(tracker.threads)


def examine_issues_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the full issue for each lookup key and list all its fields, even undeclared ones."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "by-key")
    fetch = fetch_full_issues(replayed(tracker.responses), tracker.lookups, folder)
    not_found = fetch.outcomes().filter(f"not {IS_FOUND}")
    dfs = [
        not_found.selectExpr("issue_key", "0 as field_no", "outcome"),
        explode_raw_issue_fields(fetch.found),
    ]
    return union_all(dfs).fillna("found", "outcome")


def explode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedded comment, in posting order."""
    return get_embedded_comments(Tracker(spark, data_dir).issues)


def refresh_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's comments from the latest fetch of its thread."""
    tracker = Tracker(spark, data_dir)
    return get_refreshed_comments(tracker.issues, tracker.threads)
