"""Queries on raw search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.fields import field, fields
from issuemill.operators import raw_fields
from issuemill.operators.pages import FETCH_KEYS, get_effective_elements
from issuemill.operators.proposals import propose_mappings
from issuemill.operators.reconcile import reconcile
from issuemill.plans import page_jobs
from issuemill.plans.refetch import refetch_missing
from issuemill.queries import RUN_TIME
from issuemill.sources.paged import PagedSource, RecordedPages
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish, read_published


def report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a report on every complete fetch of an allowed project and return its key metrics."""
    output_dir = scratch_folder(spark, "fetch-reports")
    report = page_jobs.report_fetches(Tracker(spark, data_dir), output_dir, RUN_TIME)
    return page_jobs.fetch_headlines(report)


def fetch_and_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each complete fetch of a visible project, preserving source order."""
    return page_jobs.flatten_fetches(
        Tracker(spark, data_dir), scratch_folder(spark, "flat")
    )


def scan_issues_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each recorded fetch by offset, all or nothing; publish failed fetches separately."""
    recorded_pages = RecordedPages(Tracker(spark, data_dir).pages)
    scan = PagedSource(recorded_pages, fields="key,summary").scan(
        recorded_pages.fetches()
    )
    publish(scan.failures, scratch_folder(spark, "scan"), "failed_fetches")
    return scan.issues.select(
        *FETCH_KEYS, "issue_offset", "issue_key", *fields("summary")
    )


def decode_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all effective pages into a typed, nested table and quarantine invalid pages."""
    tracker = Tracker(spark, data_dir)
    return page_jobs.load_issue_pages(tracker, scratch_folder(spark, "decoded")).select(
        "page_id",
        "item_index",
        *FETCH_KEYS,
        "issue_offset",
        "issue_key",
        *fields("summary", "status", "created"),
        F.array_size(field("components")).alias("n_components"),
        F.array_size(field("comments")).alias("n_comments"),
    )


def rescue_untyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all effective pages, rescue values the schema would drop, and return their paths."""
    folder = scratch_folder(spark, "decoded")
    page_jobs.load_issue_pages(Tracker(spark, data_dir), folder, rescue=True)
    rescued = read_published(spark, folder, "rescued")
    return rescued.withColumn("lost_path", F.explode("lost_paths")).drop(
        "lost_paths", "json_value"
    )


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every search response and quarantine the unusable ones."""
    return page_jobs.classify_pages(
        Tracker(spark, data_dir).pages, scratch_folder(spark, "pages")
    )


def validate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetch's pages exactly cover its reported total."""
    results = page_jobs.check_fetches(Tracker(spark, data_dir).pages)
    return results.select(
        *FETCH_KEYS, "n_requests", "n_bad", "n_issues", "n_keys", "total", "verdict"
    )


def plan_fetch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that each fetch must retry."""
    return page_jobs.plan_restart(
        Tracker(spark, data_dir).pages, scratch_folder(spark, "restart")
    )


def refetch_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the missing offsets of incomplete fetches and report which become complete."""
    tracker = Tracker(spark, data_dir)
    source = PagedSource(RecordedPages(tracker.retry_pages))
    parsed_pages = page_jobs.decoded_pages(tracker.pages)
    return refetch_missing(parsed_pages, source, scratch_folder(spark, "refetch"))


def reconcile_fetched_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetched issue with its stored version as of the fetch to find missed changes."""
    tracker = Tracker(spark, data_dir)
    return reconcile(tracker.pages, tracker.issues, tracker.updates)


def extract_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five JSON paths from every raw issue, with no default and with two defaults."""
    paths = [
        "fields.assignee.displayName",
        "fields.customfield_10405.value",
        "fields.customfield_13005.child.value",
        "fields.customfield_12001",
        "fields.nothing.here",
    ]
    defaults = {"plain": None, "with_default": "n/a", "with_empty_default": ""}
    elements = get_effective_elements(Tracker(spark, data_dir).pages)
    return raw_fields.extract_paths(elements, paths, defaults)


def apply_project_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw issues with their project's mapping; publish skipped mappings separately."""
    tracker = Tracker(spark, data_dir)
    skipped = raw_fields.get_skipped_mappings(tracker.mappings)
    publish(skipped, scratch_folder(spark, "mappings"), "skipped")
    return raw_fields.apply_mappings(
        get_effective_elements(tracker.pages), tracker.mappings
    )


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained mappings, on their own and against the fetched issues."""
    tracker = Tracker(spark, data_dir)
    return raw_fields.mapping_problems(
        tracker.mappings, get_effective_elements(tracker.pages)
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field name and value of every fetched issue."""
    return raw_fields.explode_field_values(
        get_effective_elements(Tracker(spark, data_dir).pages)
    )


def discover_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields each project uses, their JSON shapes, and which are unmapped."""
    tracker = Tracker(spark, data_dir)
    return raw_fields.field_usage(
        get_effective_elements(tracker.pages), tracker.mappings
    )


def propose_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a mapping row, with path and transform, for each unmapped field a project uses."""
    tracker = Tracker(spark, data_dir)
    return propose_mappings(get_effective_elements(tracker.pages), tracker.mappings)
