"""Data quality, backlog and trend queries on the stored issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators import audit, backlog, counts, flow, people
from issuemill.operators.versions import get_current_issues
from issuemill.queries import RUN_TIME
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish


def _load_issues_with_open_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    tracker = Tracker(spark, data_dir)
    return tracker.open_statuses.mark(tracker.issues)


def _load_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_issues(_load_issues_with_open_flag(spark, data_dir)).filter(
        "is_open"
    )


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and priorities missing from the report's lists, with similar listed values."""
    tracker = Tracker(spark, data_dir)
    return audit.find_unlisted_labels(tracker.issues, tracker.open_statuses)


def issue_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write data quality findings for the stored issues, with counts per project and problem."""
    tracker = Tracker(spark, data_dir)
    folder = scratch_folder(spark, "audit")
    findings_df = audit.find_quality_problems(tracker.issues, tracker.open_statuses)
    published_df = publish(findings_df, folder, "findings")
    publish(
        published_df.groupBy("project", "problem").agg(F.count("*").alias("n")),
        folder,
        "counts",
    )
    return published_df


def open_issue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's open issues by priority and age band."""
    return backlog.count_by_age_band(
        _load_issues_with_open_flag(spark, data_dir).filter("is_open"), RUN_TIME
    )


def approx_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of open issue age, per project and overall."""
    return backlog.age_percentiles(
        _load_issues_with_open_flag(spark, data_dir).filter("is_open"), RUN_TIME
    )


def stale_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open issues with no activity for at least 30 days."""
    return backlog.find_stale_issues(
        _load_issues_with_open_flag(spark, data_dir), RUN_TIME, idle_days=30
    )


def top_open_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most urgent open issues in each section, for a triage summary."""
    return backlog.get_most_urgent_issues(_load_open_issues(spark, data_dir), count=5)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five open issues per project and priority for manual review."""
    return backlog.stratified_sample(_load_open_issues(spark, data_dir), size=5, seed=0)


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assignees by their open issues across all projects."""
    return backlog.workload(_load_open_issues(spark, data_dir))


def single_component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per individual component, including those in multi-component sections."""
    return counts.single_component_counts(_load_issues_with_open_flag(spark, data_dir))


def severity_environment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues by project, severity and environment, with all subtotals."""
    return counts.severity_environment_totals(
        _load_issues_with_open_flag(spark, data_dir)
    )


def sprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sprint's total, added, carried-over and completed issues."""
    return flow.sprint_summary(Tracker(spark, data_dir).issues)


def weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues created and resolved per project and week, with a running unresolved total."""
    return flow.weekly_intake(Tracker(spark, data_dir).issues)


def forecast_weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each project's new issues for the next four weeks by extrapolating its trend."""
    return flow.forecast_intake(
        Tracker(spark, data_dir).issues, RUN_TIME, weeks_ahead=4
    )


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to the first comment by someone other than the reporter."""
    return flow.first_response_times(Tracker(spark, data_dir).issues)


def approx_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write participant sketches per project and month, and estimate distinct counts from them."""
    sketches_df = people.build_participant_sketches(Tracker(spark, data_dir).issues)
    published_df = publish(
        sketches_df, scratch_folder(spark, "participants"), "sketches"
    )
    return people.estimate_participants(published_df)


def frequent_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and bots that wrote at least 0.5% of all comments."""
    return people.frequent_commenters(Tracker(spark, data_dir).issues, one_in=200)
