"""Queries that build the tables of the bug report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.operators import counts, listings
from issuemill.operators.groups import Groups, row_number
from issuemill.operators.mapping import DEFAULT_MAPPING, to_display_cells
from issuemill.operators.projects import filter_by_projects, get_project_access
from issuemill.plans.report import TITLE_ROW, Report
from issuemill.queries import RUN_TIME
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish


def _build_report(spark: SparkSession, data_dir: str) -> Report:
    return Report.of(Tracker(spark, data_dir), RUN_TIME)


def _build_titled_listing(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return a listing's rows and publish its titles table, which also covers empty projects."""
    report = _build_report(spark, data_dir)
    folder = scratch_folder(spark, "listing")
    listing_df, _ = run_concurrently(
        spark,
        lambda: report.listing(kind),
        lambda: publish(report.titles(kind), folder, "titles"),
    )
    return listing_df.drop("sheet_row")


def check_project_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow the requested projects that are in the catalog and mark the rest as denied."""
    tracker = Tracker(spark, data_dir)
    return get_project_access(tracker.requests, tracker.catalog)


def all_issues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all issues of each allowed project as a titled, numbered, display-ready table."""
    return _build_titled_listing(spark, data_dir, "all")


def open_issues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each allowed project's open issues, using that project's own open statuses."""
    return _build_titled_listing(spark, data_dir, "open")


def component_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open issues in one section per components string, with their sheet positions."""
    return (
        _build_report(spark, data_dir).listing("by_item").drop("table_row_no", "title")
    )


def section_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's sections in order, with their sizes, start rows and titles."""
    sections = _build_report(spark, data_dir).sections()
    return sections.withColumnRenamed("section", "components").drop("n_before")


def component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open issues per allowed project and components string."""
    tracker = Tracker(spark, data_dir)
    open_issues = tracker.open_statuses.keep(tracker.issues)
    sizes = filter_by_projects(
        listings.compute_section_sizes(open_issues), tracker.admitted
    )
    return sizes.withColumnRenamed("section", "components")


def distinct_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct components strings of each allowed project's open issues."""
    return component_counts(spark, data_dir).drop("n_issues")


def sort_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the distinct components strings by code point and number them per project."""
    sections = section_offsets(spark, data_dir).select(
        "project", "section_no", "components"
    )
    return sections.orderBy("project", "section_no")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's row number within its project and its row on the sheet."""
    issues = Tracker(spark, data_dir).issues.select("project", "seq", "issue_key")
    numbered = Groups.of(issues, ["project"], ["seq"]).scan(
        issues, {"row_no": row_number()}
    )
    return listings.with_sheet_row(numbered, TITLE_ROW).select(
        *issues.columns, "row_no", "sheet_row"
    )


def report_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each allowed project's full listing, even if the listing is empty."""
    return _build_report(spark, data_dir).titles("all")


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each allowed project's open issues at each of the five priorities, including zeros."""
    return _build_report(spark, data_dir).priority_counts()


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot open counts per priority into columns for three projects and for all others."""
    report = _build_report(spark, data_dir)
    matrix = counts.priority_matrix(
        report.open_issues, report.subjects, ["ALPHA", "BETA", "OPS"]
    )
    return matrix.toDF(*[name.lower() for name in matrix.columns])


def count_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allowed project's totals, reconciled with its five priority counts."""
    tracker = Tracker(spark, data_dir)
    return counts.compute_project_totals(
        tracker.open_statuses.mark(tracker.issues), tracker.admitted
    )


def report_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report's tables in order, with row counts and positions in the table of contents."""
    contents_row = (F.col("table_no") + listings.HEADER_ROWS).alias("contents_row")
    contents = _build_report(spark, data_dir).contents()
    return contents.select(
        "table_no", contents_row, "project", "kind", "table_name", "n_rows"
    )


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out selected columns of each project's open issues as sheet cells at an offset."""
    report = _build_report(spark, data_dir)
    headings = ["Priority", "ID", "Fix Version", "Summary", "status"]
    return listings.build_sheet_cells(
        report.open_issues, report.subjects, "Review", headings, top_row=5, left_col=2
    )


def default_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every visible project's issues with the default mapping, caption and offset."""
    tracker = Tracker(spark, data_dir)
    subjects = listings.build_subjects(tracker.catalog, RUN_TIME)
    listing_df = listings.with_sheet_row(
        listings.listing(to_display_cells(tracker.issues, DEFAULT_MAPPING), subjects)
    )
    return listing_df.select("project", "sheet_row", "title", *DEFAULT_MAPPING.columns)
