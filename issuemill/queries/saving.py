"""Queries that save a report and return the data read back from storage."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.plans.listing_jobs import compute_listing_checksums, save_open_listing
from issuemill.plans.report import (
    INFO_SHEET,
    LISTINGS,
    RESULTS_FOLDER,
    Report,
    run_report,
)
from issuemill.plans.saved_report import SavedReport, audit_report
from issuemill.queries import RUN_TIME
from issuemill.sources.tracker import Tracker
from issuemill.storage.csv_export import read_listing_csv, write_listing_csv
from issuemill.storage.datasets import PROJECT_PARTITION_COLS
from issuemill.storage.files import join_path
from issuemill.storage.runs import Run
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import publish, union_all


def _union_with_label(dfs: dict[str, DataFrame], label: str) -> DataFrame:
    return union_all(
        [df.select(F.lit(key).alias(label), "*") for key, df in dfs.items()]
    )


def _union_listings(report: SavedReport) -> DataFrame:
    return _union_with_label({kind: report.dataset(kind) for kind in LISTINGS}, "kind")


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full bug report as a timestamped run; return each listed issue's table and row."""
    report = run_report(
        Tracker(spark, data_dir), scratch_folder(spark, "report"), RUN_TIME
    )
    tables = report.contents.select("kind", "project", "table_no", "table_name")
    return (
        _union_listings(report)
        .join(tables, ["kind", "project"])
        .select(
            "table_no",
            "table_name",
            "project",
            "sheet_row",
            "title",
            "seq",
            "issue_key",
        )
    )


def info_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the info sheet as cells: the table of contents and each project's priority table."""
    cells = Report.of(Tracker(spark, data_dir), RUN_TIME).info_sheet()
    return publish(cells, scratch_folder(spark, "sheets"), INFO_SHEET).drop("link")


def report_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full report, reopen it, and return every cell and link in its sheets."""
    report = run_report(
        Tracker(spark, data_dir), scratch_folder(spark, "report"), RUN_TIME
    )
    return SavedReport(spark, report.run.path).cells()


def verify_saved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full report, read it back, and check the integrity of each dataset."""
    report = run_report(
        Tracker(spark, data_dir), scratch_folder(spark, "report"), RUN_TIME
    )
    return audit_report(spark, report.run.path).drop("run_name")


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three listings partitioned by project and return checksums of the stored rows."""
    report = Report.of(Tracker(spark, data_dir), RUN_TIME)
    published = report.publish_listings(scratch_folder(spark, "listings"))
    return compute_listing_checksums(
        _union_with_label(published, "kind"), keys=["kind", "project"]
    )


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full listing as CSV files for spreadsheet users."""
    path = scratch_folder(spark, "csv")
    write_listing_csv(
        Report.of(Tracker(spark, data_dir), RUN_TIME).listing("all"), path
    )
    return read_listing_csv(spark, path)


def write_versioned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the open listing as three versioned runs and count the issues per run and project."""
    folder = join_path(scratch_folder(spark, "runs"), RESULTS_FOLDER)
    save = partial(save_open_listing, Tracker(spark, data_dir), folder)
    runs = run_concurrently(
        spark,
        partial(save, RUN_TIME),
        partial(save, datetime(2024, 3, 1, 18, 5, 9)),
        partial(save, datetime(2024, 4, 1), name="quarter_end"),
    )
    return (
        _union_with_label({run.name: run.read("open") for run in runs}, "run_name")
        .groupBy("run_name", "project")
        .agg(
            F.count("*").alias("n_open"),
            F.count_if(F.isnull("assignee")).alias("n_unassigned"),
        )
    )


def reopen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a saved report, prepend one table and append another, and save it under a new name."""
    path = run_report(
        Tracker(spark, data_dir), scratch_folder(spark, "report"), RUN_TIME
    ).run.path
    report = SavedReport(spark, path)
    old_indexes = report.contents.select(
        "table_name", F.col("table_no").alias("old_index")
    )
    report.add_table("Denied Projects", report.dataset("denied_projects"), last=False)
    report.add_table(
        "Unassigned Open Bugs", report.dataset("open").filter("assignee = ''")
    )
    return (
        report.save_as("extended")
        .recounted()
        .join(old_indexes, "table_name", "left")
        .select(
            F.col("table_no").alias("table_index"), "table_name", "old_index", "n_rows"
        )
    )


def resume_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted while writing its second listing, then resume it."""
    tracker = Tracker(spark, data_dir)
    output_dir = scratch_folder(spark, "report")
    report = Report.of(tracker, RUN_TIME)
    interrupted_run = Run.start(spark, join_path(output_dir, RESULTS_FOLDER), RUN_TIME)
    run_concurrently(
        spark,
        lambda: interrupted_run.save(
            "all", report.listing("all"), PROJECT_PARTITION_COLS
        ),
        lambda: interrupted_run.stage(
            "open", report.listing("open"), PROJECT_PARTITION_COLS
        ),
    )

    resumed_report = run_report(
        tracker, output_dir, RUN_TIME + timedelta(hours=1), resume=True
    )
    row_no = F.coalesce("table_row_no", "row_no").alias("row_no")
    return _union_listings(resumed_report).select(
        "kind", "project", row_no, "seq", "issue_key"
    )
