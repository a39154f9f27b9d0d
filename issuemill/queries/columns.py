"""Queries that flatten nested issues using field mappings, transforms and display formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.fields import fields
from issuemill.functions.transforms import batch_transform
from issuemill.operators.mapping import (
    DEFAULT_MAPPING,
    REPORT_MAPPING,
    FieldMapping,
    to_display_cells,
    flatten,
    get_columns_by_heading,
    select_source_fields,
)
from issuemill.operators.projects import filter_by_projects
from issuemill.sources.tracker import Tracker


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten issues to the 17 report columns, formatting dates, components, sprint and comment."""
    return flatten(Tracker(spark, data_dir).issues, REPORT_MAPPING)


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key, summary and priority of the visible issues, pruning all other fields."""
    tracker = Tracker(spark, data_dir)
    visible_df = filter_by_projects(tracker.issues, tracker.catalog)
    pruned_df = select_source_fields(visible_df, "key,summary,priority")
    return pruned_df.select(
        "seq", "project", "issue_key", *fields("summary", "priority")
    )


def select_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and order report columns by heading. An unmapped heading yields a blank column."""
    columns = get_columns_by_heading(
        REPORT_MAPPING, ["Priority", "ID", "Fix Version", "Summary"]
    )
    selected_df = flatten_issues(spark, data_dir).select("seq", *columns)
    return selected_df.withColumnRenamed("Fix Version", "fix_version")


def date_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's created and updated dates, day first, in the author's local time."""
    return flatten_issues(spark, data_dir).select("seq", "date_created", "date_updated")


def name_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each issue's component names into one string."""
    return flatten_issues(spark, data_dir).select("seq", "components")


def latest_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's latest comment, with its author and date."""
    return flatten_issues(spark, data_dir).select("seq", "latest_comment")


def sprint_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each issue's first sprint."""
    return flatten_issues(spark, data_dir).select("seq", "sprint")


def apply_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a mapping with three custom transforms and one built-in transform."""
    mapping = FieldMapping(
        [
            *(REPORT_MAPPING[heading] for heading in ("ID", "Summary", "Description")),
            ("Comments", "comment", "fields.comment.comments", "comments"),
            *(REPORT_MAPPING[heading] for heading in ("Date Created", "Date Updated")),
        ],
        transforms={
            "Summary": "bracket",
            "Description": "first line",
            "Comments": "count",
            "Date Created": "date fix",
        },
        custom_transforms={
            "bracket": lambda text: F.concat(F.lit("["), text, F.lit("]")),
            "first line": lambda text: F.regexp_extract(text, r"\A[^\n\r]*", 0),
            "count": F.size,
        },
    )
    return flatten(Tracker(spark, data_dir).issues, mapping, keep=["seq"])


def apply_batch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each issue's creation weekday with pandas. An invalid date affects only its cell."""

    def to_weekday_names(dates: pd.Series) -> pd.Series:
        return pd.to_datetime(dates.str[:10], format="%Y-%m-%d").dt.day_name()

    mapping = FieldMapping(
        [REPORT_MAPPING["ID"], ("Weekday", "created", "fields.created", "weekday")],
        transforms={"Weekday": "weekday"},
        custom_transforms={"weekday": batch_transform(to_weekday_names)},
    )
    return flatten(Tracker(spark, data_dir).issues, mapping, keep=["seq"])


def blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format untransformed columns for display, rendering nulls and arrays as blank."""
    cells_df = to_display_cells(Tracker(spark, data_dir).issues, DEFAULT_MAPPING)
    return cells_df.select("seq", "assignee", "resolution", "components", "sprint")


def replace_unwritable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format columns for display, using a placeholder for control characters and structs."""
    mapping = FieldMapping(
        [
            REPORT_MAPPING["Summary"],
            REPORT_MAPPING["Description"],
            ("Assignee", "assignee", "fields.assignee", "assignee_record"),
        ]
    )
    return to_display_cells(Tracker(spark, data_dir).issues, mapping, keep=["seq"])
