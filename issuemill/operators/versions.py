"""Build and deduplicate the version history of issues.

A key's history starts with its stored row with the highest `seq`, if any, followed by its distinct
updates ordered by `changed_at` and `update_id`. Both are null for the stored row, so it sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.operators.groups import Groups, latest_per_group
from issuemill.operators.mapping import select_source_fields

VERSION_ORDER = ("changed_at", "update_id")


def window_by_issue_key(issues: DataFrame) -> Groups:
    """Return a window over stored rows, partitioned by issue key and sorted in fetch order."""
    return Groups.of(issues, ["issue_key"], ["seq"])


def get_current_issues(issues: DataFrame) -> DataFrame:
    """Return the most recently fetched row per `issue_key`, regardless of its timestamps."""
    return latest_per_group(issues, ["issue_key"], ["seq"])


def get_current_values(issues: DataFrame, **values: Column) -> DataFrame:
    """Return `values` for each key's current row, projecting first to keep the shuffle narrow."""
    value_cols = [value.alias(name) for name, value in values.items()]
    return get_current_issues(
        issues.select("issue_key", "project", "seq", *value_cols)
    ).drop("seq")


def count_duplicates(issues: DataFrame) -> DataFrame:
    """Return each key's first `seq`, row count and number of distinct `fields` values.

    Rows are compared by a SHA-256 digest of their full content, which keeps the shuffle narrow.
    """
    content_hash = F.sha2(F.to_json(F.struct("fields")), 256)
    return issues.groupBy("issue_key").agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("n_rows"),
        F.count_distinct(F.unhex(content_hash)).alias("n_variants"),
    )


def _prune_fields(rows: DataFrame, field_list: str | None) -> DataFrame:
    return select_source_fields(rows, field_list) if field_list else rows


def issues_to_versions(issues: DataFrame, field_list: str | None = None) -> DataFrame:
    """Convert stored issues to the version schema, optionally pruned to `field_list`."""
    return _prune_fields(issues, field_list).select(
        "issue_key",
        "project",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"),
        "seq",
        F.lit(False).alias("is_deleted"),
        "fields",
    )


def updates_to_versions(updates: DataFrame, field_list: str | None = None) -> DataFrame:
    """Convert updates to the version schema. Deletions have null `fields`."""
    return _prune_fields(updates, field_list).select(
        "issue_key",
        "project",
        *VERSION_ORDER,
        F.lit(None).cast("long").alias("seq"),
        "is_deleted",
        F.when(~F.col("is_deleted"), F.col("fields")).alias("fields"),
    )


def union_versions(
    issues: DataFrame, updates: DataFrame, field_list: str | None = None
) -> DataFrame:
    """Union both tables as versions, keeping duplicate updates and superseded stored rows."""
    return issues_to_versions(issues, field_list).unionByName(
        updates_to_versions(updates, field_list)
    )


def distinct_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate versions by `issue_key` and `update_id`, keeping the highest `seq`."""
    return latest_per_group(rows, ["issue_key", "update_id"], ["seq"])


def last_versions(rows: DataFrame, per: Sequence[str] = ("issue_key",)) -> DataFrame:
    """Return the latest version for each key, which may be a deletion."""
    return latest_per_group(rows, per, [*VERSION_ORDER, "seq"])


def timelines(rows: DataFrame) -> Groups:
    """Return a window over versions, partitioned by issue key and ordered oldest first."""
    return Groups.of(rows, ["issue_key"], VERSION_ORDER)
