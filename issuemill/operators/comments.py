"""Operators for comment threads, either embedded in issues or fetched separately by issue key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import quoted
from issuemill.functions.dates import recut_date
from issuemill.functions.fields import field
from issuemill.functions.transforms import latest_comment
from issuemill.operators.groups import latest_per_group
from issuemill.operators.versions import window_by_issue_key


def explode_comments(
    df: DataFrame, comments: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode a comment array into one row per comment, numbered from 1. Missing fields are null."""
    exploded = df.select(*keep_cols, F.posexplode(comments).alias("index", "comment"))
    return exploded.select(
        keep_cols[0],
        (F.col("index") + 1).alias("comment_no"),
        *keep_cols[1:],
        F.col("comment.author.displayName").alias("author"),
        F.col("comment.body").alias("body"),
        recut_date(F.col("comment.updated")).alias("updated"),
    )


def get_embedded_comments(issues: DataFrame) -> DataFrame:
    """Return the comments embedded in each issue, numbered in posting order."""
    return explode_comments(issues, field("comments"), ["seq", "issue_key"])


def get_latest_threads(threads: DataFrame) -> DataFrame:
    """Return the most recently fetched thread for each issue key."""
    latest = latest_per_group(threads, ["issue_key"], ["fetched_at", "thread_id"])
    return latest.select("issue_key", "thread_id", "comments")


def _join_latest_threads(issues: DataFrame, threads: DataFrame, how: str) -> DataFrame:
    return window_by_issue_key(issues).join(issues, get_latest_threads(threads), how)


def get_refreshed_comments(issues: DataFrame, threads: DataFrame) -> DataFrame:
    """Return each issue's comments from its latest fetched thread, ignoring the embedded copy."""
    joined = _join_latest_threads(issues.select("seq", "issue_key"), threads, "inner")
    return explode_comments(
        joined, F.col("comments"), ["seq", "issue_key", "thread_id"]
    )


def with_latest_threads(issues: DataFrame, threads: DataFrame) -> DataFrame:
    """Replace each issue's embedded comments with its latest fetched thread, if there is one."""
    # Rebuild the struct field by field, because `withField` on a null `fields` would lose the thread.
    struct_fields = {
        name: quoted("fields", name) for name in issues.schema["fields"].dataType.names
    }
    struct_fields["comment"] = F.struct("comments")
    rebuilt = F.struct(*[value.alias(name) for name, value in struct_fields.items()])
    merged = F.when(F.isnull("thread_id"), F.col("fields")).otherwise(rebuilt)
    joined = _join_latest_threads(issues, threads, "left")
    return joined.withColumn("fields", merged).select(issues.columns)


def diff_threads(issues: DataFrame, threads: DataFrame) -> DataFrame:
    """What `with_fresh_threads` does to each issue, and the latest comment that results.

    The `outcome` is 'not_read', 'same' or 'changed'. A null list counts as an empty one.
    """
    embedded = F.coalesce(field("comments"), F.array())
    stored = issues.select("seq", "issue_key", embedded.alias("before"))
    is_fetched = F.isnotnull("thread_id")
    before = F.col("before")
    after = F.when(is_fetched, F.coalesce("comments", F.array())).otherwise(before)
    outcome = (
        F.when(~is_fetched, "not_read")
        .when(before == after, "same")
        .otherwise("changed")
    )
    return _join_latest_threads(stored, threads, "left").select(
        "seq",
        "issue_key",
        "thread_id",
        outcome.alias("outcome"),
        F.size(before).alias("n_before"),
        F.size(after).alias("n_after"),
        latest_comment(after).alias("latest_comment"),
    )
