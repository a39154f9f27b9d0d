"""Data quality checks for stored issues that would make a report wrong or misleading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import matching_labels, null_to_empty, null_to_false
from issuemill.functions.dates import instant_ms
from issuemill.functions.display import is_unwritable
from issuemill.functions.fields import PRIORITIES, created_ms, field
from issuemill.functions.transforms import (
    SPRINT_NAME_PREFIX,
    last_entry,
    latest_comment,
)
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import following
from issuemill.operators.mapping import select_source_fields
from issuemill.operators.versions import window_by_issue_key


def _detect_content_problems() -> Column:
    created = created_ms()
    updated = instant_ms(field("updated"))
    sprints = field("sprints")
    comments = field("comments")
    comment_dates = comments["updated"]
    return matching_labels(
        {
            "bad_created": created.isNull(),
            "bad_updated": updated.isNull(),
            "updated_before_created": updated < created,
            "open_but_resolved": F.col("is_open") & field("resolution").isNotNull(),
            "unwritable_text": is_unwritable(field("summary"))
            | is_unwritable(field("description")),
            "nameless_sprint": (F.size(sprints) > 0)
            & ~null_to_empty(F.get(sprints, 0)).contains(SPRINT_NAME_PREFIX),
            "blank_latest_comment": (F.size(comments) > 0)
            & (latest_comment(comments) == ""),
            "last_comment_not_newest": instant_ms(last_entry(comment_dates))
            < F.array_max(F.transform(comment_dates, instant_ms)),
        }
    )


def find_quality_problems(issues: DataFrame, open_statuses: OpenStatuses) -> DataFrame:
    """Return one row per stored row and problem. Problem labels are shuffled, but issue text is not."""
    problems = F.when(F.isnull("fields"), F.lit(["no_fields"])).otherwise(
        _detect_content_problems()
    )
    checked = open_statuses.mark(issues).select(
        "seq", "project", "issue_key", problems.alias("problems")
    )
    with_next_seq = window_by_issue_key(issues).scan(
        checked, {"next_seq": following(F.col("seq"))}
    )
    all_problems = F.concat(
        "problems", matching_labels({"superseded": F.isnotnull("next_seq")})
    )
    return with_next_seq.select(
        "seq", F.explode(all_problems).alias("problem"), "project", "issue_key"
    )


def find_unlisted_labels(
    issues: DataFrame,
    open_statuses: OpenStatuses,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Find labels missing from the report's status and priority lists, with any near match.

    Kind 'status' covers unresolved issues that are not open. Kind 'priority' covers open issues
    excluded from the priority counts. A near match is a listed label that differs only in case
    and leading or trailing spaces.
    """
    is_open = F.col("is_open")
    is_unlisted = F.when(
        is_open, ~null_to_false(field("priority").isin(*priorities))
    ).otherwise(field("resolution").isNull())
    labels = (
        open_statuses.mark(select_source_fields(issues, "status,priority,resolution"))
        .filter(is_unlisted)
        .groupBy(
            "project",
            F.when(is_open, "priority").otherwise("status").alias("kind"),
            null_to_empty(
                F.when(is_open, field("priority")).otherwise(field("status"))
            ).alias("label"),
        )
        .agg(
            F.count("*").alias("n_issues"),
            F.min_by("issue_key", "seq").alias("example_key"),
        )
    )

    def normalize(label: Column) -> Column:
        return F.lower(F.trim(label))

    listed_labels = F.when(F.col("kind") == "status", F.col("open_statuses")).otherwise(
        F.lit(list(priorities))
    )
    near_matches = F.filter(
        listed_labels, lambda label: normalize(label) == normalize(F.col("label"))
    )
    return (
        open_statuses.attach(labels)
        .withColumn("near_match", F.array_min(near_matches))
        .drop("open_statuses")
    )
