"""Batch lookups of issues by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import quoted
from issuemill.functions.fields import field
from issuemill.operators.comments import explode_comments, get_latest_threads
from issuemill.operators.groups import MAX_INLINE_ROWS, Groups, collect_if_small
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping
from issuemill.operators.projects import filter_by_projects
from issuemill.operators.versions import get_current_issues, window_by_issue_key


def get_issue_by_key(issues: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Return the nested issue with this exact key from any visible project, or no rows."""
    return get_current_issues(
        filter_by_projects(issues.filter(F.col("issue_key") == key), catalog)
    )


class IssueLookups:
    """Resolves a batch of exact-key lookups against the issues of all visible projects.

    Lookups for a hot key are spread across tasks to avoid skew. For small batches, the keys are
    pushed down to the scan, where the stored issues' Bloom filters skip most row groups.
    """

    def __init__(
        self, lookups: DataFrame, issues: DataFrame, catalog: DataFrame
    ) -> None:
        self._lookups = lookups
        n_lookups = lookups.count()
        self._groups = Groups.of(lookups, ["issue_key"], ["lookup_id"], n_lookups)
        if n_lookups <= MAX_INLINE_ROWS and (
            keys := collect_if_small(lookups.select("issue_key").dropna())
        ):
            issues = issues.filter(
                F.col("issue_key").isin(sorted({key for (key,) in keys}))
            )
        # Typically only a few issues are requested, so filter out the rest before any aggregation.
        self._asked_for = window_by_issue_key(issues).matching(
            filter_by_projects(issues, catalog), lookups
        )

    def found(self, mapping: FieldMapping = REPORT_MAPPING) -> DataFrame:
        """Return the report columns of each lookup's issue. Unmatched lookups are omitted."""
        flattened = self._asked_for.select(
            "issue_key",
            "seq",
            "project",
            F.struct(*mapping.values(self._asked_for.schema)).alias("flat"),
        )
        matched = self._groups.join(self._lookups, get_current_issues(flattened))
        value_cols = [quoted("flat", name).alias(name) for name in mapping.columns]
        return matched.select("lookup_id", "seq", "project", *value_cols)

    def missed(self) -> DataFrame:
        """Return the lookups that match no issue."""
        return self._groups.join(self._lookups, self._known_keys(), "left_anti")

    def comments(self, threads: DataFrame) -> DataFrame:
        """Return each matched issue's comments.

        Uses the latest fetched thread, or the issue's embedded comments if `wants_fresh` is false.
        """
        embedded_comments = get_current_issues(self._asked_for).select(
            "issue_key", field("comments").alias("embedded")
        )
        comment_sources = embedded_comments.join(
            get_latest_threads(threads), "issue_key", "left"
        )
        wants_fresh = F.coalesce("wants_fresh", F.lit(True))
        matched = self._groups.join(self._lookups, comment_sources).withColumn(
            "origin", F.when(wants_fresh, "fresh").otherwise("embedded")
        )
        selected_comments = F.when(wants_fresh, F.col("comments")).otherwise(
            F.col("embedded")
        )
        return explode_comments(
            matched, selected_comments, ["lookup_id", "issue_key", "origin"]
        )

    def unread(self, threads: DataFrame) -> DataFrame:
        """Return the matched lookups that request fresh comments but have no fetched thread."""
        fetched_keys = threads.select("issue_key").distinct()
        unfetched_keys = self._known_keys().join(fetched_keys, "issue_key", "left_anti")
        fresh_lookups = self._lookups.filter(F.coalesce("wants_fresh", F.lit(True)))
        return self._groups.join(fresh_lookups, unfetched_keys, "left_semi")

    def _known_keys(self) -> DataFrame:
        return self._asked_for.select("issue_key").distinct()
