"""Queries on the links between issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.operators import links
from issuemill.sources.tracker import Tracker


def issue_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue keys mentioned in issue text, flagging dangling references."""
    return links.mentions(Tracker(spark, data_dir).issues)


def mention_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the issue mention graph."""
    return links.find_mention_clusters(Tracker(spark, data_dir).issues)


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root issue of each issue that was closed as a duplicate."""
    return links.find_duplicate_roots(Tracker(spark, data_dir).issues)


def blocker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much work each blocker blocks, directly or transitively."""
    tracker = Tracker(spark, data_dir)
    return links.compute_blocker_reach(tracker.issues, tracker.open_statuses)
