"""Queries that train and apply ML models on the stored issues."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from issuemill.learning import priority, resolution, suggestions, topics
from issuemill.operators.versions import get_current_issues
from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder

# Issues created before this time form the training set; later ones form the holdout set.
TRAINING_CUTOFF = datetime(2023, 9, 1)


def predict_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a priority for every issue, including those outside the five priority counts."""
    issues = Tracker(spark, data_dir).issues
    folder = scratch_folder(spark, "priority")
    return priority.predict_priorities(issues, folder, TRAINING_CUTOFF)


def suggest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a component for every issue, including those that have none."""
    issues = Tracker(spark, data_dir).issues
    folder = scratch_folder(spark, "component")
    return suggestions.suggest_components(issues, folder, TRAINING_CUTOFF)


def suggest_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three assignees for each issue, drawn from its own project."""
    issues = Tracker(spark, data_dir).issues
    folder = scratch_folder(spark, "assignee")
    return suggestions.suggest_assignees(issues, folder, TRAINING_CUTOFF)


def predict_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time in days for every issue, including unresolved ones."""
    issues = Tracker(spark, data_dir).issues
    folder = scratch_folder(spark, "resolution")
    return resolution.predict_resolution_days(issues, folder, TRAINING_CUTOFF)


def cluster_issue_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster open issues by topic rather than component, with keywords for each topic."""
    tracker = Tracker(spark, data_dir)
    open_issues = tracker.open_statuses.keep(get_current_issues(tracker.issues))
    return topics.issue_topics(open_issues, folder=scratch_folder(spark, "topics"))
