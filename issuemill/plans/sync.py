"""Sync the stored issues with the tracker by fetching each changed issue in full."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators.reconcile import reconcile
from issuemill.plans.store_jobs import CurrentIssues
from issuemill.sources.by_key import IS_FOUND, ResponseSource, fetch_full_issues
from issuemill.sources.tracker import Tracker
from issuemill.storage.tables import publish


def sync_changed(
    tracker: Tracker,
    current_issues: CurrentIssues,
    source: ResponseSource,
    folder: str,
    read_at: datetime,
) -> DataFrame:
    """Fetch and merge the issues that the tracker's search results show as changed or missing.

    Returns each requested key with its `outcome`: 'replaced' or 'inserted' if the issue was
    fetched, 'not_found' if the tracker no longer has it (the stored issue is deleted), or else
    'failed' (nothing changes). Writes the tables `raw_issues`, `failed_keys` and, after the merge,
    `outcomes` to `folder`.
    """
    reconciled_df = reconcile(tracker.pages, tracker.issues, tracker.updates)
    mismatched_df = reconciled_df.filter("verdict != 'same'")
    result = fetch_full_issues(source, mismatched_df, folder, tracker.field_types)

    existing_df = current_issues.merge_reads(
        result.found, result.failed.filter("outcome = 'not_found'"), read_at
    )
    replaced_df = existing_df.withColumn("change", F.lit("replaced"))

    change_type = F.coalesce("change", F.lit("inserted"))
    outcome = (
        F.when(F.expr(IS_FOUND), change_type)
        .otherwise(F.col("outcome"))
        .alias("outcome")
    )
    outcomes_df = result.outcomes().join(replaced_df, "issue_key", "left")
    return publish(outcomes_df.select("issue_key", outcome), folder, "outcomes")
