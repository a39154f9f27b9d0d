"""Jobs that keep the stored issues up to date.

Jobs that process search responses take `parsed_df`, as returned by `page_jobs.decoded_pages`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.dates import timestamp_literal
from issuemill.operators.comments import diff_threads, with_latest_threads
from issuemill.operators.fetches import IS_COMPLETE, fetch_verdicts, issues_of_fetches
from issuemill.operators.groups import Groups, row_number, sum_before
from issuemill.operators.pages import (
    FETCH_KEYS,
    extract_page_issues,
    get_effective_pages,
)
from issuemill.operators.versions import (
    VERSION_ORDER,
    get_current_issues,
    last_versions,
    issues_to_versions,
    updates_to_versions,
)
from issuemill.storage.datasets import PROJECT_PARTITION_COLS, repartition_by_project
from issuemill.storage.project_store import ProjectStore
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import DeduplicatingTable, publish, union_all


def append_issues(store: ProjectStore, issues_df: DataFrame) -> None:
    """Append issues to the store in `seq` order, with a null `fetch_id`."""
    numbered_df = Groups.of(issues_df, ["project"], ["seq"]).scan(
        issues_df, {"row_no": row_number()}
    )
    store.append(numbered_df.withColumn("fetch_id", F.lit(None).cast("long")))


def append_pages(store: ProjectStore, parsed_df: DataFrame) -> None:
    """Append the issues from all effective pages, ordered by fetch, offset and position."""
    pages_df = Groups.of(parsed_df, ["project"], ["fetch_id", "start_at"]).scan(
        get_effective_pages(parsed_df),
        {"first_row_no": sum_before(F.col("n_issues"), start=1)},
    )
    row_no = (F.col("first_row_no") + F.col("item_index")).alias("row_no")
    store.append(
        extract_page_issues(pages_df).select(*FETCH_KEYS, row_no, "issue_key", "fields")
    )


def replace_with_latest_fetches(store: ProjectStore, parsed_df: DataFrame) -> None:
    """Overwrite each project with its latest complete fetch, if newer than what is stored."""
    complete_df = fetch_verdicts(parsed_df).filter(IS_COMPLETE)
    latest_df = complete_df.groupBy("project").agg(F.max("fetch_id").alias("fetch_id"))
    stored_df = store.holdings().groupBy("project").agg(F.max("fetch_id").alias("held"))
    newer_df = latest_df.join(stored_df, "project", "left").filter(
        "held is null or fetch_id > held"
    )
    pending_df = materialize(newer_df.drop("held"), "replacing")
    if pending_df.isEmpty():
        return
    issues_df = (
        issues_of_fetches(parsed_df, pending_df)
        .withColumn("row_no", F.col("seq") + 1)
        .drop("seq")
    )
    store.replace(pending_df, repartition_by_project(issues_df))


def write_deduplicated_issues(issues_df: DataFrame, folder: str) -> DataFrame:
    """Write the latest row per key to the `issues` table, nested and partitioned by project."""
    return publish(
        repartition_by_project(get_current_issues(issues_df)),
        folder,
        "issues",
        PROJECT_PARTITION_COLS,
    )


def merge_latest_threads(
    issues_df: DataFrame, threads_df: DataFrame, folder: str
) -> DataFrame:
    """Write the issues with their latest comments to the `issues` table, and return the diff."""
    publish(with_latest_threads(issues_df, threads_df), folder, "issues")
    return diff_threads(issues_df, threads_df)


class CurrentIssues:
    """A stored table with the latest version of every issue as a full nested record.

    Deletions are kept as tombstones, so a late-arriving older version cannot restore an issue.
    The content is therefore independent of how updates are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DeduplicatingTable(spark, path, ["issue_key"], last_versions)

    def load(self, issues_df: DataFrame) -> None:
        """Merge fetched issues, treating them as older than any update."""
        self._table.load(issues_to_versions(issues_df))

    def merge(self, updates_df: DataFrame) -> None:
        """Atomically merge one batch of inserts, updates and deletes."""
        self._table.add(updates_to_versions(updates_df))

    def merge_by_month(self, updates_df: DataFrame) -> None:
        """Merge a backlog of updates in one batch per calendar month of `received_at`."""
        received_at = F.col("received_at")
        months = (
            updates_df.select(F.trunc(received_at.cast("date"), "month"))
            .distinct()
            .collect()
        )
        for (start,) in sorted(months):
            end = (start + timedelta(days=31)).replace(day=1)
            self.merge(updates_df.filter((received_at >= start) & (received_at < end)))

    def merge_reads(
        self, found_df: DataFrame, deleted_df: DataFrame, read_at: datetime
    ) -> DataFrame:
        """Atomically upsert the issues in `found_df` and delete the keys in `deleted_df`.

        The tracker is the source of truth: a read overwrites the stored version even if that has a
        later timestamp. Subsequent updates apply only if they are newer than both.

        Returns the `issue_key` of each affected issue that existed before the merge.
        """
        read_dfs = [
            found_df.selectExpr(
                "issue_key", "project", "false as is_deleted", "fields"
            ),
            deleted_df.selectExpr("issue_key", "true as is_deleted"),
        ]
        stored_df = self._table.unmerged()
        incoming_df = union_all(read_dfs)
        read_ts = timestamp_literal(read_at)
        metadata_df = stored_df.select("issue_key", *VERSION_ORDER, "seq", "is_deleted")
        previous_df = materialize(
            last_versions(metadata_df).join(
                incoming_df.select("issue_key"), "issue_key", "left_semi"
            ),
            "superseded",
        )
        # Order the read at or after the stored version, and break ties in favor of the read.
        order_cols = {
            "changed_at": F.greatest("changed_at", read_ts),
            "update_id": F.when(F.col("changed_at") >= read_ts, F.col("update_id")),
            "seq": F.lit(self._table.current().number).cast("long"),
        }
        previous_order_df = previous_df.select("issue_key", *VERSION_ORDER)
        versions_df = incoming_df.join(
            previous_order_df, "issue_key", "left"
        ).withColumns(order_cols)
        self._table.add(versions_df.select(stored_df.columns))
        return previous_df.filter(~F.col("is_deleted")).select("issue_key")

    def read(self) -> DataFrame:
        """Return one row per non-deleted issue. `seq` is null for those changed since loading."""
        existing_df = self._table.read().filter(~F.col("is_deleted")).drop("is_deleted")
        return existing_df.withColumn(
            "seq", F.when(F.isnull("changed_at"), F.col("seq"))
        )
