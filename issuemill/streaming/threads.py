"""Streaming jobs that process newly fetched comment threads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_zero
from issuemill.functions.dates import interval_literal, micros_between
from issuemill.functions.fields import field
from issuemill.operators.groups import Groups, following
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import union_all
from issuemill.streaming.job import StreamJob, get_time_bounds

_COMMENT_KEYS = ["issue_key", "author", "updated", "body"]


def _explode_comments_with_id(
    df: DataFrame, comments: Column, *extra_cols: str
) -> DataFrame:
    """Explode to one row per comment, adding a SHA-256 hash of its key columns as `comment_id`."""
    exploded = df.select("issue_key", *extra_cols, F.inline(comments))
    return (
        exploded.withColumn("author", F.col("author.displayName"))
        .dropna(how="all", subset=_COMMENT_KEYS[1:])
        .withColumn(
            "comment_id", F.unhex(F.sha2(F.to_json(F.struct(*_COMMENT_KEYS)), 256))
        )
    )


def _aggregate_comment_reads(feed: DataFrame) -> DataFrame:
    return feed.groupBy("comment_id", *_COMMENT_KEYS).agg(
        F.min("first_seen_at").alias("first_seen_at"), F.sum("n_reads").alias("n_reads")
    )


class NewComments(StreamJob):
    """Maintains a deduplicated feed of fetched comments that are missing from the stored issues.

    A comment is identified by its issue key, author, raw `updated` string and body, so an edited
    comment counts as new. Stored comments are hashed once, and batches are anti-joined on the hash.
    """

    def __init__(self, folder: str, issues: DataFrame) -> None:
        super().__init__(issues.sparkSession, folder)
        self._feed = self._merge_table("feed", ["comment_id"], _aggregate_comment_reads)
        self._embedded = self._keyed_table(
            "embedded", ["issue_key"], lambda df: df.distinct()
        )
        if not self._embedded.exists():
            digests = _explode_comments_with_id(issues, field("comments")).select(
                "issue_key", "comment_id"
            )
            self._embedded.add(materialize(digests, "comment-digests"))

    def prepare(self, threads: DataFrame) -> DataFrame:
        return _explode_comments_with_id(
            threads, F.col("comments"), "thread_id", "fetched_at"
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_comments = batch.groupBy("comment_id", *_COMMENT_KEYS).agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.count_distinct("thread_id").alias("n_reads"),
        )
        stored_ids = self._embedded.buckets_of(batch).select("comment_id")
        matched_ids = stored_ids.join(
            batch.select("comment_id").distinct(), "comment_id", "left_semi"
        )
        self._feed.add(
            batch_comments.join(matched_ids, "comment_id", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._feed.read().drop("comment_id")


def _get_earliest_answers(answers: DataFrame) -> DataFrame:
    return answers.groupBy("lookup_id", "issue_key", "at").agg(
        F.min("answer").alias("answer")
    )


class LookupAnswers(StreamJob):
    """Matches each request for fresh comments to its issue's next thread read within `max_wait`.

    This is a forward as-of join: requests and reads are unioned and ordered by time per issue key.
    Each request matches at most one read, so hot keys cause no fan-out. Each batch reprocesses
    only the events near its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self._patience = max_wait
        self._events = self._table("events")
        self._answers = self._merge_table(
            "answers", ["lookup_id"], _get_earliest_answers
        )

    def prepare(self, lookups: DataFrame, threads: DataFrame) -> DataFrame:
        requests = lookups.filter(F.coalesce("wants_fresh", F.lit(True))).select(
            "issue_key", F.col("requested_at").alias("at"), "lookup_id"
        )
        n_comments = null_to_zero(F.array_size("comments")).alias("n_comments")
        reads = threads.select(
            "issue_key", F.col("fetched_at").alias("at"), "thread_id", n_comments
        )
        return union_all([requests, reads])

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._events.add(batch, batch_id)
        event_time = F.col("at")
        in_range = self._events.read().filter(
            event_time.between(*get_time_bounds(batch, "at", self._patience))
        )
        # Requests have a null thread_id, so they sort before reads with the same timestamp.
        window = Groups.of(in_range, ["issue_key"], ["at", "thread_id", "lookup_id"])
        candidates = window.matching(in_range, batch)
        thread_read = F.when(
            F.isnotnull("thread_id"), F.struct("at", "thread_id", "n_comments")
        )
        matched = window.scan(candidates, {"answer": following(thread_read)}).filter(
            F.col("answer.at") - event_time <= interval_literal(self._patience)
        )
        self._answers.add(
            union_all([matched, batch]).dropna(subset="lookup_id"), batch_id
        )

    def result(self) -> DataFrame:
        wait_ms = F.floor(micros_between(F.col("at"), F.col("answer.at")) / 1000)
        return self._answers.read().select(
            "lookup_id",
            "issue_key",
            "answer.thread_id",
            wait_ms.alias("wait_ms"),
            "answer.n_comments",
        )
