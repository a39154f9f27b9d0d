"""Streaming ingestion of search responses, keeping the latest fetched version of each issue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.functions.loose_json import variant_to_json, get_string
from issuemill.operators.bodies import get_exact_text
from issuemill.operators.groups import latest_per_group
from issuemill.operators.pages import (
    get_invalid_pages,
    decode_issue,
    extract_page_issues,
    parse_pages,
)
from issuemill.streaming.job import StreamJob

_OCCURRENCE_KEYS = ["issue_key", "page_id", "item_index"]


def _get_latest_issues(issues: DataFrame) -> DataFrame:
    return latest_per_group(
        issues, ["issue_key"], ["fetched_at", "page_id", "item_index"]
    )


def _decode_with_raw_json(element: Column) -> Column:
    raw_json = F.when(get_string(element, "key").isNull(), variant_to_json(element))
    return decode_issue(element).withField("raw_json", raw_json)


class PageIngest(StreamJob):
    """Upserts all valid pages, including retries and partial fetches, into a nested issues table.

    Invalid pages go to `quarantine`, and elements without a key go to `keyless` with their raw
    JSON. A redelivered page produces identical rows, which are deduplicated for each table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.issues = self._merge_table("issues", ["issue_key"], _get_latest_issues)
        self.quarantine = self._merge_table(
            "quarantine", ["page_id"], lambda df: df.distinct()
        )
        self.keyless = self._merge_table(
            "keyless", ["page_id"], lambda df: df.distinct()
        )
        self._sightings = self._table("sightings")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch, _decode_with_raw_json, exact=True)
        elements = extract_page_issues(parsed)
        metadata_cols = [*_OCCURRENCE_KEYS, "project", "fetched_at"]
        raw_json = F.coalesce(get_exact_text(F.array()), "raw_json").alias("raw_json")
        keyed_df = elements.dropna(subset="issue_key").select(*metadata_cols, "fields")
        keyless_df = elements.filter(F.isnull("issue_key")).select(
            *metadata_cols, raw_json
        )
        run_concurrently(
            self.spark,
            lambda: self.issues.add(keyed_df, batch_id),
            lambda: self._sightings.add(keyed_df.select(_OCCURRENCE_KEYS), batch_id),
            lambda: self.quarantine.add(get_invalid_pages(parsed), batch_id),
            lambda: self.keyless.add(keyless_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the latest version of each issue, with its occurrence count as `n_seen`."""
        occurrences = self._sightings.read().distinct().groupBy("issue_key")
        return self.issues.read().join(
            occurrences.agg(F.count("*").alias("n_seen")), "issue_key"
        )
