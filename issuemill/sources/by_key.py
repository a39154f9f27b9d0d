"""Fetch individual issues or their comment threads by key. A failed key never blocks the others."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuemill.concurrency import run_concurrently
from issuemill.functions.dates import timestamp_literal
from issuemill.functions.fields import field
from issuemill.functions.loose_json import get_string
from issuemill.operators.bodies import parse_response_bodies
from issuemill.operators.groups import Groups, latest_per_group, row_number
from issuemill.operators.pages import decode_issue
from issuemill.schemas import FIELDS, INT, TEXT, nullable_struct
from issuemill.sources.requests import HttpResponse, with_retries
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import publish

IS_FOUND = "outcome = 'found'"
# Wildcard field list that requests every field of an issue.
ALL_FIELDS = "*all"

_DENIED_STATUSES = (401, 403)
_NOT_FOUND_STATUS = 404
_RESPONSE_SCHEMA = nullable_struct(issue_key=TEXT, http_status=INT, body=TEXT)
_MAX_BATCH_CHARS = 1 << 22


class ResponseSource(Protocol):
    """Returns one row per distinct `issue_key`, with the key, `http_status` and raw `body`."""

    def responses(self, keys: DataFrame, field_list: str) -> DataFrame:
        """Return the tracker's response for each key, requesting the comma-separated fields."""


class IssueSource(Protocol):
    """Returns one result row per distinct `issue_key`.

    Each row has the key, an `outcome` ('found', 'not_found', 'denied' or 'error') and an optional
    error `detail`. Found keys also have their `project` and `fields`, in the requested schema.
    """

    def answers(self, keys: DataFrame, fields: StructType) -> DataFrame:
        """Return the lookup result for each key."""


def _classify_responses(
    responses: DataFrame, fields: StructType, whole: bool
) -> DataFrame:
    """Convert responses to materialized `IssueSource` results, including each issue's `raw_json`.

    If `whole` is set, the issue must match the requested key and specify its project. For a partial
    issue, the project is the part of the returned key before the last hyphen.
    """
    status, raw = F.col("http_status"), F.col("raw")
    returned_key = get_string(raw, "key")
    project_key = get_string(raw, "fields", "project", "key")
    project = project_key if whole else F.regexp_replace(returned_key, "-[^-]*$", "")
    is_valid = project.isNotNull() & (
        (returned_key == F.col("issue_key")) if whole else F.lit(True)
    )
    outcome = (
        F.when(is_valid, "found")
        .when(status == _NOT_FOUND_STATUS, "not_found")
        .when(status.isin(*_DENIED_STATUSES), "denied")
        .otherwise("error")
    )

    def when_found(value: Column) -> Column:
        return F.when(F.expr(IS_FOUND), value)

    def classify(parsed_df: DataFrame) -> DataFrame:
        result_cols = {
            "detail": F.when(~F.expr(IS_FOUND), F.concat_ws(" ", status, "body")),
            "project": when_found(project),
            "fields": when_found(decode_issue(raw, fields)["fields"]),
            "raw_json": when_found(F.col("body")),
        }
        issues = parsed_df.withColumn("raw", F.explode_outer("entries")).withColumn(
            "outcome", outcome
        )
        return issues.withColumns(result_cols).drop("raw", "http_status", "body")

    return parse_response_bodies(responses, classify)


@dataclass(frozen=True)
class LiveIssueSource:
    """Fetches issues by calling the user-supplied `get_issue(key, fields)` on the executors.

    The function returns the HTTP status and the issue as JSON. Concurrency limits and retries work
    as in `LivePages`; `connections=None` disables the limit. `per_key` may hold one row per
    `issue_key`, such as a cached response. Its other columns are passed as extra arguments, which
    are None for keys without a matching row.
    """

    get_issue: Callable[..., HttpResponse]
    connections: int | None = 32
    attempts: int = 3
    pause_seconds: float = 0.25
    per_key: DataFrame | None = None

    def responses(self, keys: DataFrame, field_list: str) -> DataFrame:
        schema = to_arrow_schema(_RESPONSE_SCHEMA)
        fetch_issue = with_retries(
            self.get_issue,
            lambda issue: isinstance(issue.get("key"), str),
            self.attempts,
            self.pause_seconds,
            (*_DENIED_STATUSES, _NOT_FOUND_STATUS),
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, n_chars = [], 0
                for key, *extra_args in zip(
                    *[column.to_pylist() for column in batch.columns]
                ):
                    status, body, _ = fetch_issue(key, field_list, *extra_args)
                    rows.append({"issue_key": key, "http_status": status, "body": body})
                    if (n_chars := n_chars + len(body or "")) > _MAX_BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_chars = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

        requests = (
            keys
            if self.per_key is None
            else keys.join(self.per_key, "issue_key", "left")
        )
        if self.connections:
            requests = requests.repartition(self.connections)
        return requests.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)

    def answers(self, keys: DataFrame, fields: StructType) -> DataFrame:
        responses = self.responses(keys, ",".join(fields.names))
        return _classify_responses(responses, fields, whole=False).drop("raw_json")


def replayed(responses: DataFrame) -> LiveIssueSource:
    """Return a source that replays the latest logged response for each key, e.g. for a dry run."""

    def get_issue(key: str, fields: str, logged_response: dict | None) -> HttpResponse:
        if logged_response is None:
            raise LookupError(f"no response to {key!r} is on record")
        return logged_response["http_status"], logged_response["body"]

    latest_df = latest_per_group(responses, ["issue_key"], ["response_id"])
    per_key = latest_df.select(
        "issue_key", F.struct("http_status", "body").alias("logged")
    )
    return LiveIssueSource(get_issue, connections=None, attempts=1, per_key=per_key)


@dataclass(frozen=True)
class KeyedFetchResult:
    """The stored output of a fetch by key: `found` rows, and `failed` keys with their outcome."""

    found: DataFrame
    failed: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each requested key's outcome: 'found', 'not_found' or otherwise 'failed'."""
        failure_expr = "if(outcome = 'not_found', outcome, 'failed')"
        found_df = self.found.selectExpr("issue_key", "'found' as outcome")
        return found_df.union(self.failed.selectExpr("issue_key", failure_expr))


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct non-null keys, without normalizing them."""
    return keys.select("issue_key").dropna().distinct()


def _publish_failures(results: DataFrame, folder: str) -> DataFrame:
    failed_df = results.where(f"not {IS_FOUND}").select(
        "issue_key", "outcome", "detail"
    )
    return publish(failed_df, folder, "failed_keys")


def _ask(
    source: IssueSource, keys: DataFrame, fields: StructType, folder: str
) -> KeyedFetchResult:
    """Fetch each distinct key once and write the `failed_keys` table."""
    results = materialize(source.answers(_distinct_keys(keys), fields), "answers")
    return KeyedFetchResult(results.where(IS_FOUND), _publish_failures(results, folder))


def fetch_full_issues(
    source: ResponseSource, keys: DataFrame, folder: str, fields: StructType = FIELDS
) -> KeyedFetchResult:
    """Fetch all fields of each `issue_key` and write the `raw_issues` and `failed_keys` tables.

    Each issue is stored with the nested `fields` schema and its original `raw_json`, so undeclared
    fields are not lost. A response is valid only if its key exactly matches the requested key and
    it specifies its project.
    """
    results = _classify_responses(
        source.responses(_distinct_keys(keys), ALL_FIELDS), fields, whole=True
    )
    found_df = results.where(IS_FOUND).select(
        "project", "issue_key", "fields", "raw_json"
    )
    tables = run_concurrently(
        keys.sparkSession,
        lambda: publish(found_df, folder, "raw_issues"),
        lambda: _publish_failures(results, folder),
    )
    return KeyedFetchResult(*tables)


def fetch_issues(
    source: IssueSource, keys: DataFrame, folder: str, fields: StructType = FIELDS
) -> KeyedFetchResult:
    """Fetch each `issue_key` and write the issues found to the `issues` table, in nested form."""
    result = _ask(source, keys, fields, folder)
    issues = result.found.select("project", "issue_key", "fields")
    return KeyedFetchResult(publish(issues, folder, "issues"), result.failed)


def fetch_threads(
    source: IssueSource,
    keys: DataFrame,
    folder: str,
    fetched_at: datetime,
    first_id: int = 1,
) -> KeyedFetchResult:
    """Fetch only the comments of each `issue_key` and write them to the `current_threads` table.

    The comment jobs consume these snapshots. IDs are assigned in key order, starting at `first_id`.
    """
    result = _ask(source, keys, StructType([FIELDS["comment"]]), folder)
    found_keys = result.found.select("issue_key")
    thread_ids = Groups.of(found_keys, [], ["issue_key"]).scan(
        found_keys, {"thread_id": row_number(first_id)}
    )
    threads = result.found.join(thread_ids, "issue_key").select(
        "thread_id",
        "issue_key",
        timestamp_literal(fetched_at).alias("fetched_at"),
        field("comments").alias("comments"),
    )
    return KeyedFetchResult(publish(threads, folder, "current_threads"), result.failed)
