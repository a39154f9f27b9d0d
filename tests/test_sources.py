"""Source tests. All searches and exports are synthetic; no network access is needed."""

import json

import pytest
from issuemill.schemas import TABLE_SCHEMAS
from issuemill.sources.by_key import LiveIssueSource, fetch_issues, fetch_threads
from issuemill.sources.catalog import CatalogExport
from issuemill.sources.requests import with_retries
from tests.builders import RUN_TIME, comment, make_df
from tests.support import collect_sorted_rows


def fetches(spark, projects):
    return spark.createDataFrame(
        [(1, code) for code in projects], "fetch_id long, project string"
    )


def test_catalog_skips_and_counts_malformed_lines(spark, tmp_path):
    valid_lines = [
        '{"key": "A", "name": " Café \\"x\\" ", "lead": {}}',
        '{"key": "a", "name": "Other"}',
    ]
    malformed_lines = ["not JSON", '{"key": "CUT", "name": "of', '{"name": "no key"}']
    (tmp_path / "one.json").write_text(
        "\n".join(valid_lines + malformed_lines), encoding="utf-8"
    )
    (tmp_path / "two.json").write_text(valid_lines[0], encoding="utf-8")
    export = CatalogExport(spark, str(tmp_path))
    assert collect_sorted_rows(export.projects()) == [
        ("A", ' Café "x" '),
        ("a", "Other"),
    ]
    assert export.count_unreadable() == 3


def test_retries_use_exponential_backoff_and_skip_non_retryable_statuses(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    send_request = with_retries(
        lambda status: (status, "{}"), bool, 4, 0.5, final_statuses=(404,)
    )
    assert (send_request(404), send_request(503), delays) == (
        (404, "{}", None),
        (503, "{}", None),
        [0.5, 1, 2],
    )


@pytest.fixture
def by_key():
    thread = {"comments": [comment("Kim", "hello"), None]}

    def get_issue(key, fields):
        body = json.dumps(
            {"key": key, "fields": {"summary": "found", "comment": thread}}
        )
        responses = {
            "MY-APP-1": (200, body),
            "": (404, ""),
            "X-1": (403, "no"),
            "X-2": (200, "<"),
        }
        return responses["MY-APP-1" if (key, fields) == ("X-3", "comment") else key]

    return LiveIssueSource(get_issue, connections=2, pause_seconds=0)


def lookups(spark, *keys):
    return make_df(spark, "issue_lookups", enumerate(keys))


def test_fetch_issues_continues_after_per_key_failures(spark, by_key, tmp_path):
    keys_df = lookups(spark, "MY-APP-1", "MY-APP-1", None, "", "X-1", "X-2", "X-3")
    result = fetch_issues(by_key, keys_df, str(tmp_path))
    assert collect_sorted_rows(result.found, "project", "fields.summary") == [
        ("MY-APP", "found")
    ]
    assert collect_sorted_rows(result.failed) == [
        ("", "not_found", "404 "),
        ("X-1", "denied", "403 no"),
        ("X-2", "error", "200 <"),
        ("X-3", "error", "KeyError('X-3')"),
    ]


def test_fetch_threads_requests_only_comments_and_stores_current_threads(
    spark, by_key, tmp_path
):
    keys_df = lookups(spark, "X-3", "MY-APP-1", "X-1")
    result = fetch_threads(by_key, keys_df, str(tmp_path), RUN_TIME, first_id=10)
    assert result.found.schema == TABLE_SCHEMAS["current_threads"]
    assert collect_sorted_rows(
        result.found, "thread_id", "issue_key", "fetched_at", "comments.body"
    ) == [
        (10, "MY-APP-1", RUN_TIME, ["hello", None]),
        (11, "X-3", RUN_TIME, ["hello", None]),
    ]
    assert collect_sorted_rows(result.failed, "issue_key") == [("X-1",)]
