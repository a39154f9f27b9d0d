"""Sync tests. All server responses, including the malformed ones, are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from issuemill.operators.raw_fields import explode_raw_issue_fields
from issuemill.operators.reconcile import reconcile
from issuemill.plans.store_jobs import CurrentIssues
from issuemill.plans.sync import sync_changed
from issuemill.queries.selection import examine_issues_by_key
from issuemill.sources.by_key import LiveIssueSource, fetch_full_issues
from issuemill.sources.tracker import Tracker
from issuemill.storage.tables import VersionedTable, read_published
from tests.builders import (
    MARCH,
    make_df,
    issue,
    page,
    make_page_body,
    update,
    write_tracker,
)
from tests.support import get_query_plan, collect_sorted_rows, settings


def whole(key, **fields):
    return 200, json.dumps(
        {"key": key, "fields": {"project": {"key": "NEW"}, **fields}}
    )


def fake_issue_source(responses):
    return LiveIssueSource(
        lambda key, fields: {"*all": responses}[fields][key], 2, attempts=1
    )


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    """Return a tracker with one search at the start of March that lists every issue as 'Failed'."""
    elements = [{"key": f"A-{n}", "fields": {"status": "Failed"}} for n in range(1, 8)]
    tables = {
        "issues": [
            issue(n, f"A-{n}", summary="old", status="Closed") for n in range(1, 7)
        ],
        "issue_updates": [
            update(1, "A-1", 0, summary="old", status="Failed"),
            update(2, "A-2", 90, summary="later"),
            update(3, "A-3", -1, deleted=True),
        ],
        "search_pages": [page(1, make_page_body([*elements, {"fields": {}}], 8))],
    }
    return Tracker(spark, write_tracker(tmp_path_factory.mktemp("sync"), tables))


def test_reconcile_compares_elements_to_point_in_time_version(tracker):
    reconciled_df = reconcile(tracker.pages, tracker.issues, tracker.updates)
    assert collect_sorted_rows(
        reconciled_df, "issue_key", "verdict", "update_id", "stored_status"
    ) == [
        ("A-1", "same", 1, "Failed"),
        ("A-2", "differs", None, "Closed"),
        ("A-3", "deleted", 3, None),
        *[(f"A-{n}", "differs", None, "Closed") for n in (4, 5, 6)],
        ("A-7", "not_stored", None, None),
    ]


def test_sync_recovers_from_failed_commit_and_is_idempotent(
    spark, tracker, tmp_path, monkeypatch
):
    responses = {
        key: whole(key, status="In Test") for key in ("A-1", "A-2", "A-3", "A-7")
    }
    source = fake_issue_source(responses | {"A-4": (404, ""), "A-5": whole("A-55")})
    current_issues = CurrentIssues(spark, str(tmp_path / "current"))
    output_dir = str(tmp_path)
    current_issues.load(tracker.issues)
    current_issues.merge(tracker.updates)
    rows_before = collect_sorted_rows(current_issues.read())
    read_at = MARCH + timedelta(minutes=60)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "commit", lambda *args: 1 / 0)
        current_issues.merge_reads(tracker.issues.limit(0), tracker.issues, read_at)
    assert collect_sorted_rows(current_issues.read()) == rows_before

    outcomes = dict(
        collect_sorted_rows(
            sync_changed(tracker, current_issues, source, output_dir, read_at)
        )
    )
    expected = ["replaced", "inserted", "not_found", "failed", "failed", "inserted"]
    assert outcomes == {f"A-{n}": outcome for n, outcome in enumerate(expected, 2)}
    assert collect_sorted_rows(
        current_issues.read(), "issue_key", "project", "fields.summary"
    ) == [
        ("A-1", "A", "old"),
        *[(key, "NEW", None) for key in ("A-2", "A-3")],
        *[(key, "A", "old") for key in ("A-5", "A-6")],
        ("A-7", "NEW", None),
    ]
    failed_df = read_published(spark, output_dir, "failed_keys")
    assert collect_sorted_rows(failed_df)[-1] == ("A-6", "error", "KeyError('A-6')")

    synced_rows = collect_sorted_rows(current_issues.read())
    not_found_df = failed_df.filter("outcome = 'not_found'")
    current_issues.merge_reads(
        read_published(spark, output_dir, "raw_issues"), not_found_df, read_at
    )
    late_updates = [
        update(2, "A-2", 90),
        update(4, "A-4", 59),
        update(5, "A-7", 61, deleted=True),
    ]
    current_issues.merge(make_df(spark, "issue_updates", late_updates))
    assert collect_sorted_rows(current_issues.read()) == synced_rows[:-1]


def test_merge_reads_returns_keys_that_already_existed(spark, tmp_path):
    stored_rows = [
        issue(n, f"A-{key}", summary="old") for n, key in enumerate([1, 1, 2, 3, 4])
    ]
    null_key_row = (9, "A", None, None)
    current_issues = CurrentIssues(spark, str(tmp_path))
    current_issues.load(make_df(spark, "issues", [*stored_rows, null_key_row]))
    current_issues.merge(
        make_df(spark, "issue_updates", [update(1, "A-2", 90, deleted=True)] * 2)
    )
    found_df = make_df(
        spark, "issues", [issue(0, f"A-{key}", summary="new") for key in (1, 1, 2, 5)]
    )
    not_found_df = make_df(spark, "issues", [issue(0, "A-3"), issue(0, "A-6")])
    assert collect_sorted_rows(
        current_issues.merge_reads(found_df, not_found_df, MARCH)
    ) == [("A-1",), ("A-3",)]
    assert (
        collect_sorted_rows(
            current_issues.merge_reads(found_df.limit(0), not_found_df.limit(0), MARCH)
        )
        == []
    )
    assert collect_sorted_rows(
        current_issues.read(), "issue_key", "fields.summary"
    ) == [
        (None, None),
        ("A-1", "new"),
        ("A-2", "new"),
        ("A-4", "old"),
        ("A-5", "new"),
    ]


def test_sync_scans_stored_issues_once(spark, tracker, tmp_path, monkeypatch):
    current_issues = CurrentIssues(spark, str(tmp_path / "current"))
    current_issues.load(tracker.issues)
    dataset_name = VersionedTable(spark, str(tmp_path / "current")).datasets()[0].name
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        sync_changed(
            tracker,
            current_issues,
            fake_issue_source({"A-2": whole("A-2")}),
            str(tmp_path),
            MARCH,
        )
    assert "".join(plans).count(dataset_name) == 1


def test_undeclared_fields_of_fetched_issue_keep_exact_json_values(spark, tmp_path):
    body = '{"key":"A-1","fields":{"b":0,"project":{"key":"A"},"B":1e400,"b":9007199254740993}}'
    keys_df = make_df(spark, "issue_lookups", [(1, "A-1")])
    fetch_full_issues(fake_issue_source({"A-1": (200, body)}), keys_df, str(tmp_path))
    fields_df = explode_raw_issue_fields(
        read_published(spark, str(tmp_path), "raw_issues")
    )
    assert collect_sorted_rows(fields_df, "field_no", "field_name", "json_value") == [
        (1, "B", "1e400"),
        (2, "b", "9007199254740993"),
        (3, "project", '{"key":"A"}'),
    ]


def reference_sync_results(data_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    responses = pq.read_table(f"{data_dir}/issue_responses.parquet").sort_by(
        "response_id"
    )
    latest_by_key = {
        row["issue_key"]: (row["http_status"], row["body"])
        for row in responses.to_pylist()
    }
    keys = (
        pq.read_table(f"{data_dir}/issue_lookups.parquet")["issue_key"]
        .drop_null()
        .unique()
    )
    for key in sorted(keys.to_pylist()):
        status, body = latest_by_key.get(key, (None, None))
        try:
            payload = json.loads(body, parse_float=Decimal)
            observed = status, payload["key"], type(payload["fields"]["project"]["key"])
        except (TypeError, ValueError, KeyError):
            observed = None
        if observed != (200, key, str):
            yield key, 0, (
                "not_found" if status == 404 else "failed"
            ), None, None, None, None
            continue
        for field_no, (name, value) in enumerate(sorted(payload["fields"].items()), 1):
            text = value if isinstance(value, str) else None
            yield key, field_no, "found", name, json_types.get(
                type(value), "number"
            ), text, value


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_examine_issues_by_key_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(examine_issues_by_key(spark, data_dir))
    actual = [
        (*row[:-1], json.loads(row[-1] or "null", parse_float=Decimal)) for row in rows
    ]
    assert actual == list(reference_sync_results(data_dir))
