from itertools import permutations

import pytest

from issuemill.operators.lookups import IssueLookups, get_issue_by_key
from issuemill.plans import store_jobs
from issuemill.storage.project_store import ProjectStore
from issuemill.storage.tables import VersionedTable, read_published
from tests.builders import MARCH, comment, make_df, issue, update
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    project_store = ProjectStore(spark, str(tmp_path))
    keys = ["ALPHA-1", "BETA-1", "ALPHA-2", "OPS-1"]
    issues_df = make_df(spark, "issues", [issue(*row) for row in enumerate(keys)])
    store_jobs.append_issues(project_store, issues_df)
    return project_store


def stop(*args):
    raise InterruptedError


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_issue_merge_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            update(1, "A-1", 1, summary="old"),
            update(2, "A-2", 1),
            update(3, "A-3", 1, True),
        ],
        [
            update(4, "A-1", 2),
            update(5, "A-2", 2, deleted=True),
            update(6, "A-9", 2, deleted=True),
        ],
        [update(7, "A-3", 1, summary="restored"), update(8, "A-4", 3, summary="new")],
    ]
    current_issues = store_jobs.CurrentIssues(spark, str(tmp_path))
    current_issues.load(
        make_df(
            spark, "issues", [issue(n, f"A-{n}", summary="stored") for n in range(4)]
        )
    )
    for index in (*order, order[0]):
        current_issues.merge(make_df(spark, "issue_updates", batches[index]))
    assert collect_sorted_rows(
        current_issues.read(), "issue_key", "fields.summary"
    ) == [
        ("A-0", "stored"),
        ("A-1", None),
        ("A-3", "restored"),
        ("A-4", "new"),
    ]


def test_thread_merge_updates_only_comments_and_is_idempotent(spark, tmp_path):
    # The comments are synthetic test data.
    old_comments = [comment("Kim", "old")]
    new_comments = [comment("Sam", "new")]
    rows = [
        issue(1, "A-1", summary="kept", comments=old_comments),
        issue(2, "A-2", comments=old_comments),
    ]
    issues_df = make_df(
        spark, "issues", [*rows, (3, "A", "A-3", None), (4, "A", "A-4", None)]
    )
    threads_df = make_df(
        spark,
        "current_threads",
        [(1, "A-1", MARCH, new_comments), (2, "A-3", MARCH, new_comments)],
    )
    updated_rows = [
        issue(1, "A-1", summary="kept", comments=new_comments),
        issue(3, "A-3", comments=new_comments),
    ]
    expected_df = make_df(
        spark, "issues", [*updated_rows, rows[1], (4, "A", "A-4", None)]
    )
    for _ in range(2):
        store_jobs.merge_latest_threads(issues_df, threads_df, str(tmp_path))
        issues_df = read_published(spark, str(tmp_path), "issues")
        assert collect_sorted_rows(issues_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("key", "found"), [("OPS-1", [(7,)]), ("ops-1", []), ("HIDDEN-1", [])]
)
def test_get_issue_by_key_requires_exact_match(ten_issues, key, found):
    assert (
        collect_sorted_rows(
            get_issue_by_key(ten_issues.issues, ten_issues.catalog, key), "seq"
        )
        == found
    )


def test_lookups_report_unmatched_keys_and_unfetched_threads(spark, ten_issues):
    cases = [
        ("OPS-1", True),
        ("OPS-2", None),
        ("OPS-2", False),
        ("HIDDEN-1", True),
        ("ops-1", True),
        (None, True),
    ]
    requests = [(n, key, MARCH, refresh) for n, (key, refresh) in enumerate(cases)]
    requests_df = make_df(spark, "issue_lookups", requests)
    lookups = IssueLookups(requests_df, ten_issues.issues, ten_issues.catalog)
    assert collect_sorted_rows(lookups.missed(), "lookup_id") == [(3,), (4,), (5,)]
    threads_df = make_df(spark, "current_threads", [(1, "OPS-1", MARCH, None)])
    assert collect_sorted_rows(lookups.unread(threads_df), "lookup_id") == [(1,)]


def test_read_plan_does_not_grow_with_repeated_replacements(spark, store):
    def replace_project(fetch_id):
        fetch_df = spark.sql(f"SELECT 'ALPHA' AS project, {fetch_id}L AS fetch_id")
        store.replace(
            fetch_df, fetch_df.selectExpr("*", "1L AS row_no", "'ALPHA-1' AS issue_key")
        )

    replace_project(1)
    n_plan_lines = len(get_query_plan(store.read()).splitlines())
    for fetch_id in range(2, 51):
        replace_project(fetch_id)
    assert len(get_query_plan(store.read()).splitlines()) == n_plan_lines
    stored_rows = collect_sorted_rows(store.read(), "issue_key", "fetch_id")
    assert stored_rows == [("ALPHA-1", 50), ("BETA-1", None), ("OPS-1", None)]
