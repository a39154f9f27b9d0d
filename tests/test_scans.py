"""Tests that predicates are pushed down to the file scan to skip rows that cannot match."""

import pytest
from pyspark.sql import functions as F

from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import MAX_INLINE_ROWS
from issuemill.operators.lookups import IssueLookups, get_issue_by_key
from issuemill.schemas import FIELDS
from issuemill.storage.tables import publish
from tests.builders import make_df, issue, write_tracker
from tests.support import get_query_plan, collect_sorted_rows, count_scanned_rows


def test_key_lookup_prunes_row_groups(spark, tmp_path):
    # Keys are spread across all ten files, so min/max statistics cannot prune any of them.
    issues_df = spark.range(20_000, numPartitions=10).selectExpr(
        "id as seq", "'A' as project", "concat('A-', id * 7919 % 20000) as issue_key"
    )
    issues_df.write.parquet(str(tmp_path / "plain"))
    published_df = publish(
        issues_df.withColumn("fields", F.lit(None).cast(FIELDS)),
        str(tmp_path),
        "issues",
    )
    plain_df = spark.read.parquet(str(tmp_path / "plain"))
    predicate = "issue_key = 'A-5000'"
    assert [
        count_scanned_rows(df.filter(predicate)) for df in (plain_df, published_df)
    ] == [20_000, 2_000]

    catalog_df = make_df(spark, "projects", [("A", "Alpha")])
    assert "EqualTo(issue_key,A-5000)" in get_query_plan(
        get_issue_by_key(published_df, catalog_df, "A-5000")
    )
    requests_df = make_df(spark, "issue_lookups", enumerate(["A-5000", None, "A-x"]))
    found_df = IssueLookups(requests_df, published_df, catalog_df).found()
    assert "In(issue_key, [A-5000,A-x])" in get_query_plan(found_df)
    assert collect_sorted_rows(found_df, "lookup_id", "issue_key") == [(0, "A-5000")]


@pytest.mark.parametrize(
    "n_projects, n_statuses", [(0, 0), (MAX_INLINE_ROWS, 1), (1, MAX_INLINE_ROWS)]
)
def test_open_filter_result_is_independent_of_override_count(
    spark, tmp_path, n_projects, n_statuses
):
    statuses = ["Failed", "BX", "X", "", None]
    issues = [
        issue(0, f"{code}-{s}", status=s) for code in ("A", "AB", "C") for s in statuses
    ]
    overrides = [("A", "BX"), ("AB", ""), (None, "X"), ("A", None)]
    overrides += [
        (f"P{p}", f"S{s}") for p in range(n_projects) for s in range(n_statuses)
    ]
    issues_df = spark.read.parquet(
        f"{write_tracker(tmp_path, {'issues': issues})}/issues.parquet"
    )
    open_statuses = OpenStatuses(make_df(spark, "status_overrides", overrides))
    assert collect_sorted_rows(open_statuses.keep(issues_df), "issue_key") == [
        ("A-BX",),
        ("AB-",),
        ("C-Failed",),
    ]
    assert open_statuses.mark(issues_df).filter("not is_open").count() == 12
    assert (
        "In(fields.status.name" in get_query_plan(open_statuses.keep(issues_df))
    ) == (n_statuses < MAX_INLINE_ROWS)
