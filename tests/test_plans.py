"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from issuemill.operators.groups import MAX_INLINE_ROWS, SLICE_ROWS_SETTING
from issuemill.plans.report import Report
from issuemill.queries import get_available_queries
from issuemill.sources.tracker import Tracker
from tests.builders import RUN_TIME, issue, page, write_tracker
from tests.support import get_query_plan, collect_sorted_rows, settings

# Queries that need neither descriptions nor comment bodies, which make up most of an issue's size.
NARROW_QUERIES = [
    "select_fields",
    "priority_counts",
    "priority_matrix",
    "count_issues",
    "component_counts",
    "section_offsets",
    "report_contents",
    "report_table",
    "filter_equals",
    "custom_cell_rules",
    "unlisted_values",
    "open_issue_ageing",
    "stale_open_issues",
    "top_open_per_section",
    "severity_environment_totals",
    "weekly_intake",
    "frequent_commenters",
    "compare_runs",
    "status_transitions",
    "daily_open_backlog",
]


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(get_available_queries()[name](spark, sample_dir))


@pytest.fixture
def writes(monkeypatch):
    """Capture the query plan and schema of every Parquet write."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        captured.append((get_query_plan(writer._df), writer._df.schema.simpleString()))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def test_sliced_report_scans_descriptions_and_comments_once(spark, awkward_dir, writes):
    with settings(spark, {SLICE_ROWS_SETTING: "4"}):
        get_available_queries()["full_report"](spark, awkward_dir)
    wide_scan_pattern = r"ReadSchema: .*fields:struct<.*(?:description|body):"
    assert sum(len(re.findall(wide_scan_pattern, plan)) for plan, _ in writes) == 1


def test_flat_issues_are_scanned_only_by_listings_and_one_aggregation(
    spark, awkward_dir, writes
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        get_available_queries()["full_report"](spark, awkward_dir)
    assert sum(plan.count("/flat-issues-") for plan, _ in writes) == 3 + 1
    # Report requests are scanned twice: once for admitted projects and once for denied ones.
    assert sum(plan.count("/report_requests.parquet") for plan, _ in writes) == 2


@pytest.mark.parametrize("n_copies", [0, 2])
def test_summaries_from_preaggregated_counts_match_those_from_raw_issues(
    spark, tmp_path, n_copies
):
    issues = [
        issue(1, "A-1", status="Failed", priority="P2 High", components=["UI"]),
        issue(2, "A-1", status="Failed", components=["UI"]),
        issue(3, "A-2", status="Failed", priority="P2 High", components=[None]),
        issue(4, "A-3", status="Closed", priority="P2 High", components=["UI"]),
        (5, "A", None, None),
        (6, None, "A-4", None),
    ]
    project_tables = {
        "projects": [("A", "Alpha"), ("B", "Beta")],
        "report_requests": enumerate("AB"),
    }
    tracker = Tracker(
        spark, write_tracker(tmp_path, {"issues": issues * n_copies, **project_tables})
    )
    report = Report.of(tracker, RUN_TIME)
    with settings(spark, {SLICE_ROWS_SETTING: "1"}):
        flat_report = report.flattened()
    for summarize in (
        Report.contents,
        Report.priority_counts,
        Report.sections,
        Report.digests,
    ):
        assert collect_sorted_rows(summarize(flat_report)) == collect_sorted_rows(
            summarize(report)
        )


def test_report_from_pages_materializes_nested_issues_once(spark, awkward_dir, writes):
    get_available_queries()["report_from_pages"](spark, awkward_dir)
    assert sum("fields:struct" in schema for _, schema in writes) == 1


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_unused_text_columns_are_pruned(plan, name):
    plan_text = plan(name)
    assert not re.search(r"ReadSchema: .*(description|body):", plan_text)
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name", ["flatten_issues", "apply_transforms", "explode_comments"]
)
def test_flattening_uses_no_shuffle_or_python_udf(plan, name):
    assert not re.search("Exchange|EvalPython", plan(name))


def test_project_filter_is_pushed_down(plan):
    assert "EqualTo(project,ALPHA)" in plan("filter_project")


@pytest.mark.parametrize(
    "name", ["profile_fields", "extract_path", "apply_project_mappings"]
)
def test_typical_bodies_are_parsed_once_without_python_udf(plan, writes, name):
    plans = plan(name) + "".join(plan_text for plan_text, _ in writes)
    assert plans.count("parseJson") == 1 and "EvalPython" not in plans


@pytest.mark.parametrize(
    "name", ["filter_open", "priority_counts", "open_issues_report"]
)
def test_open_status_filter_is_pushed_down(spark, plan, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        assert re.search(
            r"PushedFilters: .*In\(fields\.status\.name, \[.*New Bug", plan(name)
        )


def test_each_listing_write_shuffles_wide_rows_once(spark, sample_dir, writes):
    get_available_queries()["write_report_tables"](spark, sample_dir)
    wide_shuffle_pattern = r"Exchange\nInput .*description#"
    listing_plans = [plan for plan, schema in writes if "sheet_row" in schema]
    assert [len(re.findall(wide_shuffle_pattern, plan)) for plan in listing_plans] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("n_idle", [0, MAX_INLINE_ROWS])
def test_raw_bodies_are_not_shuffled_regardless_of_catalog_size(
    spark, tmp_path, writes, n_idle
):
    pages = [
        page(n, f'{{"total":1,"issues":[{{"key":"{project}-1"}}]}}', project=project)
        for n, project in enumerate(["SEEN", "HIDDEN"])
    ]
    catalog = [("SEEN", "Seen"), *[(f"P{n}", "Idle") for n in range(n_idle)]]
    data_dir = write_tracker(tmp_path, {"search_pages": pages, "projects": catalog})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flat_df = get_available_queries()["fetch_and_flatten"](spark, data_dir)
    assert collect_sorted_rows(flat_df, "issue_key") == [("SEEN-1",)]
    [parse_plan] = [plan for plan, _ in writes if "parseJson" in plan]
    assert "Exchange" not in parse_plan
    assert ("EqualTo(project,SEEN)" in parse_plan) == (n_idle == 0)
