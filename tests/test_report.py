from datetime import timedelta
from pathlib import Path

import pytest

from issuemill.operators.counts import priority_matrix
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.mapping import (
    REPORT_MAPPING,
    FieldMapping,
    MappingError,
    get_cell_column_names,
)
from issuemill.operators.sheets import create_single_cell, build_table_cells
from issuemill.plans.listing_jobs import save_open_listing
from issuemill.plans.report import LISTINGS, Report, run_report
from issuemill.plans.saved_report import SavedReport
from issuemill.storage.runs import Run
from tests.builders import RUN_TIME
from tests.support import get_file_mtimes, collect_sorted_rows

RUN_NAME = "Results_01_02_2024(09.30.00)"


@pytest.fixture(scope="module")
def saved(ten_issues, tmp_path_factory):
    return run_report(ten_issues, str(tmp_path_factory.mktemp("report")), RUN_TIME)


def test_run_name_uses_prefix_and_timestamp(saved):
    assert Path(saved.run.path).parts[-2:] == ("Results", RUN_NAME)
    assert (Path(saved.run.path) / "all" / "project=ALPHA").is_dir()


def test_contents_include_empty_tables_except_by_item_tables(saved):
    assert collect_sorted_rows(saved.contents, "table_no", "table_name", "n_rows") == [
        (0, "Info", 15),
        (1, "All ALPHA Bugs", 7),
        (2, "Open ALPHA Bugs", 5),
        (3, "Open ALPHA Bugs by Item", 5),
        (4, "All BETA Bugs", 0),
        (5, "Open BETA Bugs", 0),
        (6, "All OPS Bugs", 2),
        (7, "Open OPS Bugs", 1),
        (8, "Open OPS Bugs by Item", 1),
    ]
    assert collect_sorted_rows(saved.recounted()) == collect_sorted_rows(saved.contents)
    titles = dict(collect_sorted_rows(saved.contents, "table_no", "title"))
    assert titles[1] == "All ALPHA Bugs ALPHA - Alpha Count:7 [01/02/2024 (09:30:00)]"
    assert titles[5] == "Open BETA Bugs BETA - Beta Count:0 [01/02/2024 (09:30:00)]"


def test_sections_are_grouped_by_raw_components_string(saved):
    by_item_df = saved.table("Open ALPHA Bugs by Item")
    assert collect_sorted_rows(by_item_df, "sheet_row", "components", "issue_key") == [
        (5, "", "ALPHA-6"),
        (9, "API,UI", "ALPHA-3"),
        (13, "UI", "ALPHA-1"),
        (14, "UI", "ALPHA-7"),
        (18, "UI,API", "ALPHA-4"),
    ]


def test_priority_counts_include_zeros_and_denied_projects_are_listed(saved):
    counts = [
        n
        for *_, n in collect_sorted_rows(
            saved.table("Info"), "project", "priority_rank", "n"
        )
    ]
    assert counts == [1, 0, 2, 0, 0] + [0] * 5 + [0, 1, 0, 0, 0]
    assert collect_sorted_rows(saved.dataset("denied_projects")) == [("HIDDEN",)]


@pytest.mark.parametrize(
    ("chosen", "second_row"),
    [([], (1,)), (["OPS", "HIDDEN", "BETA", "ALPHA"], (1, 0, 0, 0, 0))],
)
def test_priority_matrix_accepts_any_number_of_projects(ten_issues, chosen, second_row):
    report = Report.of(ten_issues, RUN_TIME)
    matrix_df = priority_matrix(report.open_issues, report.subjects, chosen)
    assert collect_sorted_rows(matrix_df)[1][2:] == second_row


def test_projects_statuses_and_mapping_are_configurable(ten_issues, tmp_path):
    report = run_report(
        ten_issues,
        str(tmp_path),
        RUN_TIME,
        projects=["OPS", "ops", "ALPHA", "OPS"],
        mapping=FieldMapping([("Ref", "key", "key")]),
        open_statuses=OpenStatuses(default=["Closed"]),
        prefix="Weekly",
    )
    assert report.run.name == "Weekly_01_02_2024(09.30.00)"
    assert collect_sorted_rows(report.table(1), "Ref") == [("OPS-1",), ("OPS-2",)]
    assert collect_sorted_rows(report.dataset("open"), "Ref") == [("ALPHA-2",)]
    assert collect_sorted_rows(report.dataset("denied_projects")) == [("ops",)]


def test_transform_type_mismatch_is_rejected_before_writing(ten_issues, tmp_path):
    mapping = FieldMapping(
        [("Title", "summary", "fields.summary")], {"Title": "name concat"}
    )
    with pytest.raises(MappingError, match="does not fit"):
        run_report(ten_issues, str(tmp_path), RUN_TIME, mapping=mapping)
    assert not get_file_mtimes(tmp_path)


def test_table_lookup_by_name_or_index(spark, saved):
    report = SavedReport(spark, saved.run.path)
    assert collect_sorted_rows(report.table(7)) == collect_sorted_rows(
        report.table("Open OPS Bugs")
    )
    assert report.table("All BETA Bugs").isEmpty()
    assert [
        report.table(name_or_index) for name_or_index in (-1, 9, "open ops bugs", "7")
    ] == [None] * 4


def test_save_as_does_not_modify_original_report(spark, saved, tmp_path):
    mtimes_before = get_file_mtimes(saved.run.path)
    report = SavedReport(spark, saved.run.path)
    report.add_table("Last", spark.range(2))
    report.add_table("First", spark.range(3), last=False)
    with pytest.raises(ValueError, match="already has"):
        report.add_table("Last", spark.range(1))
    report_copy = SavedReport(spark, report.save_as("copy", str(tmp_path)).run.path)

    assert [report_copy.table(index).count() for index in (0, 1, 2, 10)] == [
        3,
        15,
        7,
        2,
    ]
    assert get_file_mtimes(saved.run.path) == mtimes_before


@pytest.mark.parametrize("stop_at", ["open", "contents"])
def test_resumed_run_matches_uninterrupted_run(
    spark, ten_issues, saved, tmp_path, monkeypatch, stop_at
):
    original_save = Run.save

    def fail_after_staging(run, name, *args):
        if name != stop_at:
            return original_save(run, name, *args)
        run.stage(name, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "save", fail_after_staging)
        run_report(ten_issues, str(tmp_path), RUN_TIME)
    run_path = tmp_path / "Results" / RUN_NAME
    with pytest.raises(FileNotFoundError, match="no finished report"):
        SavedReport(spark, str(run_path))
    listing_mtimes = get_file_mtimes(run_path / "all")

    resume_time = RUN_TIME + timedelta(days=1)
    resumed = run_report(ten_issues, str(tmp_path), resume_time, resume=True)
    assert resumed.run.name == RUN_NAME
    assert get_file_mtimes(run_path / "all") == listing_mtimes
    for dataset_name in (*LISTINGS, "contents"):
        assert collect_sorted_rows(
            resumed.dataset(dataset_name)
        ) == collect_sorted_rows(saved.dataset(dataset_name))

    run_mtimes = get_file_mtimes(tmp_path)
    run_report(ten_issues, str(tmp_path), resume_time, resume=True)
    assert get_file_mtimes(tmp_path) == run_mtimes


def test_new_run_does_not_overwrite_previous_run(ten_issues, tmp_path):
    output_dir = str(tmp_path / "not" / "there")
    first_run = save_open_listing(ten_issues, output_dir, RUN_TIME)
    mtimes_before = get_file_mtimes(first_run.path)
    assert (
        save_open_listing(ten_issues, output_dir, RUN_TIME, name="quarter_end").name
        == "quarter_end"
    )
    with pytest.raises(FileExistsError):
        save_open_listing(ten_issues, output_dir, RUN_TIME)
    with pytest.raises(ValueError):
        save_open_listing(ten_issues, output_dir, RUN_TIME, name="../elsewhere")
    assert get_file_mtimes(first_run.path) == mtimes_before


def test_republishing_overwrites_listings(ten_issues, tmp_path):
    report = Report.of(ten_issues, RUN_TIME)
    report.publish_listings(str(tmp_path))
    ops_report = Report(
        report.issues.filter("project = 'OPS'"), report.subjects, report.open_statuses
    )
    listings = ops_report.publish_listings(str(tmp_path))
    assert collect_sorted_rows(listings["all"], "row_no", "issue_key") == [
        (1, "OPS-1"),
        (2, "OPS-2"),
    ]
    for listing_df in listings.values():
        assert list(get_cell_column_names(listing_df)) == REPORT_MAPPING.headings


def test_flat_tables_and_single_cells_union_into_one_sheet(spark):
    df = spark.sql("VALUES (2, NULL, 5), (1, 'a', 7) AS t(row_no, `x.y`, n)")
    sheet_df = (
        create_single_cell(spark, "Title", 1, 1)
        .union(
            build_table_cells(
                df, ["x.y", "n"], top_row=2, left_col=3, headings=["X", "N"]
            )
        )
        .union(build_table_cells(df, ["n"], top_row=9))
        .union(build_table_cells(df.limit(0), ["n"], top_row=12, headings=["None"]))
    )
    assert collect_sorted_rows(sheet_df) == [
        (1, 1, "Title"),
        *[(2, 3, "X"), (2, 4, "N"), (3, 3, "a"), (3, 4, "7"), (4, 3, ""), (4, 4, "5")],
        *[(9, 1, "7"), (10, 1, "5")],
        (12, 1, "None"),
    ]
