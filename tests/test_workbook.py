"""Tests for saved report worksheets, dataset integrity checks and incremental runs."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from issuemill.plans.report import LISTINGS, Report, run_report
from issuemill.plans.saved_report import SavedReport, audit_report
from issuemill.storage.datasets import PROJECT_PARTITION_COLS, CorruptDatasetError
from issuemill.storage.runs import Run
from tests.builders import RUN_TIME
from tests.support import collect_sorted_rows

LATER = RUN_TIME + timedelta(days=1)


@pytest.fixture(scope="module")
def saved(spark, ten_issues, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("workbook"))
    return SavedReport(spark, run_report(ten_issues, output_dir, RUN_TIME).run.path)


def column(sheet_df, col_number):
    return collect_sorted_rows(
        sheet_df.filter(F.col("sheet_col") == col_number), "sheet_row", "cell", "link"
    )


def test_info_sheet_links_to_every_table_and_shows_priority_counts(saved):
    info_df = saved.sheet("Info")
    table_names = [
        name
        for _, name in collect_sorted_rows(saved.contents, "table_no", "table_name")[1:]
    ]
    expected_links = [
        (row, name, f"#'{name}'!A1") for row, name in enumerate(table_names, 3)
    ]
    assert column(info_df, 1) == [(1, "Contents", None), *expected_links]
    cells = {
        (row, col): text
        for row, col, text in collect_sorted_rows(
            info_df, "sheet_row", "sheet_col", "cell"
        )
    }
    assert [cells[2, col] for col in (4, 7, 10)] == ["ALPHA", "BETA", "OPS"]
    assert [cells[row, 10] for row in (3, 4, 8)] == [
        "Priority",
        "P1 V. High",
        "P5 V. Low",
    ]
    assert [cells[row, 5] for row in range(3, 9)] == ["Count", "1", "0", "2", "0", "0"]
    assert len(cells) == 1 + 8 + 3 * 13


def test_listing_links_to_contents_and_keeps_title_and_headers_when_empty(saved):
    title = "Open OPS Bugs by Item OPS - Operations Count:1 [01/02/2024 (09:30:00)]"
    header_cells = [
        (1, "Link to Contents", "#Info!A1"),
        (3, title, None),
        (4, "ID", None),
    ]
    assert column(saved.sheet(8), 1) == [*header_cells, (5, "OPS-1", None)]
    assert collect_sorted_rows(saved.sheet("All BETA Bugs"), "sheet_row") == [
        (1,),
        (3,),
        *[(4,)] * 17,
    ]
    assert saved.sheet("info") is None


def test_added_table_is_rendered_as_sheet(spark, saved):
    report = SavedReport(spark, saved.run.path)
    report.add_table("Notes", spark.sql("VALUES ('b'), (NULL) AS t(note)"), last=False)
    cells = collect_sorted_rows(report.sheet(0), "sheet_row", "cell")
    assert cells == [
        (1, "Link to Contents"),
        (3, "Notes"),
        (4, "note"),
        (5, ""),
        (6, "b"),
    ]


def list_project_partitions(report):
    return {path.name for path in Path(report.run.path).glob("*/project=*")}


def test_incremental_run_rebuilds_only_changed_projects(spark, ten_issues, saved):
    results_dir = Path(saved.run.path).parent
    summary_expr = F.when(F.col("issue_key") == "OPS-2", "edited")
    issues_df = ten_issues.issues.withColumn(
        "fields", F.col("fields").withField("summary", summary_expr)
    )
    report = replace(Report.of(ten_issues, LATER), issues=issues_df)
    second_report = report.save(
        Run.start(spark, str(results_dir), LATER), since=saved.run
    )
    assert list_project_partitions(second_report) == {
        "project=OPS"
    } and second_report.run.draws_on == [saved.run.name]
    for kind in LISTINGS:
        assert collect_sorted_rows(second_report.dataset(kind)) == collect_sorted_rows(
            report.listing(kind)
        )

    run_kwargs = {
        "projects": ["OPS", "ALPHA"],
        "name": "third",
        "since": second_report.run.name,
    }
    third_report = run_report(
        ten_issues, str(results_dir.parent), RUN_TIME, **run_kwargs
    )
    assert list_project_partitions(third_report) == {
        "project=OPS"
    } and third_report.run.draws_on == [saved.run.name]
    assert collect_sorted_rows(third_report.dataset("all")) == collect_sorted_rows(
        saved.dataset("all")
    )
    assert collect_sorted_rows(third_report.recounted()) == collect_sorted_rows(
        third_report.contents
    )
    third_report.verify()
    report_copy = third_report.save_as("independent")
    assert (
        list_project_partitions(report_copy) == {"project=ALPHA", "project=OPS"}
        and not report_copy.run.draws_on
    )


def test_save_fails_when_part_file_is_lost_during_write(
    spark, saved, tmp_path, monkeypatch
):
    run = Run.start(spark, str(tmp_path), RUN_TIME)
    original_write = DataFrameWriter.parquet

    def write_and_delete_part_file(writer, path):
        original_write(writer, path)
        next(Path(path).rglob("part-*")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_part_file)
    with pytest.raises(CorruptDatasetError, match="but 9 was written"):
        run.save("all", saved.dataset("all"), PROJECT_PARTITION_COLS)
    assert not run.dataset_names()


def test_detects_renamed_partition_and_missing_file_after_write(spark, saved, tmp_path):
    run = Run.start(spark, str(tmp_path), RUN_TIME)
    run.save("all", saved.dataset("all"), PROJECT_PARTITION_COLS)
    renamed_partition = Path(run.path, "all", "project=OPS").rename(
        Path(run.path, "all", "project=X")
    )
    with pytest.raises(CorruptDatasetError, match="checksum"):
        run.dataset("all").verify(run.folder)
    next(renamed_partition.glob("part-*")).unlink()
    with pytest.raises(CorruptDatasetError, match="n_bytes"):
        run.read("all")


def test_audit_lists_every_corrupt_dataset_in_unreadable_report(spark, saved, tmp_path):
    report_copy = saved.save_as("copy", str(tmp_path))
    # Simulate corruption: a missing part file, a missing completion marker and a zero-filled file.
    next(Path(report_copy.run.path, "contents").glob("part-*")).unlink()
    Path(report_copy.run.path, "_progress", "open.done").unlink()
    zeroed_file = next(Path(report_copy.run.path, "all").rglob("part-*"))
    zeroed_file.write_bytes(bytes(zeroed_file.stat().st_size))

    audit_df = audit_report(spark, report_copy.run.path)
    errors = dict(
        collect_sorted_rows(audit_df.dropna(subset="fault"), "dataset", "fault")
    )
    expected = {
        "all": "cannot be read",
        "contents": "n_bytes",
        "open": "no finished dataset",
    }
    assert errors.keys() == expected.keys() and all(
        expected[name] in errors[name] for name in expected
    )
    assert ("by_item", 6, None) in collect_sorted_rows(
        audit_df, "dataset", "n_rows", "fault"
    )
    with pytest.raises(CorruptDatasetError, match="cannot be read.*n_bytes"):
        report_copy.verify()


def test_incremental_run_rebuilds_data_missing_from_previous_run(
    spark, ten_issues, saved, tmp_path
):
    previous_report = saved.save_as("yesterday", str(tmp_path / "Results"))
    next(Path(previous_report.run.path, "by_item").rglob("part-*")).unlink()
    report = run_report(ten_issues, str(tmp_path), RUN_TIME, since="yesterday")
    assert not report.run.draws_on
    assert collect_sorted_rows(report.dataset("by_item")) == collect_sorted_rows(
        saved.dataset("by_item")
    )
