import pytest
from pyspark.sql import functions as F

from issuemill.operators.listings import listing, build_sheet_cells, build_subjects
from issuemill.operators.mapping import (
    DEFAULT_MAPPING,
    REPORT_MAPPING,
    FieldMapping,
    MappingError,
    to_display_cells,
    flatten,
    select_source_fields,
)
from issuemill.schemas import FIELDS, INT, nullable_struct
from issuemill.sources.tracker import Tracker
from tests.builders import RUN_TIME, make_df, issue
from tests.support import collect_sorted_rows

KEY_FIELD = ("ID", "key", "key")


@pytest.mark.parametrize(
    ("entries", "transforms", "fault"),
    [
        ([KEY_FIELD, ("id", "summary", "fields.summary")], {}, "repeated heading"),
        ([("Seq", "key", "key")], {}, "reserved heading"),
        ([(" ", "key", "key")], {}, "blank heading"),
        ([("Status", "status", "fields..name")], {}, "bad path"),
        ([KEY_FIELD], {"ID": "Date Fix"}, "unknown transform"),
        ([KEY_FIELD], {"Key": "date fix"}, "unknown heading"),
        ([], {}, "no columns"),
    ],
)
def test_invalid_mapping_is_rejected_without_spark_session(entries, transforms, fault):
    with pytest.raises(MappingError, match=fault):
        FieldMapping(entries, transforms)


def test_preset_mappings_have_same_columns_in_different_order():
    assert sorted(DEFAULT_MAPPING.headings) == sorted(REPORT_MAPPING.headings)
    assert DEFAULT_MAPPING.headings != REPORT_MAPPING.headings
    assert len(REPORT_MAPPING.source_fields.split(",")) == 17


def test_headings_allow_arbitrary_text(ten_issues):
    mapping = FieldMapping(
        [
            ("Case `ref`", "key", "key"),
            ("Prio.", "priority", "fields.priority.name"),
            ("Title", "status", "fields.status.name"),
            ("Kind", "status", "fields.status"),
        ]
    )
    listing_df = listing(
        to_display_cells(ten_issues.issues, mapping),
        build_subjects(ten_issues.admitted, RUN_TIME),
    )
    first_row = listing_df.filter("project = 'OPS' and row_no = 1").first()
    assert first_row[-4:] == ("OPS-1", "P2 High", "Triage", "<ERROR WRITING VALUE>")
    assert first_row.title == " OPS - Operations Count:2 [01/02/2024 (09:30:00)]"


def test_unknown_heading_is_logged_and_left_blank(ten_issues, caplog):
    subjects_df = build_subjects(ten_issues.admitted, RUN_TIME)
    cells_df = build_sheet_cells(
        ten_issues.issues, subjects_df, "Sheet", ["ID", "id"], top_row=4, left_col=3
    )
    assert "['id']" in caplog.text
    assert collect_sorted_rows(
        cells_df.filter("project = 'OPS' and sheet_row > 4").drop("project")
    ) == [
        (5, 3, "ID"),
        (5, 4, "id"),
        (6, 3, "OPS-1"),
        (6, 4, ""),
        (7, 3, "OPS-2"),
        (7, 4, ""),
    ]


def test_sheet_includes_all_headings_by_default(ten_issues):
    cells_df = build_sheet_cells(
        ten_issues.issues, build_subjects(ten_issues.admitted, RUN_TIME)
    )
    headings = collect_sorted_rows(
        cells_df.filter("project = 'BETA' and sheet_row = 2"), "sheet_col", "cell"
    )
    assert headings == list(enumerate(REPORT_MAPPING.headings, 1))


@pytest.mark.parametrize(
    ("field_list", "summary"), [("key, summary,other", "Slow"), ("key", None)]
)
def test_unselected_source_fields_are_null(spark, field_list, summary):
    issues_df = make_df(
        spark, "issues", [issue(1, "A-1", summary="Slow", components=["UI"])]
    )
    flat_df = flatten(select_source_fields(issues_df, field_list))
    assert collect_sorted_rows(flat_df, "issue_key", "summary", "components") == [
        ("A-1", summary, None)
    ]


def test_tracker_supports_custom_fields(spark, tmp_path):
    issues_df = make_df(spark, "issues", [issue(1, "A-1", summary="Slow")])
    with_points_df = issues_df.withColumn(
        "fields", F.col("fields").withField("points", F.lit(8))
    )
    with_points_df.write.parquet(str(tmp_path / "issues.parquet"))
    fields_schema = nullable_struct(
        **{field.name: field.dataType for field in FIELDS}, points=INT
    )
    mapping = FieldMapping(
        [KEY_FIELD, ("Hours", "points", "fields.points")],
        transforms={"Hours": "in hours"},
        custom_transforms={"in hours": lambda points: points * 4},
    )
    flat_df = flatten(
        Tracker(spark, str(tmp_path), fields_schema).issues, mapping, keep=[]
    )
    assert collect_sorted_rows(flat_df) == [("A-1", "32")]
