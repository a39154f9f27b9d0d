"""Titled, numbered, display-ready tables of issues, and their layout on a sheet.

Listings are built for many *subjects* at once. A subject is the entity one table reports on,
usually a project. The `subjects` DataFrame has one row per subject, with its key columns,
`project_name` and `run_time`. Issues with no matching subject are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.dates import timestamp_literal
from issuemill.functions.display import format_table_title
from issuemill.functions.fields import section_name
from issuemill.operators.groups import (
    Groups,
    group_size,
    previous,
    row_number,
    sum_before,
)
from issuemill.operators.mapping import (
    REPORT_MAPPING,
    FieldMapping,
    get_cell_columns,
    to_display_cells,
    get_columns_by_heading,
)

PROJECT_KEYS = ("project",)

# In pre-aggregated input, this column holds the number of issues each row represents.
ISSUE_COUNT_COL = "_n_tallied"

# Each table starts with a title row and a heading row; a blank row separates it from the next.
HEADER_ROWS = 2
_SECTION_OVERHEAD_ROWS = HEADER_ROWS + 1


def build_subjects(projects: DataFrame, run_time: datetime) -> DataFrame:
    """Build the subjects of a run by adding `run_time` to the projects and their names."""
    return projects.withColumn("run_time", timestamp_literal(run_time))


def issue_count_per_row(issues: DataFrame) -> Column:
    """Return the expression to sum when counting issues, for raw or pre-aggregated rows."""
    return F.col(ISSUE_COUNT_COL) if ISSUE_COUNT_COL in issues.columns else F.lit(1)


def _select_title_columns(subjects: DataFrame, keys: Sequence[str]) -> DataFrame:
    return subjects.select(*keys, "project_name", "run_time")


def titles(
    issues: DataFrame,
    subjects: DataFrame,
    caption: str = "",
    keys: Sequence[str] = PROJECT_KEYS,
) -> DataFrame:
    """Return each subject's `n_issues` and title, including subjects with no issues."""
    counts = issues.groupBy(*keys).agg(F.count("*").alias("n_issues"))
    with_counts = (
        _select_title_columns(subjects, keys)
        .join(counts, list(keys), "left")
        .fillna(0, "n_issues")
    )
    return with_counts.select(
        *keys, "n_issues", format_table_title(caption, "n_issues").alias("title")
    )


def listing(
    cells: DataFrame,
    subjects: DataFrame,
    caption: str = "",
    window: Groups | None = None,
) -> DataFrame:
    """Add `row_no` (in `seq` order) and the table `title` to each subject's `to_display_cells` rows.

    '{project}' in the caption is replaced with the project code. `window` partitions the rows by
    subject and orders them by `seq`; by default the subjects are projects.
    """
    window = window or Groups.of(cells, PROJECT_KEYS, ["seq"])
    numbered = window.scan(
        cells,
        {"row_no": row_number(), "n_issues": group_size()},
        per_group=_select_title_columns(subjects, window.keys),
    )
    title = format_table_title(caption, "n_issues").alias("title")
    return numbered.select(
        *window.keys, "row_no", "seq", title, *get_cell_columns(cells)
    )


def _with_section(issues: DataFrame) -> DataFrame:
    return (
        issues
        if "section" in issues.columns
        else issues.withColumn("section", section_name())
    )


def compute_section_sizes(
    issues: DataFrame, keys: Sequence[str] = PROJECT_KEYS
) -> DataFrame:
    """Compute `n_issues` per subject and `section` (a distinct components string).

    Accepts nested issues, or flat or pre-aggregated rows that already have a `section` column.
    """
    n_issues = F.sum(issue_count_per_row(issues)).alias("n_issues")
    return _with_section(issues).groupBy(*keys, "section").agg(n_issues)


def sections(
    issues: DataFrame,
    subjects: DataFrame,
    caption: str = "",
    top_row: int = 1,
    window: Groups | None = None,
) -> DataFrame:
    """Return each subject's sections in code-point order, with their sizes, start rows and titles.

    `n_before` counts the issues in earlier sections. `window` partitions by subject and orders by
    `section`.
    """
    window = window or Groups.of(_with_section(issues), PROJECT_KEYS, ["section"])
    numbered = window.scan(
        compute_section_sizes(issues, window.keys),
        {"section_no": row_number(), "n_before": sum_before(F.col("n_issues"))},
        per_group=_select_title_columns(subjects, window.keys),
    )
    start_row = (
        top_row + F.col("n_before") + (F.col("section_no") - 1) * _SECTION_OVERHEAD_ROWS
    )
    return numbered.select(
        *window.keys,
        "section",
        "section_no",
        "n_issues",
        "n_before",
        start_row.alias("start_row"),
        format_table_title(caption, "n_issues").alias("title"),
    )


def build_sectioned_listing(
    cells: DataFrame, section_layout: DataFrame, window: Groups | None = None
) -> DataFrame:
    """Assign a `sheet_row` to each `to_display_cells` row, using the layout from `sections`.

    `cells` must have a `section` column. `row_no` counts within the section and `table_row_no`
    across a subject's sections. `window` partitions by subject and orders by `section` and `seq`.

    Each section's header sorts just before its rows, and its layout is forward-filled onto them.
    The rows are therefore shuffled only once and end up clustered by subject, ready to be written.
    """
    window = window or Groups.of(cells, PROJECT_KEYS, ["section", "seq"])
    layout_struct = F.struct("section_no", "n_before", "start_row", "title").alias(
        "_section"
    )
    section_headers = section_layout.select(*window.keys, "section", layout_struct)
    is_data_row = F.isnull("_section")
    numbered = window.scan(
        cells.unionByName(section_headers, allowMissingColumns=True),
        {
            "table_row_no": sum_before(is_data_row.cast("int"), 1),
            "_place": previous(F.col("_section")),
        },
    )
    row_no = F.col("table_row_no") - F.col("_place.n_before")
    return numbered.filter(is_data_row & F.isnotnull("_place")).select(
        *window.keys,
        "_place.section_no",
        row_no.alias("row_no"),
        "table_row_no",
        (F.col("_place.start_row") + row_no + (HEADER_ROWS - 1)).alias("sheet_row"),
        "seq",
        "_place.title",
        *get_cell_columns(cells),
    )


def with_sheet_row(df: DataFrame, top_row: int = 1) -> DataFrame:
    """Add `sheet_row` to each row of a `listing` whose title is on `top_row`."""
    return df.withColumn("sheet_row", F.col("row_no") + (top_row + HEADER_ROWS - 1))


def build_sheet_cells(
    issues: DataFrame,
    subjects: DataFrame,
    caption: str = "",
    headings: Sequence[str] | None = None,
    top_row: int = 1,
    left_col: int = 1,
    mapping: FieldMapping = REPORT_MAPPING,
) -> DataFrame:
    """Return one row per cell of each project's sheet: title, selected headings, then issues."""
    headings = list(headings or mapping.headings)
    header_rows = titles(issues, subjects, caption).select(
        "project",
        F.posexplode(F.array(F.array("title"), F.lit(headings))).alias("line", "cells"),
    )
    data_rows = with_sheet_row(
        listing(to_display_cells(issues, mapping), subjects, caption), top_row
    ).select(
        "project",
        "sheet_row",
        F.array(*get_columns_by_heading(mapping, headings)).alias("cells"),
    )
    sheet_rows = data_rows.union(
        header_rows.select("project", F.col("line") + top_row, "cells")
    )
    cells = sheet_rows.select(
        "project", "sheet_row", F.posexplode("cells").alias("sheet_col", "cell")
    )
    return cells.withColumn("sheet_col", F.col("sheet_col") + left_col)
