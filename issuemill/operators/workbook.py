"""Lay out a report as workbook cells with a `sheet_row`, a `sheet_col` and an optional `link`.

The info sheet links to every listing, and every listing links back to it. All listings are laid out
in a single pass, regardless of the number of projects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators import sheets
from issuemill.operators.groups import Groups, row_number
from issuemill.operators.listings import HEADER_ROWS
from issuemill.operators.mapping import get_cell_column_names, get_cell_columns
from issuemill.storage.tables import union_all

INFO_SHEET = "Info"
TITLE_ROW = 3
CELL_COLUMNS = ["sheet_no", "sheet_name", "sheet_row", "sheet_col", "cell", "link"]

_SHEET_SELECT_EXPRS = ["table_no as sheet_no", "table_name as sheet_name"]


def build_info_sheet(
    contents: DataFrame, priority_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the linked table of contents, with a priority count table per subject next to it."""
    left_col = 4 + 3 * F.col("subject_no")
    subjects = contents.filter("kind = 'all'").select(*keys, "subject_no")
    linked = contents.withColumn(
        "link", F.concat(F.lit("#'"), "table_name", F.lit("'!A1"))
    )
    counts = priority_counts.join(subjects, list(keys))
    headings = ["Priority", "Count"]
    parts = [
        sheets.create_single_cell(contents.sparkSession, "Contents", 1, 1),
        sheets.explode_to_cells(
            linked, F.array("table_name"), F.col("table_no") + 2, 1, ["link"]
        ),
        sheets.explode_to_cells(subjects, F.array("project"), 2, left_col),
        sheets.explode_to_cells(subjects, F.lit(headings), 3, left_col),
        sheets.build_table_cells(
            counts, ["priority", "n"], 4, left_col, row_no="priority_rank"
        ),
    ]
    return union_all(parts)


def build_contents_backlinks(contents: DataFrame) -> DataFrame:
    """Build cell A1 of each table's sheet, which links back to the table of contents."""
    tables = contents.selectExpr(*_SHEET_SELECT_EXPRS).withColumn(
        "link", F.lit(f"#{INFO_SHEET}!A1")
    )
    return sheets.explode_to_cells(
        tables, F.lit(["Link to Contents"]), 1, 1, tables.columns
    )


def build_listing_sheets(
    contents: DataFrame, listings: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Build title, heading and data cells for the `listings` (keyed by kind) in `contents`."""
    headings = F.lit(list(get_cell_column_names(next(iter(listings.values())))))
    exploded_header = F.posexplode(F.array(F.array("title"), headings)).alias(
        "line", "texts"
    )

    def build_header_rows(tables: DataFrame) -> DataFrame:
        lines = tables.select("kind", *keys, "top_row", exploded_header)
        return lines.selectExpr("kind", *keys, "top_row + line as sheet_row", "texts")

    empty_tables = contents.filter(
        F.col("kind").isin(*listings) & (F.col("n_rows") == 0)
    )
    parts = [build_header_rows(empty_tables.withColumn("top_row", F.lit(TITLE_ROW)))]
    for kind, listing in listings.items():
        texts = F.array(*get_cell_columns(listing)).alias("texts")
        lines = listing.select(
            F.lit(kind).alias("kind"), *keys, "sheet_row", "row_no", "title", texts
        )
        first_rows = lines.filter("row_no = 1").withColumn(
            "top_row", F.col("sheet_row") - HEADER_ROWS
        )
        parts += [lines.drop("row_no", "title"), build_header_rows(first_rows)]

    lines, join_keys = union_all(parts), ["kind", *keys]
    sheet_lines = Groups.of(lines, join_keys, ["sheet_row"]).join(
        lines, contents.selectExpr(*join_keys, *_SHEET_SELECT_EXPRS)
    )
    return sheets.explode_to_cells(
        sheet_lines, F.col("texts"), F.col("sheet_row"), 1, CELL_COLUMNS[:2]
    )


def build_flat_sheet(df: DataFrame, title: str) -> DataFrame:
    """Build a sheet from a flat table: a title, the column names, and rows sorted by cell text."""
    lines = df.select(sheets.to_display_array(df, df.columns).alias("texts"))
    lines = Groups.of(lines, [], ["texts"]).scan(
        lines, {"at": row_number(TITLE_ROW + HEADER_ROWS)}
    )
    parts = [
        sheets.create_single_cell(df.sparkSession, title, TITLE_ROW, 1),
        sheets.explode_to_cells(
            df.sparkSession.range(1), F.lit(df.columns), TITLE_ROW + 1, 1
        ),
        sheets.explode_to_cells(lines, F.col("texts"), F.col("at"), 1),
    ]
    return union_all(parts)
