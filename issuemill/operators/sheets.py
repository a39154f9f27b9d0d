"""Convert flat tables to sheet cells: 1-based `sheet_row` and `sheet_col`, plus the `cell` text.

A sheet is assembled by unioning its parts. A position can be a Column, so several tables (e.g. one
per project) can be laid out in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import quoted
from issuemill.functions.display import format_cell_value

Position = int | Column


def explode_to_cells(
    df: DataFrame,
    texts: Column,
    row: Position,
    left_col: Position,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each row's `texts` into cells starting at a position, retaining `keep_cols`."""
    cells = df.select(
        *keep_cols,
        F.lit(row).cast("long").alias("sheet_row"),
        F.lit(left_col).cast("int").alias("left_col"),
        F.posexplode(texts).alias("index", "cell"),
    )
    return cells.selectExpr(
        "sheet_row", "left_col + index as sheet_col", "cell", *keep_cols
    )


def to_display_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Format the given columns for display and combine them into one array."""
    return F.array(
        *[format_cell_value(quoted(name), df.schema[name].dataType) for name in columns]
    )


def create_single_cell(spark: SparkSession, text: str, row: int, col: int) -> DataFrame:
    """Create a DataFrame containing a single cell, such as a title."""
    return explode_to_cells(spark.range(1), F.lit([text]), row, col)


def build_table_cells(
    df: DataFrame,
    columns: Sequence[str],
    top_row: Position = 1,
    left_col: Position = 1,
    headings: Sequence[str] | None = None,
    row_no: str = "row_no",
) -> DataFrame:
    """Lay out a table from its top-left corner, with optional headings. `row_no` is 1-based."""
    sheet_row = quoted(row_no) + top_row - (0 if headings else 1)
    body = explode_to_cells(df, to_display_array(df, columns), sheet_row, left_col)
    if not headings:
        return body
    is_fixed_position = isinstance(top_row, int) and isinstance(left_col, int)
    header_anchors = (
        df.sparkSession.range(1)
        if is_fixed_position
        else df.filter(quoted(row_no) == 1)
    )
    return body.union(
        explode_to_cells(header_anchors, F.lit(list(headings)), top_row, left_col)
    )
