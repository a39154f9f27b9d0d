"""Formatting of report cells and table titles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from issuemill.functions.columns import null_to_empty
from issuemill.functions.dates import timestamp_literal, format_title_time

# Placeholder for values that cannot be written to a spreadsheet cell.
UNWRITABLE_PLACEHOLDER = "<ERROR WRITING VALUE>"

_CONTROL_CHAR_PATTERN = r"[\x00-\x1F&&[^\t\n\r]]"


def is_unwritable(text: Column) -> Column:
    """Check whether the text contains a control character other than tab, LF or CR."""
    return text.rlike(_CONTROL_CHAR_PATTERN)


def format_cell_text(text: Column) -> Column:
    """Format a string for a cell, replacing null with '' and unwritable text with a placeholder."""
    return F.when(is_unwritable(text), UNWRITABLE_PLACEHOLDER).otherwise(
        null_to_empty(text)
    )


def format_cell_value(value: Column, data_type: DataType) -> Column:
    """Format any value for a cell. Arrays are blank; non-null structs and maps get a placeholder."""
    if isinstance(data_type, ArrayType):
        return F.lit("")
    if isinstance(data_type, (StructType, MapType)):
        return F.when(value.isNull(), "").otherwise(UNWRITABLE_PLACEHOLDER)
    return format_cell_text(value.cast("string"))


def table_name(caption: Column | str) -> Column:
    """Replace '{project}' in the caption with the row's `project` value."""
    return F.replace(F.lit(caption), F.lit("{project}"), "project")


def format_table_title(caption: Column | str, count: Column | str) -> Column:
    """Build a table title. Requires the `project`, `project_name` and `run_time` columns."""
    return F.concat(
        table_name(caption),
        F.lit(" "),
        "project",
        F.lit(" - "),
        "project_name",
        F.lit(" Count:"),
        count,
        F.lit(" ["),
        format_title_time(F.col("run_time")),
        F.lit("]"),
    )


def replace_title_time(title: Column | str, run_time: datetime) -> Column:
    """Replace the run time in a title built by `format_table_title`."""
    run_time_pattern = F.lit(r"(?<=\[)[^\[]*(?=\]\z)")
    return F.regexp_replace(
        title, run_time_pattern, format_title_time(timestamp_literal(run_time))
    )
