"""Export listings as spreadsheet-compatible CSV files, preserving every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.columns import null_to_empty, quoted
from issuemill.operators.mapping import (
    REPORT_MAPPING,
    FieldMapping,
    get_cell_column_names,
)
from issuemill.schemas import LONG, TEXT, nullable_struct

# Escape quotes by doubling, not with a backslash. A fixed `lineSep` preserves embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_listing_csv(listing: DataFrame, path: str) -> None:
    """Write a listing to a new directory, partitioned by project, with its headings as the header.

    The first column, `row_no`, numbers a project's rows across all sections and is the sort key of
    each file.
    """
    row_no = quoted("table_row_no" if "table_row_no" in listing.columns else "row_no")
    cell_cols = [
        quoted(name).alias(heading)
        for heading, name in get_cell_column_names(listing).items()
    ]
    export_df = listing.select("project", row_no.alias("row_no"), *cell_cols)
    writer = export_df.sortWithinPartitions("project", "row_no").write.partitionBy(
        "project"
    )
    writer.csv(path, quoteAll=True, **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS)


def read_listing_csv(
    spark: SparkSession, path: str, mapping: FieldMapping = REPORT_MAPPING
) -> DataFrame:
    """Read an exported listing with the mapping's column names. Null cells become empty strings."""
    schema = nullable_struct(
        row_no=LONG, **dict.fromkeys(mapping.columns, TEXT), project=TEXT
    )
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
        **_PRESERVE_WHITESPACE_OPTIONS,
    )
    cell_cols = [null_to_empty(quoted(name)).alias(name) for name in mapping.columns]
    return df.select(null_to_empty("project").alias("project"), "row_no", *cell_cols)
