"""The tracker's tables, stored as Parquet in one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from issuemill.operators.filters import OpenStatuses
from issuemill.operators.projects import get_admitted_projects
from issuemill.schemas import FIELDS, TABLE_SCHEMAS, nullable_struct
from issuemill.storage.files import join_path


def _table(name: str) -> property:
    return property(lambda tracker: tracker.read(name), doc=f"The rows of `{name}`.")


@dataclass(frozen=True)
class Tracker:
    """A directory that stores each table as `<name>.parquet`, either a file or a subdirectory.

    `field_types` is the schema of the issues' `fields` column; extend it to read custom fields.
    """

    spark: SparkSession
    folder: str
    field_types: StructType = FIELDS

    issues = _table("issues")
    updates = _table("issue_updates")
    pages = _table("search_pages")
    retry_pages = _table("retry_pages")
    threads = _table("current_threads")
    lookups = _table("issue_lookups")
    responses = _table("issue_responses")
    catalog = _table("projects")
    requests = _table("report_requests")
    mappings = _table("field_mappings")
    cell_rules = _table("cell_rules")

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return join_path(self.folder, f"{table}.parquet")

    def schema(self, table: str) -> StructType:
        """Return a table's declared schema."""
        column_types = {column.name: column.dataType for column in TABLE_SCHEMAS[table]}
        return nullable_struct(
            **{
                n: self.field_types if n == "fields" else t
                for n, t in column_types.items()
            }
        )

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    @property
    def open_statuses(self) -> OpenStatuses:
        """The default open statuses, with the stored overrides applied."""
        return OpenStatuses(self.read("status_overrides"))

    @property
    def admitted(self) -> DataFrame:
        """The projects that are both requested and visible."""
        return get_admitted_projects(self.requests, self.catalog)
