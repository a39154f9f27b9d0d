"""Mappings from nested issue fields to report columns."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from issuemill.functions.columns import quoted
from issuemill.functions.display import format_cell_value
from issuemill.functions.fields import resolve_field_path
from issuemill.functions.transforms import (
    BUILT_IN_TRANSFORMS,
    Transform,
    transform_unless_empty,
)

log = logging.getLogger(__name__)

RESERVED_HEADINGS = ("project", "seq")
FIELD_PATH_PATTERN = r"key|fields(\.[^.]+)+"

# Columns that listings add alongside the mapped columns.
_LAYOUT_COLUMNS = frozenset(
    "fetch_id project_name run_time title row_no table_row_no sheet_row "
    "is_open section section_no start_row n_issues n_before "
    "_hashes _place _priority _section".split()
)
_HEADING_METADATA_KEY = "heading"


class MappingError(ValueError):
    """Raised for an invalid mapping. The message lists all validation errors."""


@dataclass
class MappedField:
    """A report column: its heading, the field to fetch and the dotted path to its value.

    `column` is the DataFrame column name and defaults to the heading.
    """

    heading: str
    source_field: str
    path: str
    column: str = ""

    def __post_init__(self) -> None:
        self.column = self.column or self.heading
        if self.column.lower() in _LAYOUT_COLUMNS:
            self.column += "_cell"


class FieldMapping:
    """An ordered set of report columns, validated on construction before any data is read.

    `transforms` maps a heading to a single transform name. `custom_transforms` registers named
    `Column -> Column` functions in addition to the built-in ones.
    """

    def __init__(
        self,
        entries: Iterable[MappedField | Sequence[str]],
        transforms: Mapping[str, str] | None = None,
        custom_transforms: Mapping[str, Transform] | None = None,
    ) -> None:
        self._entries = [
            e if isinstance(e, MappedField) else MappedField(*e) for e in entries
        ]
        self._transforms = dict(transforms or {})
        self._known_transforms = {**BUILT_IN_TRANSFORMS, **(custom_transforms or {})}
        if errors := list(self._faults()):
            raise MappingError("; ".join(errors))

    def _faults(self) -> Iterator[str]:
        if not self._entries:
            yield "no columns"
        for label, names in (("heading", self.headings), ("column", self.columns)):
            for name, count in Counter(name.lower() for name in names).items():
                if not name.strip(" "):
                    yield f"blank {label}"
                if name in RESERVED_HEADINGS:
                    yield f"reserved {label} {name!r}"
                if count > 1:
                    yield f"repeated {label} {name!r}"
        for entry in self:
            if not re.fullmatch(FIELD_PATH_PATTERN, entry.path):
                yield f"bad path {entry.path!r}"
        for heading, name in self._transforms.items():
            if heading not in self.headings:
                yield f"transform for unknown heading {heading!r}"
            if name not in self._known_transforms:
                yield f"unknown transform {name!r}"

    def __iter__(self) -> Iterator[MappedField]:
        return iter(self._entries)

    def __getitem__(self, heading: str) -> MappedField:
        return {entry.heading: entry for entry in self}[heading]

    @property
    def headings(self) -> list[str]:
        return [entry.heading for entry in self]

    @property
    def columns(self) -> list[str]:
        return [entry.column for entry in self]

    @property
    def source_fields(self) -> str:
        """The comma-separated fields that must be fetched for this mapping."""
        return ",".join(dict.fromkeys(entry.source_field for entry in self))

    def values(self, schema: StructType) -> list[Column]:
        """Return one aliased expression per report column, for issues with the given schema."""
        return [self._value(entry, schema).alias(entry.column) for entry in self]

    def check_types(self, spark: SparkSession, schema: StructType) -> None:
        """Raise `MappingError` if a transform is incompatible with its field type. Reads no data."""
        empty_df = (
            spark.range(0)
            .select(F.lit(None).cast(schema).alias("issue"))
            .select("issue.*")
        )
        try:
            empty_df.select(self.values(schema))
        except AnalysisException as error:
            reason = error.getMessage()
            raise MappingError(
                f"a transform does not fit its field: {reason}"
            ) from error

    def _value(self, entry: MappedField, schema: StructType) -> Column:
        path = "issue_key" if entry.path == "key" else entry.path
        value, data_type = resolve_field_path(schema, path)
        transform_name = self._transforms.get(entry.heading)
        if transform_name is None or isinstance(data_type, NullType):
            return value
        return transform_unless_empty(
            value, data_type, self._known_transforms[transform_name]
        )


# Bug report columns as (heading, source field, path, column name), followed by their transforms.
REPORT_MAPPING = FieldMapping(
    [
        ("ID", "key", "key", "issue_key"),
        ("Summary", "summary", "fields.summary", "summary"),
        ("Status", "status", "fields.status.name", "status"),
        ("Issue Type", "issuetype", "fields.issuetype.name", "issue_type"),
        ("Sprint", "customfield_10003", "fields.customfield_10003", "sprint"),
        ("Type", "customfield_11100", "fields.customfield_11100.value", "bug_type"),
        ("Components", "components", "fields.components", "components"),
        ("Priority", "priority", "fields.priority.name", "priority"),
        ("Assignee", "assignee", "fields.assignee.displayName", "assignee"),
        ("Reporter", "reporter", "fields.reporter.displayName", "reporter"),
        ("Date Created", "created", "fields.created", "date_created"),
        ("Date Updated", "updated", "fields.updated", "date_updated"),
        ("Resolution", "resolution", "fields.resolution.name", "resolution"),
        ("Description", "description", "fields.description", "description"),
        (
            "Environment",
            "customfield_10101",
            "fields.customfield_10101.value",
            "environment",
        ),
        ("Severity", "customfield_10405", "fields.customfield_10405.value", "severity"),
        ("Latest Comment", "comment", "fields.comment.comments", "latest_comment"),
    ],
    transforms={
        "Sprint": "sprint name",
        "Components": "name concat",
        "Date Created": "date fix",
        "Date Updated": "date fix",
        "Latest Comment": "latest comment",
    },
)

# Column order for the default mapping, which has the same columns but applies no transforms.
_DEFAULT_HEADINGS = (
    "ID",
    "Issue Type",
    "Summary",
    "Sprint",
    "Type",
    "Components",
    "Priority",
    "Status",
    "Assignee",
    "Reporter",
    "Date Created",
    "Date Updated",
    "Resolution",
    "Description",
    "Environment",
    "Severity",
    "Latest Comment",
)
DEFAULT_MAPPING = FieldMapping(REPORT_MAPPING[heading] for heading in _DEFAULT_HEADINGS)


def flatten(
    issues: DataFrame,
    mapping: FieldMapping = REPORT_MAPPING,
    keep: Sequence[str] = ("seq", "project"),
) -> DataFrame:
    """Flatten each issue to the `keep` columns followed by the mapped columns, preserving nulls."""
    return issues.select(*keep, *mapping.values(issues.schema))


def to_display_cells(
    issues: DataFrame,
    mapping: FieldMapping = REPORT_MAPPING,
    keep: Sequence[str] = ("seq", "project"),
) -> DataFrame:
    """Flatten issues and format the mapped columns as cells: non-null strings safe to write out.

    Each cell column carries its heading as column metadata, which Parquet stores with the schema.
    """
    flattened = flatten(issues, mapping, keep)
    schema = flattened.schema
    cell_cols = [
        format_cell_value(quoted(name), schema[name].dataType).alias(
            name, metadata={_HEADING_METADATA_KEY: heading}
        )
        for name, heading in zip(mapping.columns, mapping.headings)
    ]
    return flattened.select(*keep, *cell_cols)


def get_cell_column_names(df: DataFrame) -> dict[str, str]:
    """Map each heading to its cell column name, in order. Also works on data read from storage."""
    return {
        c.metadata[_HEADING_METADATA_KEY]: c.name
        for c in df.schema
        if _HEADING_METADATA_KEY in c.metadata
    }


def get_cell_columns(df: DataFrame) -> list[Column]:
    """Return the cell columns in schema order."""
    return [quoted(name) for name in get_cell_column_names(df).values()]


def get_columns_by_heading(
    mapping: FieldMapping, headings: Sequence[str] | None = None
) -> list[Column]:
    """Return the flattened columns for the given headings, or for all headings by default.

    Headings are case-sensitive. An unknown heading logs a warning and yields a blank column.
    """
    headings = headings or mapping.headings
    if unknown := [heading for heading in headings if heading not in mapping.headings]:
        log.warning("These headings are not in the mapping and stay blank: %s", unknown)
    return [
        (
            F.lit("").alias(heading)
            if heading in unknown
            else quoted(mapping[heading].column)
        )
        for heading in headings
    ]


def split_field_list(field_list: str) -> list[str]:
    """Split a comma-separated list of source fields into distinct names."""
    return list(dict.fromkeys(filter(None, map(str.strip, field_list.split(",")))))


def select_source_fields(
    issues: DataFrame,
    field_list: str | None = None,
    mapping: FieldMapping = REPORT_MAPPING,
) -> DataFrame:
    """Prune nested issues to the listed source fields, by default those the mapping needs.

    Pruned fields are never read from Parquet. As in the tracker API, the key is always returned
    and unknown field names are ignored.
    """
    available_fields = issues.schema["fields"].dataType.names
    selected_fields = [
        n
        for n in split_field_list(field_list or mapping.source_fields)
        if n in available_fields
    ]
    if not selected_fields:
        return issues.drop("fields")
    return issues.withColumn(
        "fields", F.struct(*[quoted("fields", n).alias(n) for n in selected_fields])
    )
