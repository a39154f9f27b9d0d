"""Accessors for fields in the nested issue schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NullType, StringType, StructType

from issuemill.functions.columns import null_to_empty, quoted
from issuemill.functions.dates import instant_ms
from issuemill.functions.transforms import joined_names

# Priorities counted in reports, highest first.
PRIORITIES = ("P1 V. High", "P2 High", "P3 Medium", "P4 Low", "P5 V. Low")

# Maps field aliases to their paths in the tracker's issue schema.
FIELD_PATHS = {
    "summary": "fields.summary",
    "description": "fields.description",
    "issue_type": "fields.issuetype.name",
    "status": "fields.status.name",
    "priority": "fields.priority.name",
    "resolution": "fields.resolution.name",
    "assignee": "fields.assignee.displayName",
    "reporter": "fields.reporter.displayName",
    "created": "fields.created",
    "updated": "fields.updated",
    "components": "fields.components",
    "sprints": "fields.customfield_10003",
    "bug_type": "fields.customfield_11100.value",
    "environment": "fields.customfield_10101.value",
    "severity": "fields.customfield_10405.value",
    "comments": "fields.comment.comments",
}


def field(name: str) -> Column:
    """Return an issue field by its alias in `FIELD_PATHS`."""
    return F.col(FIELD_PATHS[name])


def fields(*names: str) -> list[Column]:
    """Return the given issue fields as columns named after their aliases."""
    return [field(name).alias(name) for name in names]


def created_ms() -> Column:
    """Return the issue's creation time in epoch milliseconds, or null if missing or invalid."""
    return instant_ms(field("created"))


def section_name() -> Column:
    """Return the issue's report section: its component names joined in order, or '' if none."""
    return null_to_empty(joined_names(field("components")))


def component_set() -> Column:
    """Return the issue's distinct, non-empty component names sorted by code point; never null."""
    names = F.array_remove(F.array_compact(field("components")["name"]), "")
    return F.sort_array(F.array_distinct(F.coalesce(names, F.array())))


def resolve_field_path(
    schema: StructType, path: str, default: str | None = None
) -> tuple[Column, DataType]:
    """Resolve a case-sensitive dotted path to a column and its data type.

    If a parent is null or lacks the next field, the result is `default` when provided, otherwise
    the atomic value where traversal stopped, otherwise null. A path that resolves to nothing has
    type `NullType`. A field that exists but is null stays null. Because `default` is a string,
    providing it casts nested atomic values to string; it is not applied to complex types.
    """
    segments = path.split(".")
    resolved: list[str] = []
    data_type: DataType = schema
    for segment in segments:
        if not isinstance(data_type, StructType) or segment not in data_type.names:
            break
        resolved.append(segment)
        data_type = data_type[segment].dataType

    is_atomic = isinstance(data_type, AtomicType)
    if resolved != segments:
        if default is not None:
            return F.lit(default), StringType()
        return (
            (quoted(*resolved), data_type)
            if is_atomic
            else (F.lit(None).cast("string"), NullType())
        )
    if default is None or len(resolved) == 1 or not is_atomic:
        return quoted(*resolved), data_type
    is_parent_null = quoted(*resolved[:-1]).isNull()
    return (
        F.when(is_parent_null, default).otherwise(quoted(*resolved).cast("string")),
        StringType(),
    )
