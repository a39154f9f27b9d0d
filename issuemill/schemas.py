"""Explicit schemas for the tracker's tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
UTC_TIME = TimestampNTZType()


def nullable_struct(**field_types: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


NAMED_STRUCT = nullable_struct(name=TEXT)
PERSON_STRUCT = nullable_struct(displayName=TEXT)
OPTION_STRUCT = nullable_struct(value=TEXT)
COMPONENTS = ArrayType(NAMED_STRUCT)
SPRINTS = ArrayType(TEXT)
COMMENTS = ArrayType(nullable_struct(author=PERSON_STRUCT, body=TEXT, updated=TEXT))

FIELDS = nullable_struct(
    summary=TEXT,
    description=TEXT,
    issuetype=NAMED_STRUCT,
    status=NAMED_STRUCT,
    priority=NAMED_STRUCT,
    resolution=NAMED_STRUCT,
    assignee=PERSON_STRUCT,
    reporter=PERSON_STRUCT,
    created=TEXT,
    updated=TEXT,
    components=COMPONENTS,
    customfield_10003=SPRINTS,
    customfield_11100=OPTION_STRUCT,
    customfield_10101=OPTION_STRUCT,
    customfield_10405=OPTION_STRUCT,
    comment=nullable_struct(comments=COMMENTS),
)

_PAGE_SCHEMA = nullable_struct(
    page_id=LONG,
    fetch_id=LONG,
    project=TEXT,
    start_at=LONG,
    max_results=INT,
    fetched_at=UTC_TIME,
    http_status=INT,
    body=TEXT,
)

TABLE_SCHEMAS = {
    "issues": nullable_struct(seq=LONG, project=TEXT, issue_key=TEXT, fields=FIELDS),
    "issue_updates": nullable_struct(
        update_id=LONG,
        project=TEXT,
        issue_key=TEXT,
        changed_at=UTC_TIME,
        received_at=UTC_TIME,
        is_deleted=FLAG,
        fields=FIELDS,
    ),
    "search_pages": _PAGE_SCHEMA,
    "retry_pages": _PAGE_SCHEMA,
    "current_threads": nullable_struct(
        thread_id=LONG, issue_key=TEXT, fetched_at=UTC_TIME, comments=COMMENTS
    ),
    "issue_lookups": nullable_struct(
        lookup_id=LONG, issue_key=TEXT, requested_at=UTC_TIME, wants_fresh=FLAG
    ),
    "issue_responses": nullable_struct(
        response_id=LONG,
        issue_key=TEXT,
        fetched_at=UTC_TIME,
        http_status=INT,
        body=TEXT,
    ),
    "projects": nullable_struct(project=TEXT, project_name=TEXT),
    "report_requests": nullable_struct(request_no=LONG, project=TEXT),
    "status_overrides": nullable_struct(project=TEXT, status=TEXT),
    "field_mappings": nullable_struct(
        mapping_id=LONG,
        project=TEXT,
        heading=TEXT,
        source_field=TEXT,
        field_path=TEXT,
        transform_name=TEXT,
    ),
    "cell_rules": nullable_struct(
        rule_no=LONG,
        test_name=TEXT,
        operand=TEXT,
        first_col=INT,
        last_col=INT,
        first_row=LONG,
        last_row=LONG,
    ),
}
