"""Reconcile the stored tracker data against the tracker's search results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuemill.operators.groups import Groups, previous
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping
from issuemill.operators.pages import (
    decode_issue,
    extract_page_issues,
    parse_pages,
    get_effective_pages,
)
from issuemill.operators.versions import distinct_versions, union_versions
from issuemill.schemas import FIELDS
from issuemill.storage.scratch import materialize_counted
from issuemill.storage.tables import union_all

# The fields that determine an issue's listing, count and section.
_COMPARISON_MAPPING = FieldMapping(
    [REPORT_MAPPING[heading] for heading in ("Status", "Priority", "Components")],
    transforms={"Components": "name concat"},
)


def _comparison_struct(issues: DataFrame) -> Column:
    return F.struct(*_COMPARISON_MAPPING.values(issues.schema)).alias("values")


def reconcile(pages: DataFrame, issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each keyed element of an effective page with the stored version as of its fetch time.

    The `verdict` is 'not_stored', 'deleted', 'differs' or 'same'. The as-of join merges elements
    and versions into one timeline per key, so each element is paired only with the preceding
    version, however many versions its key has.
    """
    fields_schema = StructType(
        [FIELDS[name] for name in _COMPARISON_MAPPING.source_fields.split(",")]
    )
    elements = extract_page_issues(
        get_effective_pages(
            parse_pages(pages, partial(decode_issue, fields=fields_schema))
        )
    )
    fetched = elements.dropna(subset="issue_key").select(
        "issue_key",
        F.col("fetched_at").alias("at"),
        "page_id",
        "item_index",
        "project",
        _comparison_struct(elements),
    )
    versions = distinct_versions(
        union_versions(issues, updates, _COMPARISON_MAPPING.source_fields)
    )
    version = F.struct("update_id", "is_deleted", _comparison_struct(versions)).alias(
        "version"
    )
    stored = versions.select(
        "issue_key", F.col("changed_at").alias("at"), "update_id", version
    )

    # Versions have a null `page_id`, so they sort before elements with the same timestamp.
    events, n_events = materialize_counted(union_all([fetched, stored]), "timelines")
    order_by = ["at", "page_id", "item_index", "update_id"]
    window = Groups.of(events, ["issue_key"], order_by, n_events)
    paired = window.scan(events, {"stored": previous(F.col("version"))}).dropna(
        subset="page_id"
    )
    verdict = (
        F.when(F.isnull("stored"), "not_stored")
        .when(F.col("stored.is_deleted"), "deleted")
        .when(F.col("values") != F.col("stored.values"), "differs")
        .otherwise("same")
    )
    comparison_cols = [
        F.col(struct_path)[name].alias(f"{side}_{name}")
        for name in _COMPARISON_MAPPING.columns
        for side, struct_path in [("fetched", "values"), ("stored", "stored.values")]
    ]
    id_cols = ["page_id", "item_index", "project", "issue_key", "stored.update_id"]
    return paired.select(*id_cols, verdict.alias("verdict"), *comparison_cols)
