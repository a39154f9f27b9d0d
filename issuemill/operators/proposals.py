"""Propose field mappings based on the fields present in fetched issues.

Listing an issue's fields shows that a custom field exists, but reporting on it also requires the
dotted path to its value and a suitable transform. This module infers a path and transform for every
value of every issue, counts the candidates, and selects the top-ranked one for each field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_false, null_to_zero
from issuemill.functions.loose_json import (
    is_object_at,
    is_plain,
    get_object,
    get_string,
)
from issuemill.operators.groups import Groups, top_n_per_group, row_number
from issuemill.operators.raw_fields import field_map
from issuemill.schemas import TABLE_SCHEMAS
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import union_all

_FIELD_KEYS = ["project", "source_field"]
# Matches the prefix of a timestamp string, the only part that the 'date fix' transform reads.
_TIMESTAMP_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Matches the suffix of a path to the label of a status, user or option.
_LABEL_SUFFIX_PATTERN = r"\.(name|displayName|value)\z"
# Nesting levels flattened per pass, enough for typical issues to need only one pass.
_LEVELS_PER_PASS = 4


def _infer_transform(value: Column) -> Column:
    """Infer the built-in transform for a value. For arrays, only the first entry is inspected."""
    return (
        F.when(get_string(value).rlike(_TIMESTAMP_PREFIX_PATTERN), "date fix")
        .when(get_string(value, 0, "body").isNotNull(), "latest comment")
        .when(get_string(value, 0, "name").isNotNull(), "name concat")
        .when(get_string(value, 0).contains("name="), "sprint name")
    )


def _is_displayable(value: Column) -> Column:
    return (
        is_plain(value)
        & ~F.is_variant_null(value)
        & ~null_to_false(get_string(value) == "")
    )


def _is_valid_path_segment(name: Column) -> Column:
    return (name != "") & ~name.contains(".")


def _expand_objects(df: DataFrame) -> DataFrame:
    """Explode each object into one row per member, leaving other values unchanged."""
    value, name = F.col("value"), F.col("name")
    members = df.select("*", F.explode_outer(get_object(value)).alias("name", "member"))
    return members.filter(
        F.coalesce(_is_valid_path_segment(name), ~is_object_at(value))
    ).select(
        *_FIELD_KEYS,
        F.concat_ws(".", "field_path", name).alias("field_path"),
        F.coalesce("member", value).alias("value"),
    )


def count_path_usage(elements: DataFrame) -> DataFrame:
    """Count the issues for which each `field_path` and `transform_name` would populate a cell.

    `elements` are rows from `pages.get_effective_elements`. Counts are returned as `n_issues`, per
    `project` and `source_field`. Members whose name is empty or contains a dot are skipped because
    a dotted path cannot address them. Only paths are materialized and only counts are shuffled.
    """
    value = F.col("value")
    name = F.col("source_field")
    fields = elements.select(
        "project", F.explode(field_map()).alias("source_field", "value")
    )
    path = F.concat(F.lit("fields."), name)
    pending = fields.filter(_is_valid_path_segment(name)).withColumn("field_path", path)
    pass_results = []
    derived_cols = {
        "transform_name": _infer_transform(value),
        "is_shown": _is_displayable(value),
        "value": F.when(is_object_at(value), value),
    }
    while not pass_results or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_objects(pending)
        flattened = materialize(pending.withColumns(derived_cols), "paths")
        pass_results.append(
            flattened.filter("is_shown or transform_name is not null").drop("value")
        )
        pending = flattened.filter(value.isNotNull())
    candidates = union_all(pass_results).groupBy(
        *_FIELD_KEYS, "field_path", "transform_name"
    )
    return candidates.agg(F.count("*").alias("n_issues"))


def propose_mappings(elements: DataFrame, mappings: DataFrame) -> DataFrame:
    """Propose a mapping row for each field that a project uses but does not map.

    Among a field's candidates from `count_path_usage`, labels and lists rank above flags, IDs and
    totals. Ties are broken by `n_issues` descending, then path, then transform name (nulls first).
    The path doubles as a placeholder heading. New IDs continue from the table's maximum
    `mapping_id`, ordered by project and field.
    """
    is_list = null_to_false(F.col("transform_name") != "date fix")
    is_label_or_list = F.col("field_path").rlike(_LABEL_SUFFIX_PATTERN) | is_list
    rank_order = [
        is_label_or_list.desc(),
        F.desc("n_issues"),
        "field_path",
        "transform_name",
    ]
    top_candidates = top_n_per_group(
        count_path_usage(elements), _FIELD_KEYS, rank_order, 1, "place"
    )
    unmapped = materialize(
        top_candidates.join(mappings, _FIELD_KEYS, "left_anti"), "proposals"
    )
    max_id = mappings.agg(null_to_zero(F.max("mapping_id"))).first()[0]
    id_cols = {"mapping_id": row_number(max_id + 1)}
    numbered = Groups.of(unmapped, [], _FIELD_KEYS).scan(unmapped, id_cols)
    proposals = numbered.withColumn("heading", F.col("field_path"))
    return proposals.select(*TABLE_SCHEMAS["field_mappings"].names, "n_issues")
