"""Extract raw issue fields whose schema is not known in advance, and apply per-project mappings.

`elements` are rows from `pages.get_effective_elements`. `mappings` is the manually maintained
mapping table. It is joined to the elements as data, so the query plan does not grow with the number
of projects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from issuemill.functions.columns import weighted_mode, matching_labels, null_to_false
from issuemill.functions.display import UNWRITABLE_PLACEHOLDER, format_cell_text
from issuemill.functions.loose_json import (
    get_typed_value,
    is_object_at,
    is_plain,
    variant_to_json,
    json_type,
    get_array_length,
    get_object,
    number_to_json,
    scalar_to_text,
    get_string,
    traverse_path,
)
from issuemill.functions.text import matches_fully
from issuemill.functions.transforms import BUILT_IN_TRANSFORMS
from issuemill.operators.bodies import get_exact_text, parse_response_bodies
from issuemill.operators.groups import broadcast_or_salted_join
from issuemill.operators.mapping import FIELD_PATH_PATTERN, RESERVED_HEADINGS
from issuemill.schemas import COMMENTS, COMPONENTS, SPRINTS, TEXT
from issuemill.storage.scratch import materialize

# Input type of each built-in transform. Raw values of any other type pass through unchanged.
_TRANSFORM_INPUT_TYPES = {
    "date fix": TEXT,
    "name concat": COMPONENTS,
    "latest comment": COMMENTS,
    "sprint name": SPRINTS,
}
_JSON_VALUE_TYPES = ("array", "boolean", "number", "object", "string")


def field_map() -> Column:
    """Return an element's `fields` as a map keyed by name, or null if it is not an object."""
    members = get_object(F.col("element"), "fields")
    return F.when(F.isnull("exact"), members).otherwise(
        F.map_concat(members, "exact.long_named")
    )


def _with_field_map(elements: DataFrame) -> DataFrame:
    """Parse `fields` into a map once per element, so the work is not repeated for every path."""
    return elements.withColumn("_fields", F.explode(F.array(field_map())))


def _with_path_segments(df: DataFrame) -> DataFrame:
    return df.withColumn("segments", F.split("field_path", r"\."))


def _join_project_paths(elements: DataFrame, paths: DataFrame) -> DataFrame:
    elements_df = _with_field_map(elements)
    lookup_df = _with_path_segments(paths)
    return broadcast_or_salted_join(
        elements_df, lookup_df, ["project"], ["page_id", "item_index"]
    )


def _resolve_paths(df: DataFrame) -> DataFrame:
    """Resolve each row's path `segments`, adding the `is_found`, `value` and `number` columns.

    An unresolved path yields the scalar at which traversal stopped, but never an object or array.
    """
    segments = F.col("segments")
    stopped_at = F.col("stopped_at")
    is_in_fields = (
        F.col("field_path").startswith("fields.") & F.col("_fields").isNotNull()
    )
    field = F.try_element_at("_fields", F.get(segments, 1))
    start = F.struct(
        F.when(is_in_fields, field).otherwise(F.col("element")).alias("start"),
        F.slice(segments, F.when(is_in_fields, 3).otherwise(1), F.size(segments)).alias(
            "rest"
        ),
    )
    traversed_path = F.slice(segments, 1, F.size(segments) - F.col("n_left"))
    # Each generator is an optimizer barrier, so the traversal does not carry the whole element and
    # is evaluated only once.
    return (
        df.select("*", F.inline(F.array(start)))
        .select("*", F.inline(F.array(traverse_path(F.col("start"), F.col("rest")))))
        .withColumn("is_found", F.col("reached").isNotNull())
        .withColumn(
            "value", F.coalesce("reached", F.when(is_plain(stopped_at), stopped_at))
        )
        .withColumn(
            "number", number_to_json(F.col("value"), get_exact_text(traversed_path))
        )
    )


def extract_paths(
    elements: DataFrame, paths: Sequence[str], defaults: Mapping[str, str | None]
) -> DataFrame:
    """Extract dotted paths from every element, distinguishing null values from unresolved paths.

    `defaults` maps each output value column to its default for an unresolved path. A default of
    None yields the scalar at which traversal stopped. Objects and arrays yield null.
    """
    exploded_path = F.explode(F.lit(list(paths)).cast("array<string>"))
    element_paths = _with_field_map(elements).withColumn("field_path", exploded_path)
    resolved = _resolve_paths(_with_path_segments(element_paths))
    text = F.col("_text")
    value_cols = [
        F.when(F.col("is_found"), text)
        .otherwise(text if default is None else default)
        .alias(name)
        for name, default in defaults.items()
    ]
    return resolved.withColumn(
        "_text", scalar_to_text(F.col("value"), F.col("number"))
    ).select("page_id", "item_index", "field_path", "is_found", *value_cols)


def _has_unknown_transform() -> Column:
    return null_to_false(~F.col("transform_name").isin(*BUILT_IN_TRANSFORMS))


def get_skipped_mappings(mappings: DataFrame) -> DataFrame:
    """Return the mappings that `apply_mappings` skips because their transform is unknown."""
    return mappings.filter(_has_unknown_transform())


def apply_mappings(elements: DataFrame, mappings: DataFrame) -> DataFrame:
    """Apply each project's mappings, returning one display cell per element and mapping."""
    value = F.col("value")
    text = F.when(is_object_at(value), UNWRITABLE_PLACEHOLDER)
    for name, input_type in _TRANSFORM_INPUT_TYPES.items():
        size = (
            get_array_length(value)
            if isinstance(input_type, ArrayType)
            else F.length(get_string(value))
        )
        applies = null_to_false(F.col("transform_name") == name) & (size > 0)
        text = text.when(
            applies, BUILT_IN_TRANSFORMS[name](get_typed_value(input_type, value))
        )

    supported_mappings = mappings.filter(~_has_unknown_transform())
    return (
        _resolve_paths(_join_project_paths(elements, supported_mappings))
        .withColumn("cell", text.otherwise(scalar_to_text(value, F.col("number"))))
        .withColumn("cell", format_cell_text(F.col("cell")))
        .select("page_id", "item_index", "mapping_id", "project", "heading", "cell")
    )


def mapping_problems(mappings: DataFrame, elements: DataFrame) -> DataFrame:
    """Validate mappings statically and against fetched issues, returning one row per problem."""
    heading = F.col("heading")
    is_valid_path = matches_fully(F.col("field_path"), FIELD_PATH_PATTERN)
    paths = mappings.filter(is_valid_path).select("project", "field_path").distinct()
    path_matches = (
        _resolve_paths(_join_project_paths(elements, paths))
        .groupBy("project", "field_path")
        .agg(F.bool_or("is_found").alias("was_found"))
    )
    keyed = mappings.withColumns(
        {
            "folded": F.lower(heading),
            "field_name": F.get(F.split("field_path", r"\."), 1),
        }
    )
    first_uses = keyed.groupBy("project", "folded").agg(
        F.min("mapping_id").alias("first_use")
    )
    problems = matching_labels(
        {
            "blank_heading": F.trim(heading) == "",
            "repeated_heading": F.col("first_use") < F.col("mapping_id"),
            "reserved_heading": F.col("folded").isin(*RESERVED_HEADINGS),
            "unknown_transform": _has_unknown_transform(),
            "bad_path": ~is_valid_path,
            "not_fetched": is_valid_path
            & F.isnotnull("field_name")
            & F.isnull("is_mapped"),
            "never_found": ~F.col("was_found"),
        }
    )
    return (
        keyed.join(first_uses, ["project", "folded"])
        .join(_get_mapped_fields(mappings), ["project", "field_name"], "left")
        .join(path_matches, ["project", "field_path"], "left")
        .select(
            "mapping_id", F.explode(problems).alias("problem"), "project", "heading"
        )
    )


def _get_mapped_fields(mappings: DataFrame) -> DataFrame:
    source_fields = mappings.select(
        "project", F.col("source_field").alias("field_name")
    ).distinct()
    return source_fields.withColumn("is_mapped", F.lit(True))


def _value_description_columns() -> list[Column]:
    value = F.col("value")
    exact_text = get_exact_text(F.array(F.lit("fields"), "field_name"))
    return [
        json_type(value).alias("json_type"),
        get_string(value).alias("string_value"),
        variant_to_json(value, exact_text).alias("json_value"),
    ]


def explode_field_values(elements: DataFrame) -> DataFrame:
    """Explode each element's `fields` into one row per field, with its JSON type and value."""
    member = F.explode(field_map()).alias("field_name", "value")
    keyed = elements.withColumn("issue_key", get_string(F.col("element"), "key"))
    members = keyed.select("page_id", "item_index", "issue_key", "exact", member)
    return members.select(
        "page_id",
        "item_index",
        "field_name",
        "issue_key",
        *_value_description_columns(),
    )


def explode_raw_issue_fields(raw_issues: DataFrame) -> DataFrame:
    """Explode each stored issue's `raw_json` into one row per field, ignoring the declared schema.

    `field_no` numbers an issue's fields from 1, sorted by name in code-point order.
    """

    def compare_keys(left: Column, right: Column) -> Column:
        return (left["key"] > right["key"]).cast("int") - (
            left["key"] < right["key"]
        ).cast("int")

    def with_members(df: DataFrame) -> DataFrame:
        unwrapped = df.withColumns(
            {"element": F.get("entries", 0), "exact": F.get("exact", 0)}
        )
        return unwrapped.withColumn("members", F.map_entries(field_map())).drop(
            "body", "element"
        )

    responses = raw_issues.selectExpr(
        "issue_key", "200 as http_status", "raw_json as body"
    )
    issues = parse_response_bodies(responses, with_members, exact=True)
    member = F.posexplode(F.array_sort("members", compare_keys)).alias(
        "index", "member"
    )
    members = issues.select("issue_key", "exact", member).selectExpr(
        "*", "index + 1 as field_no", "member.key as field_name", "member.value"
    )
    return members.select(
        "issue_key", "field_no", "field_name", *_value_description_columns()
    )


def field_usage(elements: DataFrame, mappings: DataFrame) -> DataFrame:
    """Profile each project's fields: counts, JSON types, most common value and mapping status."""
    value = F.col("value")
    value_type = F.col("json_type")
    n = F.col("n")
    member = F.posexplode_outer(field_map()).alias("index", "field_name", "value")
    members = elements.select("project", member)
    # Count each element on its first member (or its null row if it has none) to avoid parsing twice.
    value_counts = (
        members.withColumn("json_type", json_type(value))
        .groupBy(
            "project",
            "field_name",
            F.coalesce(get_string(value, "value"), get_string(value)).alias("text"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_elements"),
            F.count_if(value_type == "null").alias("n_null"),
            *[F.bool_or(value_type == name).alias(name) for name in _JSON_VALUE_TYPES],
        )
    )
    observed_types = [F.when(F.bool_or(name), name) for name in _JSON_VALUE_TYPES]
    field_stats = materialize(
        value_counts.groupBy("project", "field_name").agg(
            F.sum("n_elements").alias("n_elements"),
            F.sum(n).alias("n_present"),
            F.sum("n_null").alias("n_null"),
            F.concat_ws(",", *observed_types).alias("json_types"),
            weighted_mode(F.col("text"), n).alias("top_value"),
        ),
        "field-usage",
    )
    issue_counts = field_stats.groupBy("project").agg(
        F.sum("n_elements").alias("n_issues")
    )
    return (
        field_stats.dropna(subset="field_name")
        .join(issue_counts, "project")
        .join(_get_mapped_fields(mappings), ["project", "field_name"], "left")
        .select(
            "project",
            "field_name",
            "n_issues",
            "n_present",
            "n_null",
            "json_types",
            "top_value",
            null_to_false("is_mapped").alias("is_mapped"),
        )
    )
