"""Extract the values dropped when decoding a raw issue, so a load can keep them as rescued data.

`pages.decode_issue` ignores undeclared members and reads values of a mismatched JSON type as null.
Schema drift in the tracker therefore shows up only as missing data in the typed table. This module
compiles the declared schema into a single expression that lists every dropped path. It requires no
Python UDF and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from issuemill.functions.columns import null_to_false
from issuemill.functions.loose_json import (
    get_typed_value,
    get_array,
    is_object_at,
    variant_to_json,
    get_object,
    scalar_to_text,
    get_string,
)
from issuemill.operators.bodies import get_exact_text
from issuemill.operators.pages import LABEL_TYPES
from issuemill.operators.raw_fields import field_map
from issuemill.schemas import FIELDS, TEXT

_PART_SCHEMA = "struct<names:array<string>,value:variant>"


def _empty_paths() -> Column:
    return F.array().cast("array<string>")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _dropped_member_paths(schema: StructType, members: Column, path: str) -> Column:
    def dropped_field_paths(field: StructField) -> Column:
        member = F.try_element_at(members, F.lit(field.name))
        return _bind_once(
            member, lambda x: _dropped_paths(field.dataType, x, f"{path}.{field.name}")
        )

    undeclared = F.map_filter(
        members, lambda k, v: ~k.isin(schema.names) & ~F.is_variant_null(v)
    )
    undeclared_paths = F.transform(
        F.map_keys(undeclared), lambda name: F.concat(F.lit(f"{path}."), name)
    )
    return F.concat(undeclared_paths, *map(dropped_field_paths, schema))


def _dropped_nested_paths(data_type: DataType, value: Column, path: str) -> Column:
    """Return the dropped paths nested in a value, or null if it does not match `data_type`."""
    if isinstance(data_type, ArrayType):
        entry_paths = F.transform(
            get_array(value),
            lambda x: _dropped_paths(data_type.elementType, x, f"{path}[]"),
        )
        return F.flatten(entry_paths)
    if isinstance(data_type, StructType):
        return _bind_once(
            get_object(value),
            lambda members: _dropped_member_paths(data_type, members, path),
        )
    if data_type == TEXT:
        return F.when(get_string(value).isNotNull(), _empty_paths())
    # A successful cast can still be lossy, e.g. from 1.5 to an integer.
    round_tripped = get_typed_value(data_type, value).cast("variant")
    return F.when(
        scalar_to_text(round_tripped) == scalar_to_text(value), _empty_paths()
    )


def _dropped_paths(data_type: DataType, value: Column, path: str) -> Column:
    """Return the paths at or below `path` where decoding drops a non-null value."""
    paths = F.coalesce(_dropped_nested_paths(data_type, value, path), F.lit([path]))
    return F.when(value.isNull() | F.is_variant_null(value), _empty_paths()).otherwise(
        paths
    )


def _split_element() -> Column:
    """Split an element into its fields and other top-level members. Non-objects are kept whole."""
    element = F.col("element")
    members = get_object(F.col("element"))

    def make_part(names: Column, value: Column) -> Column:
        return F.struct(names, value).cast(_PART_SCHEMA)

    def map_to_parts(map_col: Column, *prefix: Column) -> Column:
        entries = F.map_entries(map_col)
        return F.transform(
            entries,
            lambda entry: make_part(F.array(*prefix, entry["key"]), entry["value"]),
        )

    other_members = F.map_filter(
        members, lambda name, value: (name != "fields") | ~is_object_at(value)
    )
    long_name_paths = F.filter(
        F.map_keys("exact.texts"),
        lambda names: (F.size(names) == 1)
        & ~F.map_contains_key(members, F.get(names, 0)),
    )
    part_arrays = [
        map_to_parts(field_map(), F.lit("fields")),
        map_to_parts(other_members),
        F.transform(long_name_paths, lambda names: make_part(names, F.lit(None))),
        F.when(~is_object_at(element), F.array(make_part(_empty_paths(), element))),
    ]
    return F.flatten(F.array_compact(F.array(*part_arrays)))


def _dropped_paths_in_part(fields_schema: StructType) -> Column:
    names, value = F.col("names"), F.col("value")
    dropped = F.when(names == F.lit(["key"]), _dropped_paths(TEXT, value, "key"))
    for field in fields_schema:
        paths = _dropped_paths(field.dataType, value, f"fields.{field.name}")
        if field.dataType in LABEL_TYPES:
            paths = F.when(get_string(value).isNull(), paths).otherwise(_empty_paths())
        dropped = dropped.when(names == F.lit(["fields", field.name]), paths)
    return dropped.when(F.is_variant_null(value), _empty_paths()).otherwise(
        F.array("field_path")
    )


def extract_rescued_values(
    elements: DataFrame, fields_schema: StructType = FIELDS
) -> DataFrame:
    """Return each field of `pages.get_effective_elements` that would lose data when decoded.

    Each row has the `field_path`, the full value as `json_value` with exact numbers, and the sorted
    `lost_paths` within it, where `[]` denotes any array entry. Top-level members other than
    `fields` are handled the same way, and a non-object element has the path ''. Nulls never count
    as data loss, nor do bare strings in place of a status, user or option.
    """
    id_cols = ["page_id", "item_index", "project", "issue_key"]
    keyed = elements.withColumn("issue_key", get_string(F.col("element"), "key"))
    parts = keyed.select(*id_cols, "exact", F.inline(_split_element())).withColumns(
        {
            "field_path": F.array_join("names", "."),
            "exact": get_exact_text(F.col("names")),
        }
    )
    # The generator blocks predicate pushdown, so the dropped paths are computed only once.
    checked = parts.withColumn(
        "lost", F.explode(F.array(_dropped_paths_in_part(fields_schema)))
    )
    has_loss = null_to_false(F.size("lost") > 0)
    # Values that VARIANT cannot represent cannot be inspected, so the whole field is reported.
    paths = F.when(has_loss, F.sort_array(F.array_distinct("lost")))
    return checked.filter(has_loss | F.isnotnull("exact")).select(
        *id_cols,
        "field_path",
        paths.otherwise(F.array("field_path")).alias("lost_paths"),
        variant_to_json(F.col("value"), F.col("exact")).alias("json_value"),
    )
