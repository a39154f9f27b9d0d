"""Named transforms that convert nested fields to report text."""

from __future__ import annotations

from collections.abc import Callable
from types import MappingProxyType
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
)

from issuemill.functions.batches import (
    RESULT_TYPE,
    BatchFunction,
    with_error_isolation,
    wrap_series_function,
    wrap_scalar_function,
)
from issuemill.functions.columns import null_to_empty
from issuemill.functions.dates import recut_date
from issuemill.functions.display import UNWRITABLE_PLACEHOLDER

Transform = Callable[[Column], Column]

SPRINT_NAME_PREFIX = "name="


def joined_names(records: Column) -> Column:
    """Join the records' non-null names with ',', preserving order and duplicates."""
    return F.array_join(records["name"], ",")


def last_entry(entries: Column) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(entries, F.lit(-1))


def latest_comment(comments: Column) -> Column:
    """Format the last comment in the array as '[author, date] body', or '' if any part is null."""
    comment = last_entry(comments)
    author = comment["author"]["displayName"]
    date = recut_date(comment["updated"])
    body = comment["body"]
    return null_to_empty(
        F.concat(F.lit("["), author, F.lit(", "), date, F.lit("] "), body)
    )


def name_in_sprint(sprint: Column) -> Column:
    """Extract the name from a serialized sprint such as 'Sprint@1f[id=7,name=March,state=ACTIVE]'.

    The name runs from 'name=' to the next comma or, if there is none, up to but excluding the last
    character. If 'name=' is missing, extraction starts at the fifth character.
    """
    remainder = F.substr(
        sprint, F.instr(sprint, SPRINT_NAME_PREFIX) + len(SPRINT_NAME_PREFIX)
    )
    return F.when(
        remainder.contains(","), F.substring_index(remainder, ",", 1)
    ).otherwise(F.left(remainder, F.length(remainder) - 1))


def first_sprint_name(sprints: Column) -> Column:
    """Return the name of the first sprint in an array of serialized sprints."""
    return name_in_sprint(F.get(sprints, 0))


BUILT_IN_TRANSFORMS = MappingProxyType(
    {
        "date fix": recut_date,
        "name concat": joined_names,
        "latest comment": latest_comment,
        "sprint name": first_sprint_name,
    }
)


def transform_unless_empty(
    value: Column, data_type: DataType, transform: Transform
) -> Column:
    """Apply `transform` and cast the result to string. Empty values bypass the transform.

    Null stays null; empty strings, arrays and maps become ''; zero and false are cast to string.
    """
    transformed = F.when(value.isNotNull(), transform(value).cast("string"))
    if isinstance(data_type, (ArrayType, MapType)):
        return F.when(F.size(value) == 0, "").otherwise(transformed)
    if isinstance(data_type, StringType):
        return F.when(value == "", "").otherwise(transformed)
    if isinstance(data_type, (NumericType, BooleanType)):
        return F.when(~value.cast("boolean"), value.cast("string")).otherwise(
            transformed
        )
    return transformed


def _arrow_transform(func: BatchFunction, on_error: Transform) -> Transform:
    safe_func = with_error_isolation(func, pa.string())

    @F.arrow_udf(RESULT_TYPE)
    def apply_to_non_empty(values: pa.Array) -> pa.Array:
        """Mask empty values here too, as Spark evaluates a UDF on every row even inside `when`."""
        if isinstance(values, pa.ListArray):
            truth_values = pc.subtract(values.offsets[1:], values.offsets[:-1])
        elif isinstance(values, (pa.StringArray, pa.LargeStringArray)):
            truth_values = pc.binary_length(values)
        elif isinstance(
            values, (pa.IntegerArray, pa.FloatingPointArray, pa.BooleanArray)
        ):
            truth_values = values
        else:
            truth_values = values.is_valid()
        return safe_func(
            pc.and_(values.is_valid(), truth_values.cast(pa.bool_())), values
        )

    def transform(value: Column) -> Column:
        result = apply_to_non_empty(value)
        has_error = result["error"].isNotNull()
        return F.when(has_error, on_error(result["error"])).otherwise(result["value"])

    return transform


def mark_failure(error: Column) -> Column:
    """Return the unwritable-cell placeholder, regardless of the error."""
    return F.lit(UNWRITABLE_PLACEHOLDER)


def batch_transform(func: Callable, on_error: Transform = mark_failure) -> Transform:
    """Build a transform from a pandas Series function, for logic column expressions cannot cover.

    `func` never receives empty values. Failing rows are isolated by bisecting the batch, and their
    result is `on_error` applied to the error message. Pass `F.raise_error` to fail the job instead.
    """
    return _arrow_transform(wrap_series_function(func), on_error)


def python_transform(func: Callable, on_error: Transform = F.raise_error) -> Transform:
    """Like `batch_transform`, but for a scalar Python function. Errors fail the job by default."""

    def apply_and_stringify(value: Any) -> str | None:
        result = func(value)
        return None if result is None else str(result)

    return _arrow_transform(wrap_scalar_function(apply_and_stringify), on_error)
