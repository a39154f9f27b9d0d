"""Typed accessors for semi-structured JSON stored as VARIANT.

Spark's casts coerce any JSON value to a string and numeric strings to numbers. These accessors are
strict and return null on a JSON type mismatch. A missing field is SQL null, while an explicit JSON
null is a VARIANT null, so the two can be distinguished.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from issuemill.schemas import TEXT

PathSegment = str | int

# Numbers stay in scientific notation if expanding them would exceed the VARIANT size limit.
_MAX_PLAIN_NUMBER_LENGTH = 128 << 20


def parse_large_json(text: Column) -> Column:
    """Parse JSON to VARIANT without the default limits on string and number length."""
    limits = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant", limits)[
        "v"
    ]


def _get_variant(
    value: Column, path: tuple[PathSegment, ...], target_type: str
) -> Column:
    json_path = "".join(
        f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        for segment in path
    )
    return F.try_variant_get(value, "$" + json_path, target_type)


def _binary_leaf_schema(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_binary_leaf_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        field_ddls = (
            f"`{field.name}`:{_binary_leaf_schema(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(field_ddls)}>"
    return "binary" if data_type == TEXT else data_type.simpleString()


def get_typed_value(data_type: DataType, value: Column, *path: PathSegment) -> Column:
    """Extract the value at `path` as `data_type` (nested structs, arrays and strings) in one pass.

    Strings are read as binary because any JSON value casts to string, but only a JSON string casts
    to binary.
    """
    return _get_variant(value, path, _binary_leaf_schema(data_type)).cast(data_type)


def get_string(value: Column, *path: PathSegment) -> Column:
    """Return the string at `path`."""
    return _get_variant(value, path, "binary").cast("string")


def get_integer(value: Column, *path: PathSegment) -> Column:
    """Return the integer at `path`. Values such as 3.0 and "3" return null."""
    is_integer = F.schema_of_variant(_get_variant(value, path, "variant")) == "BIGINT"
    return F.when(is_integer, _get_variant(value, path, "bigint"))


def get_array(value: Column, *path: PathSegment) -> Column:
    """Return the array at `path` as an array of VARIANT."""
    return _get_variant(value, path, "array<variant>")


def get_object(value: Column, *path: PathSegment) -> Column:
    """Return the object at `path` as a map from key to VARIANT."""
    return _get_variant(value, path, "map<string,variant>")


def get_array_length(value: Column, *path: PathSegment) -> Column:
    """Return the length of the array at `path` without copying its elements."""
    return F.array_size(_get_variant(value, path, "array<struct<>>"))


def is_object_at(value: Column, *path: PathSegment) -> Column:
    """Check whether the value at `path` is an object."""
    return _get_variant(value, path, "struct<>").isNotNull()


def is_plain(value: Column) -> Column:
    """Check whether the value is a scalar, i.e. neither an object nor an array."""
    return ~is_object_at(value) & get_array_length(value).isNull()


def json_type(value: Column) -> Column:
    """Return the JSON type: 'null', 'string', 'number', 'boolean', 'array' or 'object'."""
    return (
        F.when(F.is_variant_null(value), "null")
        .when(is_object_at(value), "object")
        .when(get_array_length(value).isNotNull(), "array")
        .when(get_string(value).isNotNull(), "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def _expand_exponent(number: Column) -> Column:
    mantissa, exponent = (
        F.substring_index(F.lower(number), "e", side) for side in (1, -1)
    )
    unsigned = F.ltrim(mantissa, F.lit("-"))
    zero = F.lit("0")
    digits = F.replace(unsigned, F.lit("."))
    shift = exponent.try_cast("int")
    point_pos = F.length(F.substring_index(unsigned, ".", 1)) + shift
    padded = F.concat(
        F.repeat(zero, 1 - point_pos),
        digits,
        F.repeat(zero, point_pos - F.length(digits)),
    )
    sign = F.when(number.startswith("-"), "-").otherwise("")
    expanded = F.concat(
        sign, F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
    )
    return F.when(
        shift.between(-_MAX_PLAIN_NUMBER_LENGTH, _MAX_PLAIN_NUMBER_LENGTH), expanded
    )


def plain_number(number: Column) -> Column:
    """Format a JSON number string in full-precision decimal notation without redundant zeros."""
    expanded = F.when(
        F.lower(number).contains("e"), _expand_exponent(number)
    ).otherwise(number)
    no_trailing_zeros = F.rtrim(F.rtrim(expanded, F.lit("0")), F.lit("."))
    trimmed = F.when(number.rlike("[.eE]"), no_trailing_zeros).otherwise(number)
    return F.coalesce(
        F.regexp_replace(trimmed, r"\A-0*(?=0\z)|(?<=\A-?)0+(?=[0-9])", ""), number
    )


def number_to_json(value: Column, raw_json: Column | None = None) -> Column:
    """Serialize a number to JSON, preferring `raw_json` if non-null. Other types return null."""
    return F.when(json_type(value) == "number", variant_to_json(value, raw_json))


def scalar_to_text(value: Column, number: Column | None = None) -> Column:
    """Convert a string, boolean or number (via `plain_number`) to text. Other types return null.

    `number` is the result of `number_to_json` for the value. It is referenced many times, so it is
    best precomputed as a separate column.
    """
    number = number_to_json(value) if number is None else number
    scalar_text = F.when(is_plain(value), _get_variant(value, (), "string"))
    return F.when(number.isNotNull(), plain_number(number)).otherwise(scalar_text)


def variant_to_json(value: Column, raw_json: Column | None = None) -> Column:
    """Serialize a VARIANT to JSON, preferring `raw_json` if non-null."""
    return (
        F.to_json(value) if raw_json is None else F.coalesce(raw_json, F.to_json(value))
    )


def traverse_path(root: Column, segments: Column) -> Column:
    """Traverse a path given as an array of keys, which may vary by row.

    Returns a struct. `reached` is the value at the path, or SQL null if the path does not resolve,
    in which case `stopped_at` is the last value visited. `n_left` counts the unresolved segments.
    """

    def step(state: Column, segment: Column) -> Column:
        current = state["reached"]
        return F.struct(
            F.try_element_at(get_object(current), segment).alias("reached"),
            F.coalesce(current, state["stopped_at"]).alias("stopped_at"),
            (state["n_left"] + current.isNull().cast("int")).alias("n_left"),
        )

    def finish(state: Column) -> Column:
        return state.withField(
            "n_left", state["n_left"] + state["reached"].isNull().cast("int")
        )

    stopped_at = F.lit(None).cast("variant").alias("stopped_at")
    initial_state = F.struct(
        root.alias("reached"), stopped_at, F.lit(0).alias("n_left")
    )
    return F.aggregate(segments, initial_state, step, finish)
