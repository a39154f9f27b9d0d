"""Parse JSON response bodies without dropping any that are well-formed.

Each body is parsed once in the JVM and the extracted values are materialized. The few bodies that
Spark rejects but that may be valid JSON, or whose numbers it may round, are stored unparsed. Only
if any exist does a Python fallback (`json_scanner`) split them into entries. Typical responses
and failures, such as error pages and truncated bodies, therefore never start a Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from issuemill.functions import json_scanner
from issuemill.functions.loose_json import (
    get_array,
    get_integer,
    get_array_length,
    parse_large_json,
)
from issuemill.schemas import TEXT, nullable_struct
from issuemill.storage.scratch import materialize

# Per entry: the raw text, keyed by path, of values that VARIANT cannot represent exactly, and the
# `fields` whose names are too long.
EXACT_VALUES_SCHEMA = (
    "struct<texts:map<array<string>,string>,long_named:map<string,variant>>"
)

_TEMP_COLUMNS = ("is_json", "answer", "entries", "n_entries", "is_too_large")
_LOSSY_VALUE_SCHEMA = nullable_struct(path=ArrayType(TEXT), text=TEXT, fitted=TEXT)
_SCAN_RESULT_SCHEMA = nullable_struct(
    head=TEXT,
    entries=ArrayType(
        nullable_struct(fitted=TEXT, misfits=ArrayType(_LOSSY_VALUE_SCHEMA))
    ),
)

# VARIANT stores a number as a double if it has an exponent or more than 38 digits. Of those, only
# short forms such as 1.5E7 are guaranteed to round-trip with the same digits.
_LONG_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?(?=[0-9][-+.0-9eE]*+\s*+[,\]}])"
    r"(?:[0-9.]{39}|(?:[0-9]{2}|[0-9.]{17})[0-9.]*+[eE]|[0-9.]++[eE][-+]?0*+[0-9]{2})"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
_JSON_CHARS_ONLY_PATTERN = r"\A[-+.,:\[\]{}\s0-9Eaeflnrstu]++\z"


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown, which would re-evaluate it."""
    return F.explode(F.array(value))


def _looks_like_json(body: Column) -> Column:
    """Check that, outside strings, brackets balance at the end and only JSON characters appear."""
    masked_body = F.regexp_replace(body, _JSON_STRING_PATTERN, "0")
    n_opened, n_closed = (
        F.regexp_count(masked_body, F.lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
    )
    has_valid_ending = (n_closed == 0) | masked_body.rlike(r"[\]}]\s*+\z")
    return (
        masked_body.rlike(_JSON_CHARS_ONLY_PATTERN)
        & (n_opened == n_closed)
        & has_valid_ending
    )


def _parse_native(
    responses: DataFrame, array_key: str | None, exact: bool
) -> DataFrame:
    """Parse bodies with Spark's JSON parser, flagging those that need the Python fallback.

    Spark ignores trailing content after a value, so each body is wrapped in an array with its hash
    as a sentinel. Finding the sentinel as the second element shows that the whole body was JSON.
    """
    body = F.when(F.col("http_status") == 200, F.col("body"))
    response = F.col("answer")
    sentinel = F.xxhash64("body")
    wrapped_body = F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    may_be_rounded = body.rlike(_LONG_NUMBER_PATTERN) if exact else F.lit(False)
    needs_fallback = F.when(F.col("is_json"), may_be_rounded).otherwise(
        _looks_like_json(body)
    )
    entries = (
        get_array(response, 0, array_key)
        if array_key
        else F.slice(get_array(response), 1, 1)
    )
    derived_cols = {
        "n_entries": (
            get_array_length(response, 0, array_key) if array_key else F.lit(1)
        ),
        "entries": F.when(F.col("is_json"), entries),
        "exact": F.array().cast(f"array<{EXACT_VALUES_SCHEMA}>"),
        "_unread": F.when(needs_fallback, F.struct(*responses.columns)),
    }
    parsed = responses.withColumn(
        "answer", _evaluate_once(F.try_parse_json(wrapped_body))
    )
    flags = {
        "is_json": get_integer(response, 1).eqNullSafe(sentinel),
        "is_too_large": F.lit(False),
    }
    return parsed.withColumns(flags).withColumns(derived_cols)


def _scanned(body: Column, array_key: str | None) -> Column:
    """Split a body into a `head` (nested values emptied) and its `entries`; null for invalid JSON."""
    arrow_type = to_arrow_type(_SCAN_RESULT_SCHEMA)

    def scan_body(text: str) -> dict[str, Any] | None:
        try:
            root = json_scanner.scan(text, open_levels=2 if array_key else 0)
        except ValueError:
            return None
        members = root.parts if array_key and root.fitted == "{}" else {}
        if array_key in members and members[array_key].fitted == "[]":
            entry_nodes = members[array_key].parts.values()
        else:
            entry_nodes = [] if array_key else [root]
        head_members = (
            member for member in members.values() if not member.has_long_name
        )
        head = [f"{json.dumps(member.name)}:{member.fitted}" for member in head_members]
        entries = [
            (node.fitted, list(json_scanner.misfits(node, text)))
            for node in entry_nodes
        ]
        return {"head": f"[{{{','.join(head)}}}]", "entries": entries}

    @F.arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array([scan_body(text.as_py()) for text in bodies], arrow_type)

    return scan_bodies(F.make_valid_utf8(body))


def _build_exact_values(entry: Column) -> Column:
    lossy_values = entry["misfits"]

    def is_long_named_field(value: Column) -> Column:
        path = value["path"]
        return (
            value["fitted"].isNotNull()
            & (F.size(path) == 2)
            & (F.get(path, 0) == "fields")
        )

    long_named = F.transform(
        F.filter(lossy_values, is_long_named_field),
        lambda value: F.struct(value["path"][1], parse_large_json(value["fitted"])),
    )
    texts = F.map_from_arrays(lossy_values["path"], lossy_values["text"])
    return F.when(
        F.size(lossy_values) > 0,
        F.struct(texts, F.map_from_entries(long_named)).cast(EXACT_VALUES_SCHEMA),
    )


def _parse_with_fallback(responses: DataFrame, array_key: str | None) -> DataFrame:
    scanned = F.col("_scanned")
    response = F.col("answer")
    parsed_cols = {
        "answer": parse_large_json(scanned["head"]),
        "entries": F.transform(
            scanned["entries"], lambda entry: parse_large_json(entry["fitted"])
        ),
    }
    derived_cols = {
        "is_json": scanned.isNotNull(),
        "is_too_large": F.exists("entries", F.isnull),
        "n_entries": F.size("entries")
        + (get_array_length(response, 0, array_key) if array_key else 0),
        "exact": F.transform(scanned["entries"], _build_exact_values),
    }
    return (
        responses.withColumn("_scanned", _scanned(F.col("body"), array_key))
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(*[parsed_cols[name].alias(name) for name in parsed_cols])
                )
            ),
        )
        .withColumns(derived_cols)
        .drop("_scanned")
    )


def parse_response_bodies(
    responses: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    array_key: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Parse each `body` with `http_status` 200, apply `transform` and materialize the result.

    `transform` adds or replaces columns row by row. It receives these temporary columns, which
    are dropped afterwards:

    - `is_json`: whether the entire body is well-formed JSON;
    - `answer`: a VARIANT array whose first element is the body; only scalar members are reliable;
    - `entries` and `n_entries`: the array under `array_key` (or just the body if no key is given)
      and its length;
    - `is_too_large`: whether any single entry exceeds the VARIANT size limit.

    With `exact`, numbers are never rounded and the `exact` array column is kept. For each entry,
    its element is null, absent, or an `EXACT_VALUES_SCHEMA` struct of the values that VARIANT
    could not represent.
    """
    temp_cols = _TEMP_COLUMNS if exact else (*_TEMP_COLUMNS, "exact")
    first_pass = materialize(
        transform(_parse_native(responses, array_key, exact)).drop(*temp_cols), "bodies"
    )
    unparsed = first_pass.dropna(subset="_unread")
    if unparsed.select("_unread.http_status").isEmpty():
        return first_pass.drop("_unread")
    fallback_parsed = transform(
        _parse_with_fallback(unparsed.select("_unread.*"), array_key)
    ).drop(*temp_cols)
    native_parsed = first_pass.where(F.isnull("_unread")).drop("_unread")
    return native_parsed.unionByName(materialize(fallback_parsed, "scanned-bodies"))


def get_exact_text(path: Column) -> Column:
    """Look up the raw text at a key path in an entry's `exact` struct; null if VARIANT is lossless."""
    return F.try_element_at("exact.texts", path.cast("array<string>"))
