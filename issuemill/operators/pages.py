"""Validation of raw paginated search responses and extraction of their issues.

A page is *valid* if its HTTP status is 200 and its body is a JSON object with an `issues` array
and an integer `total`. That array's entries are its *elements*. Among a fetch's valid pages at the
same offset, the most recently requested one is the *effective* page.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from issuemill.functions.columns import null_to_false
from issuemill.functions.loose_json import get_typed_value, get_integer, get_string
from issuemill.operators.bodies import parse_response_bodies
from issuemill.operators.groups import Groups, following, latest_per_group
from issuemill.operators.mapping import split_field_list
from issuemill.schemas import (
    FIELDS,
    NAMED_STRUCT,
    OPTION_STRUCT,
    PERSON_STRUCT,
    TEXT,
    nullable_struct,
)

FETCH_KEYS = ("fetch_id", "project")
PAGE_KEYS = (*FETCH_KEYS, "start_at")
# Fields of these struct types may also arrive as plain strings.
LABEL_TYPES = (NAMED_STRUCT, PERSON_STRUCT, OPTION_STRUCT)

ElementDecoder = Callable[[Column], Column]


def _validate_pages(pages: DataFrame, **wanted: Column) -> DataFrame:
    status = F.col("http_status")
    total = get_integer(F.col("answer"), 0, "total")
    error_code = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(~F.col("is_json"), "not_json")
        .when(total.isNull() | F.isnull("n_entries"), "not_a_page")
        .when(F.col("is_too_large"), "issue_too_large")
    )
    content_cols = {
        "total": total,
        "served_size": get_integer(F.col("answer"), 0, "maxResults"),
        "n_issues": F.col("n_entries").cast("long"),
        **wanted,
    }
    is_valid = F.col("fault").isNull()
    valid_content_cols = {
        name: F.when(is_valid, value) for name, value in content_cols.items()
    }
    validated = pages.withColumn("fault", error_code)
    return validated.withColumns(
        {**valid_content_cols, "body": F.when(~is_valid, F.col("body"))}
    )


def parse_page_headers(pages: DataFrame) -> DataFrame:
    """Validate the pages once and materialize them with a `fault` code, null for valid pages.

    The codes are 'no_response', 'http_error', 'not_json' and 'not_a_page'. A valid page has a
    `total`, its reported `served_size` and `n_issues`; only invalid pages keep their `body`. Pages
    may have any size and nesting depth, but a page containing an issue larger than 128 MiB is
    rejected as 'issue_too_large'.
    """
    return parse_response_bodies(pages, _validate_pages, "issues")


def parse_pages(
    pages: DataFrame, decoder: ElementDecoder | None = None, exact: bool = False
) -> DataFrame:
    """Parse pages like `parse_page_headers`, adding the `elements` of valid pages.

    Elements are VARIANT unless a `decoder` is given, which lets the caller drop unneeded data
    before materialization. `exact` additionally preserves values that VARIANT cannot represent.
    """
    entries = F.col("entries")
    elements = F.transform(entries, lambda raw: decoder(raw)) if decoder else entries
    return parse_response_bodies(
        pages, partial(_validate_pages, elements=elements), "issues", exact
    )


def get_effective_pages(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate parsed pages to the latest valid page per fetch, project and offset."""
    valid_pages = parsed_pages.filter(F.col("fault").isNull()).drop("body", "fault")
    return latest_per_group(valid_pages, PAGE_KEYS, ["page_id"])


def get_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the invalid pages, deduplicated by `page_id`, with their raw body and `verdict`."""
    content_cols = ["total", "served_size", "n_issues", "elements", "exact"]
    invalid_pages = parsed_pages.dropna(subset="fault").drop(*content_cols)
    return latest_per_group(
        invalid_pages, ["page_id"], ["fetched_at"]
    ).withColumnRenamed("fault", "verdict")


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per `element`, with `item_index`, `issue_offset` and `exact`."""
    array_cols = {
        "element": "elements",
        **({"exact": "exact"} if "exact" in pages.columns else {}),
    }
    passthrough_cols = [
        name for name in pages.columns if name not in array_cols.values()
    ]
    entries = F.arrays_zip(
        *[F.col(column).alias(name) for name, column in array_cols.items()]
    )
    exploded = pages.select(
        *passthrough_cols, F.posexplode(entries).alias("item_index", "entry")
    )
    offset = (F.col("start_at") + F.col("item_index")).alias("issue_offset")
    return exploded.select(*passthrough_cols, "item_index", "entry.*", offset)


def get_effective_elements(pages: DataFrame) -> DataFrame:
    """Parse raw pages and return each element of the effective ones as VARIANT, with `exact`."""
    return explode_page_elements(get_effective_pages(parse_pages(pages, exact=True)))


def decode_issue(element: Column, fields: StructType = FIELDS) -> Column:
    """Decode a raw element into a struct of `issue_key` and `fields`, using the given schema.

    A plain string is accepted in place of a status, person or option struct. Any other value of an
    unexpected type becomes null, and fields that are not in the schema are ignored.
    """
    label_fields = [field for field in fields if field.dataType in LABEL_TYPES]
    typed_values = get_typed_value(fields, element, "fields")
    string_values = get_typed_value(
        nullable_struct(**{field.name: TEXT for field in label_fields}),
        element,
        "fields",
    )

    def merge_string_labels(decoded: Column, strings: Column) -> Column:
        def resolve_field(field: StructField) -> Column:
            if field not in label_fields:
                return decoded[field.name]
            label = strings[field.name]
            label_struct = F.struct(label.alias(field.dataType.names[0]))
            return F.when(label.isNull(), decoded[field.name]).otherwise(label_struct)

        return F.when(
            decoded.isNotNull(),
            F.struct(*[resolve_field(f).alias(f.name) for f in fields]),
        )

    # Binding both structs as lambda arguments evaluates each once instead of once per field.
    merged = F.zip_with(
        F.array(typed_values), F.array(string_values), merge_string_labels
    )
    return F.struct(
        get_string(element, "key").alias("issue_key"), merged[0].alias("fields")
    )


def decode_key(element: Column) -> Column:
    """Decode a raw element into a struct containing only `issue_key`."""
    return F.struct(get_string(element, "key").alias("issue_key"))


def make_element_decoder(
    field_list: str, fields_schema: StructType = FIELDS
) -> ElementDecoder:
    """Build a decoder for the comma-separated fields, ignoring any not in `fields_schema`."""
    requested_fields = split_field_list(field_list)
    pruned_schema = StructType(
        [field for field in fields_schema if field.name in requested_fields]
    )
    return partial(decode_issue, fields=pruned_schema) if pruned_schema else decode_key


def extract_page_issues(pages: DataFrame) -> DataFrame:
    """Return one nested issue per element of pages that were parsed with `decode_issue`."""
    return explode_page_elements(pages).select("*", "element.*").drop("element")


def classify_pages(parsed_pages: DataFrame) -> DataFrame:
    """Classify each request by its `fault` or, if valid, as 'standing' (effective) or 'superseded'."""
    is_capped = null_to_false(F.col("served_size") < F.col("max_results")).alias(
        "is_capped"
    )
    requests = parsed_pages.groupBy(
        "page_id", *PAGE_KEYS, "fault", "n_issues", "total", is_capped
    ).agg(F.count("*").alias("n_copies"))
    valid_page_id = F.when(F.col("fault").isNull(), F.col("page_id"))
    with_successor = Groups.of(parsed_pages, PAGE_KEYS, ["page_id"]).scan(
        requests, {"by": following(valid_page_id)}
    )
    verdict = F.coalesce(
        "fault", F.when(F.col("by").isNull(), "standing").otherwise("superseded")
    )
    return with_successor.select(
        "page_id",
        *PAGE_KEYS,
        "n_copies",
        verdict.alias("verdict"),
        "n_issues",
        "total",
        "is_capped",
    )
