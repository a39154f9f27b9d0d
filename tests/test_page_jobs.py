"""Tests for search page jobs. All responses, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuemill.operators.pages import parse_page_headers, get_effective_elements
from issuemill.operators.raw_fields import (
    extract_paths,
    explode_field_values,
    get_skipped_mappings,
)
from issuemill.queries.pages import profile_fields
from issuemill.sources.tracker import Tracker
from tests.builders import make_df, page, make_page_body, write_tracker
from tests.support import collect_sorted_rows

OPEN_ISSUE = {
    "key": "ALPHA-1",
    "fields": {"status": "Failed", "priority": {"name": "P2 High"}},
}
TRUNCATED_BODY = make_page_body([OPEN_ISSUE], 2)[:-3]


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    pages = [
        page(1, make_page_body([OPEN_ISSUE, {}], 2)),
        page(2, make_page_body([OPEN_ISSUE], 2), fetch_id=2),
        *[page(3, TRUNCATED_BODY, start_at=1, fetch_id=2)] * 2,
        page(4, make_page_body([OPEN_ISSUE], 1), fetch_id=3, project="HIDDEN"),
        page(5, make_page_body([], 0), fetch_id=4),
    ]
    tables = {
        "search_pages": pages,
        "projects": [("ALPHA", "Alpha")],
        "report_requests": [(1, "ALPHA"), (2, "GONE")],
    }
    return Tracker(spark, write_tracker(tmp_path_factory.mktemp("pages"), tables))


def test_mappings_with_unknown_transform_are_listed_as_skipped(spark):
    transform_names = [None, "date fix", "Date Fix", ""]
    rows = [
        (n, "A", "Due", "key", "key", name) for n, name in enumerate(transform_names)
    ]
    skipped_df = get_skipped_mappings(make_df(spark, "field_mappings", rows))
    assert collect_sorted_rows(skipped_df, "mapping_id") == [(2,), (3,)]


def reference_effective_pages(data_dir):
    latest_valid_pages = {}
    pages = (
        pq.read_table(f"{data_dir}/search_pages.parquet").sort_by("page_id").to_pylist()
    )
    for row in pages:
        try:
            body = json.loads(row["body"])
            if (row["http_status"], type(body["total"]), type(body["issues"])) == (
                200,
                int,
                list,
            ):
                latest_valid_pages[row["fetch_id"], row["project"], row["start_at"]] = (
                    row["page_id"],
                    body,
                )
        except (TypeError, ValueError, KeyError):
            continue
    return latest_valid_pages.values()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_field_profile_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }

    def string_or_none(value):
        return value if isinstance(value, str) else None

    expected = [
        (page_id, index, name, string_or_none(element.get("key")))
        + (json_types.get(type(value), "number"), string_or_none(value), value)
        for page_id, body in reference_effective_pages(data_dir)
        for index, element in enumerate(body["issues"])
        if isinstance(element, dict) and isinstance(element.get("fields"), dict)
        for name, value in element["fields"].items()
    ]
    profile = [
        (*row[:-1], json.loads(row[-1]))
        for row in collect_sorted_rows(profile_fields(spark, data_dir))
    ]
    assert profile == sorted(expected, key=lambda row: row[:3])


def test_numbers_keep_full_precision(spark):
    long_integer = "123456789" * 5
    fields = f'{{"huge":1e400,"long":{long_integer},"list":[-1E-400,2],"plain":1.50}}'
    body = f'{{"total":1,"issues":[{{"fields":{fields}}}]}}'
    elements_df = get_effective_elements(
        make_df(spark, "search_pages", [page(1, body)])
    )
    profile = collect_sorted_rows(
        explode_field_values(elements_df), "field_name", "json_type", "json_value"
    )
    assert [json_type for _, json_type, _ in profile] == [
        "number",
        "array",
        "number",
        "number",
    ]
    values = {name: json.loads(text, parse_float=Decimal) for name, _, text in profile}
    assert values == json.loads(fields, parse_float=Decimal)
    paths = ["fields.huge", "fields.long.digits", "fields.plain"]
    extracted = collect_sorted_rows(
        extract_paths(elements_df, paths, {"text": None}), "field_path", "text"
    )
    assert extracted == list(zip(paths, ["1" + "0" * 400, long_integer, "1.5"]))


def test_non_numeric_values_are_not_misclassified_as_numbers(spark):
    fields = {
        "a": {"issuemill:long-number": "abc"},
        "b": {"path": [], "text": "1"},
        "c": "1e999",
    }
    rows = [
        page(n, make_page_body([{"fields": fields, "n": 10 ** (50 * n)}], 2), n)
        for n in range(2)
    ]
    profile_df = explode_field_values(
        get_effective_elements(make_df(spark, "search_pages", rows))
    )
    actual = [
        (json_type, json.loads(text))
        for *_, json_type, _, text in collect_sorted_rows(profile_df)
    ]
    assert actual == list(zip(["object", "object", "string"], fields.values())) * 2


def test_page_is_rejected_when_issue_exceeds_variant_size_limit(spark):
    prefix = '{"total":1,"issues":[{"fields":{"description":"'
    suffix = '"}}]}'
    description = F.repeat(F.lit("x"), (F.col("page_id") * 135_000_000).cast("int"))
    pages_df = make_df(
        spark, "search_pages", [page(n, None, start_at=n) for n in (0, 1)]
    )
    pages_df = pages_df.repartition(1).withColumn(
        "body", F.concat(F.lit(prefix), description, F.lit(suffix))
    )
    faults = collect_sorted_rows(parse_page_headers(pages_df), "page_id", "fault")
    assert faults == [(0, None), (1, "issue_too_large")]
