"""Tests for column functions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuemill.functions import dates, loose_json, text
from issuemill.functions.batches import with_error_isolation
from issuemill.functions.display import UNWRITABLE_PLACEHOLDER, format_cell_value
from issuemill.functions.fields import resolve_field_path
from issuemill.functions.transforms import (
    BUILT_IN_TRANSFORMS,
    batch_transform,
    python_transform,
    transform_unless_empty,
)
from issuemill.schemas import (
    COMMENTS,
    COMPONENTS,
    FLAG,
    INT,
    NAMED_STRUCT,
    OPTION_STRUCT,
    SPRINTS,
    TEXT,
    nullable_struct,
)
from tests.builders import comment
from tests.support import settings


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        inputs, expected = zip(*cases)
        df = spark.createDataFrame(
            [(value,) for value in inputs], nullable_struct(value=data_type)
        )
        assert [
            row[0] for row in df.select(column_fn(F.col("value"))).collect()
        ] == list(expected)

    return assert_cases


def get_built_in_transform(name, data_type):
    return lambda value: transform_unless_empty(
        value, data_type, BUILT_IN_TRANSFORMS[name]
    )


def test_date_fix_reformats_without_parsing_or_timezone_conversion(check):
    cases = [
        ("2021-06-30T23:30:00.000-0500", "30/06/2021 23:30:00"),
        ("2021-03-11", "11/03/2021 "),
        ("bad", "//bad "),
        ("", ""),
        (None, None),
    ]
    check(get_built_in_transform("date fix", TEXT), TEXT, cases)


def test_name_concat_preserves_order_and_duplicates(check):
    cases = [
        ([("UI",), ("API",), ("UI",)], "UI,API,UI"),
        ([None, (None,), ("",), ("db",)], ",db"),
        ([], ""),
        (None, None),
    ]
    check(get_built_in_transform("name concat", COMPONENTS), COMPONENTS, cases)


def test_latest_comment_uses_last_element_and_requires_all_fields(check):
    edited_later = comment("Kim", "first", "2022-01-01T00:00:00.000+0000")
    last_comment = comment("Sam", "done", "2021-03-11T15:32:28.000+0000")
    cases = [
        ([edited_later, last_comment], "[Sam, 11/03/2021 15:32:28] done"),
        ([comment("Sam", "", "")], "[Sam, // ] "),
        ([last_comment, comment(None, "done")], ""),
        ([comment("Sam", None)], ""),
        ([comment("Sam", "done", None)], ""),
        ([last_comment, None], ""),
        ([], ""),
        (None, None),
    ]
    check(get_built_in_transform("latest comment", COMMENTS), COMMENTS, cases)


def test_sprint_name_is_extracted_from_first_sprint(check):
    cases = [
        (["S@1[id=4,name=Sprint 1,seq=4]", "S@2[name=Later,seq=5]"], "Sprint 1"),
        (["S@1[name=Red, Blue,seq=1]"], "Red"),
        (["S@1[id=4,name=Tail]"], "Tail"),
        (["S@1[name="], ""),
        (["Sprint@1[id=4,seq=1]"], "nt@1[id=4"),
        ([None], None),
        ([], ""),
    ]
    check(get_built_in_transform("sprint name", SPRINTS), SPRINTS, cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (INT, [(0, "0"), (2, "seen"), (None, None)]),
        (FLAG, [(False, "false"), (True, "seen")]),
        (TEXT, [("", ""), (" ", "seen")]),
        (NAMED_STRUCT, [((None,), "seen"), (None, None)]),
    ],
)
def test_empty_values_bypass_transform(check, kind, cases):
    check(
        lambda value: transform_unless_empty(value, kind, lambda _: F.lit("seen")),
        kind,
        cases,
    )


def test_python_transform_skips_empty_values(check):
    get_first = python_transform(lambda entries: entries[0])
    cases = [(["a", "b"], "a"), ([], ""), (None, None)]
    check(
        lambda value: transform_unless_empty(value, SPRINTS, get_first), SPRINTS, cases
    )


def test_batch_transform_isolates_errors_to_invalid_values(check):
    double = batch_transform(lambda texts: texts.astype(int) * 2)
    cases = [
        ("4", "8"),
        ("", ""),
        ("four", UNWRITABLE_PLACEHOLDER),
        (None, None),
        ("-1", "-2"),
    ]
    check(lambda value: transform_unless_empty(value, TEXT, double), TEXT, cases)
    to_int_or_error = batch_transform(
        lambda texts: texts.astype(int), lambda error: error.substr(1, 10)
    )
    check(to_int_or_error, TEXT, [("4", "4"), ("four", "ValueError")])


def test_bisection_isolates_failing_rows_in_logarithmic_calls():
    batch_sizes = []

    def divide_batch(divisors):
        batch_sizes.append(len(divisors))
        return [4096 // divisor for divisor in divisors.to_pylist()]

    numbers = [0 if n in (5, 3000) else n for n in range(4097)]
    skip_first_mask = pa.array([n > 0 for n in range(4097)])
    results = with_error_isolation(divide_batch, pa.int64())(
        skip_first_mask, pa.array(numbers)
    )
    assert results.field("value").to_pylist() == [
        str(4096 // n) if n else None for n in numbers
    ]
    assert [n for n, error in enumerate(results.field("error")) if error.is_valid] == [
        5,
        3000,
    ]
    assert batch_sizes[0] == 4096 and len(batch_sizes) <= 1 + 2 * 2 * 12


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            TEXT,
            [
                (chr(n), chr(n) if n in (9, 10, 13, 32) else UNWRITABLE_PLACEHOLDER)
                for n in range(33)
            ],
        ),
        (TEXT, [(None, ""), ("a\x7f\U0001f41b", "a\x7f\U0001f41b")]),
        (SPRINTS, [(["a"], ""), (None, "")]),
        (NAMED_STRUCT, [(("a",), UNWRITABLE_PLACEHOLDER), (None, "")]),
        (INT, [(3, "3"), (None, "")]),
    ],
)
def test_format_cell_value(check, kind, cases):
    check(lambda value: format_cell_value(value, kind), kind, cases)


def test_only_valid_timestamps_parse_to_epoch_ms(spark, check):
    valid = [
        "2024-03-10T02:30:00.001+0000",
        "2024-02-29T23:59:59.999-1800",
        "1900-01-01T00:00:00.000+0545",
        "2099-12-31T23:59:59.999-0000",
    ]
    invalid = [
        "2023-02-29T00:00:00.000+0000",
        "2023-01-01T24:00:00.000+0000",
        "2023-01-01T00:00:60.000+0000",
        "2023-01-01T00:00:00.000+1801",
        "1899-12-31T23:59:59.999+0000",
        "2023-01-01T00:00:00.000+0000\n",
        "2023-01-01T00:00:00.000Z",
        None,
    ]
    cases = [
        (v, dates.to_epoch_ms(datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%f%z")))
        for v in valid
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check(dates.instant_ms, TEXT, cases + [(value, None) for value in invalid])


def test_weeks_start_on_monday_in_utc(check):
    cases = [
        ("2024-01-29T00:30:00.000+0100", date(2024, 1, 22)),
        ("2024-01-29T00:00:00.000+0000", date(2024, 1, 29)),
        ("1969-12-28T23:59:59.999+0000", date(1969, 12, 22)),
    ]
    check(
        lambda value: dates.week_start(dates.week_number(dates.instant_ms(value))),
        TEXT,
        cases,
    )


def test_timezone_aware_run_time_is_converted_to_naive_utc():
    run_time = datetime(2024, 2, 1, 11, 30, tzinfo=timezone(timedelta(hours=2)))
    assert dates.to_naive_utc(run_time) == datetime(2024, 2, 1, 9, 30)


@pytest.mark.parametrize(
    ("kind", "path", "default", "cases"),
    [
        (OPTION_STRUCT, "value.value", None, [(("S1",), "S1"), (None, None)]),
        (
            OPTION_STRUCT,
            "value.value",
            "",
            [(("S1",), "S1"), ((None,), None), (None, "")],
        ),
        (OPTION_STRUCT, "value.Value", None, [(("S1",), None)]),
        (OPTION_STRUCT, "value.other", "n/a", [(("S1",), "n/a")]),
        (TEXT, "value.value", None, [("High", "High")]),
        (TEXT, "value.value", "n/a", [("High", "n/a")]),
    ],
)
def test_unresolvable_path_is_distinguished_from_null_value(
    check, kind, path, default, cases
):
    check(
        lambda _: resolve_field_path(nullable_struct(value=kind), path, default)[0],
        kind,
        cases,
    )


def test_json_scalars_are_formatted_as_plain_text(check):
    cases = [
        ("3.0", "3"),
        ("0.50", "0.5"),
        ("100", "100"),
        ("1e22", "1" + "0" * 22),
        ("-2.5E-30", "-0." + "0" * 29 + "25"),
        ("123456789012345678901234567890", "123456789012345678901234567890"),
        ("false", "false"),
        ('"1e3"', "1e3"),
        ("null", None),
        ("[1]", None),
        ("{}", None),
    ]
    check(lambda value: loose_json.scalar_to_text(F.parse_json(value)), TEXT, cases)


def test_plain_number_expands_scientific_notation_and_handles_large_exponents(check):
    cases = [
        ("-0.0", "0"),
        ("0e5", "0"),
        ("-0.050e2", "-5"),
        ("1200E-2", "12"),
        ("10", "10"),
    ]
    cases += [
        ("0.25e+1", "2.5"),
        ("1e100000", "1" + "0" * 100_000),
        ("1e9999999999",) * 2,
    ]
    check(loose_json.plain_number, TEXT, cases)


def test_only_json_strings_are_decoded_as_text(check):
    cases = [
        ('["a", "", 3, 1.5, true, null, {}, ["b"]]', ["a", "", *[None] * 6]),
        ('"[]"', None),
    ]
    check(
        lambda value: loose_json.get_typed_value(SPRINTS, F.parse_json(value)),
        TEXT,
        cases,
    )


def test_issue_key_extraction_matches_whole_tokens_only(check):
    cases = [
        (
            "ALPHA-7. UTF-8 alpha-7 fix_ALPHA-7b A-1-2 éB2-3",
            ["ALPHA-7", "UTF-8", "B2-3"],
        )
    ]
    check(text.names_in, TEXT, cases)


def test_extract_names_after_allows_overlapping_matches(check):
    cases = [
        (
            "Blocked by Blocked by A-1, blocked by A-2, Blocked by  A-3",
            ["Blocked", "A-1"],
        )
    ]
    check(lambda value: text.extract_names_after(value, "Blocked by "), TEXT, cases)
