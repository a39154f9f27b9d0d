import re

import pytest

from issuemill.operators import listings
from issuemill.operators.cell_rules import (
    CellRule,
    pandas_predicate,
    find_custom_rule_failures,
    find_custom_rule_hits,
    count_rule_hits,
    python_predicate,
    find_rule_failures,
    find_rule_hits,
)
from issuemill.operators.groups import BROADCAST_BYTES_SETTING
from issuemill.operators.mapping import FieldMapping, to_display_cells
from issuemill.plans.listing_jobs import flag_saved_listing
from issuemill.storage.runs import Run
from tests.builders import RUN_TIME, make_df, issue
from tests.support import get_file_mtimes, get_query_plan, collect_sorted_rows, settings

MAPPING = FieldMapping(
    [("ID", "key", "key", "issue_key"), ("Size", "summary", "fields.summary")]
)


@pytest.fixture(scope="module")
def listing(spark):
    sizes = {"A-1": "5", "A-2": "x", "A-3": "7", "A-4": "0", "B-1": "9"}
    rows = [issue(n, key, summary=size) for n, (key, size) in enumerate(sizes.items())]
    subjects_df = listings.build_subjects(
        make_df(spark, "projects", [("A", "a"), ("B", "b")]), RUN_TIME
    )
    return listings.listing(
        to_display_cells(make_df(spark, "issues", rows), MAPPING), subjects_df
    )


def get_flagged_keys(listing_df, condition, **row_bounds):
    hits_df = find_custom_rule_hits(
        listing_df, [CellRule("rule", condition, ["Size"], **row_bounds)]
    )
    return [key for (key,) in collect_sorted_rows(hits_df, "issue_key")]


def test_expression_error_is_treated_as_no_match(spark, listing):
    def is_large(cell):
        size = cell.value.cast("int")
        return (35 / size < 10) & (size > 4)

    with settings(spark, {"spark.sql.ansi.enabled": "true"}):
        assert get_flagged_keys(listing, is_large) == ["A-1", "A-3", "B-1"]


def test_python_predicate_error_is_treated_as_no_match(listing):
    exceeds = python_predicate(lambda text, other: int(text) > int(other))
    assert get_flagged_keys(
        listing, lambda cell: exceeds(cell.value, cell.below())
    ) == ["A-3"]


def test_pandas_predicate_isolates_errors_to_invalid_cells(listing):
    exceeds_one = pandas_predicate(lambda sizes: sizes.astype(int) > 1)
    assert get_flagged_keys(listing, lambda cell: exceeds_one(cell.value)) == [
        "A-1",
        "A-3",
        "B-1",
    ]
    rule = CellRule("many", lambda cell: exceeds_one(cell.value), ["Size"])
    assert collect_sorted_rows(
        find_custom_rule_failures(listing, [rule]), "issue_key"
    ) == [("A-2",)]


def test_python_predicate_argument_error_is_treated_as_no_match(listing):
    exceeds_one = python_predicate(lambda size: size > 1)
    assert get_flagged_keys(
        listing, lambda cell: exceeds_one(cell.value.cast("int"))
    ) == ["A-1", "A-3", "B-1"]
    assert get_flagged_keys(
        listing, lambda cell: ~exceeds_one(cell.value.cast("int"))
    ) == ["A-4"]


def test_rule_failures_include_error_message(listing):
    divides_35 = python_predicate(lambda text: 35 % int(text) == 0)
    rules = [
        CellRule("python", lambda cell: divides_35(cell.value), ["Size"]),
        CellRule("spark", lambda cell: cell.value.cast("int") > 1, ["Size"]),
        CellRule(
            "uncovered", lambda cell: cell.value.cast("int") > 1, ["Size"], first_row=3
        ),
    ]
    failures = collect_sorted_rows(
        find_custom_rule_failures(listing, rules), "rule_name", "row_no", "error"
    )
    assert [(name, row_no, error[:15]) for name, row_no, error in failures] == [
        ("python", 2, 'ValueError("inv'),
        ("python", 4, "ZeroDivisionErr"),
        ("spark", 2, "cannot evaluate"),
    ]


def test_invalid_rules_are_distinguished_from_rules_with_no_matches(spark, listing):
    last_cell = {"first_col": 2, "first_row": 4}
    rules = [
        {"rule_no": 1, "test_name": "Equals", "operand": None, **last_cell},
        {"rule_no": 2, "test_name": "longer_than", "operand": " 3", **last_cell},
        {"rule_no": 3, "test_name": "number_above", "operand": "100", "first_col": 2},
        {"rule_no": 4, "test_name": "equals", "operand": "never"},
    ]
    assert collect_sorted_rows(
        find_rule_failures(listing, make_df(spark, "cell_rules", rules))
    ) == [
        ("A", 2, 2, 3, "not_a_number"),
        ("A", 4, 2, 1, "unknown_test"),
        ("A", 4, 2, 2, "bad_operand"),
    ]


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_cells_are_never_hash_partitioned_by_col_no_alone(spark, listing, limit):
    rules_df = make_df(spark, "cell_rules", [(1, "equals", "x")])
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        hits_df = find_rule_hits(listing, rules_df)
        assert ("BroadcastExchange" in get_query_plan(hits_df)) == (limit != "0")
        assert not re.search(
            r"hashpartitioning\(col_no#\d+, \d+\)", get_query_plan(hits_df)
        )
        assert collect_sorted_rows(hits_df, "issue_key") == [("A-2",)]


def test_adjacent_cell_lookups_are_partitioned_by_project(listing):
    assert get_flagged_keys(listing, lambda cell: cell.above("ID").isNull()) == [
        "A-1",
        "B-1",
    ]


def test_rule_respects_row_range_and_defaults_to_all_headings(listing):
    keys_in_range = get_flagged_keys(
        listing, lambda cell: cell.value != "", first_row=2, last_row=3
    )
    assert keys_in_range == ["A-2", "A-3"]
    hits_df = find_custom_rule_hits(
        listing, [CellRule("any", lambda cell: cell["ID"] == "B-1")]
    )
    assert collect_sorted_rows(hits_df, "heading") == [("ID",), ("Size",)]


def test_cell_is_counted_for_every_matching_rule(spark, ten_issues):
    rules = [(1, "equals", "OPS-1"), (2, "contains", "S-1"), (3, "number_above", "x")]
    counts_df = count_rule_hits(
        ten_issues.issues, make_df(spark, "cell_rules", rules), ten_issues.admitted
    )
    ops_counts_df = counts_df.where("project = 'OPS'")
    assert collect_sorted_rows(ops_counts_df, "rule_no", "n_cells") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_hits_are_saved_without_rewriting_listing(spark, listing, tmp_path):
    run = Run.start(spark, str(tmp_path), RUN_TIME)
    run.save("all", listing)
    run.finish()
    mtimes_before = get_file_mtimes(tmp_path)
    rules_df = make_df(spark, "cell_rules", [(1, "number_above", "6.5")])
    hits_df = flag_saved_listing(Run(spark, run.path), rules_df)
    assert collect_sorted_rows(hits_df, "issue_key", "col_no") == [
        ("A-3", 2),
        ("B-1", 2),
    ]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
