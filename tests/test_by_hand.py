"""Query tests on small synthetic inputs with hand-computed results: ties, nulls and boundaries."""

from datetime import date, timedelta

import pytest

from issuemill.queries import get_available_queries
from tests.builders import (
    MARCH,
    comment,
    issue,
    page,
    make_page_body,
    update,
    write_tracker,
)
from tests.support import collect_sorted_rows

P1, P2 = "P1 V. High", "P2 High"


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            get_available_queries()[query_name](
                spark, write_tracker(tmp_path / query_name, tables)
            )
        )

    return run_query


def january_timestamp(day, time="12:00:00.000", offset="+0000"):
    """Return a January 2024 timestamp string. The 1st, 8th, 15th, 22nd and 29th are Mondays."""
    return f"2024-01-{day:02}T{time}{offset}"


def at_minute(minutes):
    return MARCH + timedelta(minutes=minutes)


def test_weekly_intake_starts_weeks_on_monday_utc_and_includes_empty_weeks(answer):
    issues = [
        issue(1, "A-1", created=january_timestamp(8, "00:59:59.999", "+0100")),
        issue(
            2,
            "A-2",
            created=january_timestamp(7, "23:00:00.000", "-0100"),
            resolution="Fixed",
        ),
        issue(
            3,
            "A-3",
            created=january_timestamp(9),
            updated=january_timestamp(2),
            resolution="Fixed",
        ),
        issue(4, "A-4", created=january_timestamp(29)),
        issue(
            5,
            "A-4",
            created=january_timestamp(1),
            updated=january_timestamp(22),
            resolution="Fixed",
        ),
        issue(6, "A-5", created=january_timestamp(32)),
    ]
    assert answer("weekly_intake", issues=issues) == [
        ("A", date(2024, 1, 1), 2, 0, 2),
        ("A", date(2024, 1, 8), 2, 1, 3),
        ("A", date(2024, 1, 15), 0, 0, 3),
        ("A", date(2024, 1, 22), 0, 1, 2),
    ]


def test_forecast_includes_empty_weeks_and_is_clamped_at_zero(answer):
    created_days = {
        "A-1": 8,
        "A-2": 9,
        "A-3": 15,
        "A-4": 29,
        "B-1": 28,
        "C-1": 15,
        "C-2": 22,
        "C-3": 23,
    }
    issues = [
        issue(n, key, created=january_timestamp(day))
        for n, (key, day) in enumerate(created_days.items())
    ]
    rows = answer("forecast_weekly_intake", issues=issues)
    assert [(row[2], round(row[3], 9)) for row in rows[::4]] == [
        (3, -1),
        (1, 0),
        (2, 1),
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [0, 0, 0, 0, 1, 1, 1, 1, 3, 4, 5, 6]
    )


def test_first_response_is_earliest_comment_by_non_reporter(answer):
    def make_issue(seq, reporter, *replies):
        comments = [
            comment(author, "", january_timestamp(day, f"12:00:00.{ms:03}"))
            for author, day, ms in replies
        ]
        return issue(
            seq,
            f"A-{seq}",
            created=january_timestamp(2),
            reporter=reporter,
            comments=comments,
        )

    issues = [
        make_issue(
            1, "Kim", ("Kim", 2, 1), ("Sam", 2, 9), ("Sam", 2, 5), ("Sam", 1, 0)
        ),
        make_issue(2, None, ("Kim", 2, 0)),
        make_issue(3, "Kim", (None, 2, 1)),
    ]
    assert answer("first_response_times", issues=issues) == [("A", "", 3, 2, 0, 5)]


def test_sprint_summary_counts_issue_once_per_sprint(answer):
    sprint_one = "[name=One,id=1]"
    sprint_two = "[id=2,name=Two]"
    issues = [
        issue(
            1,
            "A-1",
            sprints=[None, sprint_one, sprint_two, sprint_one],
            resolution="Fixed",
        ),
        issue(2, "A-2", sprints=[sprint_one, sprint_two, "nameless"]),
    ]
    expected = [("A", "One", 2, 2, 1, 1, 0), ("A", "Two", 2, 0, 1, 0, 1)]
    assert answer("sprint_summary", issues=issues) == expected


def test_unlisted_values_are_matched_ignoring_case_and_surrounding_spaces(answer):
    issues = [
        issue(2, "A-1", status=" failed"),
        issue(1, "A-2", status=" failed"),
        issue(3, "A-3", status="Closed", resolution="Fixed"),
        issue(4, "A-4", status="Failed", priority="p2 high "),
        issue(5, "A-5", status="Failed"),
    ]
    assert answer("unlisted_values", issues=issues) == [
        ("A", "priority", "", 1, "A-5", None),
        ("A", "priority", "p2 high ", 1, "A-4", P2),
        ("A", "status", " failed", 2, "A-2", "Failed"),
    ]


def test_quality_audit_reports_each_violation(answer):
    dates = {
        "created": january_timestamp(2),
        "updated": january_timestamp(2, "13:00:00.000", "+0100"),
    }
    comments = [
        comment("Kim", "a", january_timestamp(5)),
        comment(None, "b", january_timestamp(4)),
    ]
    issues = [
        (1, "A", "A-1", None),
        issue(2, "A-1", summary="a\tb", sprints=["name=x", None], **dates),
        issue(
            3,
            "A-3",
            created="",
            status="Failed",
            resolution="Fixed",
            description="\x0b",
        ),
        issue(
            4,
            "A-4",
            created=january_timestamp(3),
            updated=january_timestamp(2),
            sprints=[None],
            comments=comments,
        ),
    ]
    assert [row[:2] for row in answer("issue_quality_audit", issues=issues)] == [
        (1, "no_fields"),
        (1, "superseded"),
        (3, "bad_created"),
        (3, "bad_updated"),
        (3, "open_but_resolved"),
        (3, "unwritable_text"),
        (4, "blank_latest_comment"),
        (4, "last_comment_not_newest"),
        (4, "nameless_sprint"),
        (4, "updated_before_created"),
    ]


HISTORY_TABLES = {
    "issues": [
        issue(1, "A-1", status="Closed"),
        issue(2, "A-1", status="Failed"),
        issue(3, "A-2", status="Failed", assignee="Kim"),
    ],
    "issue_updates": [
        update(3, "A-1", 60, status="In Test"),
        *[update(2, "A-1", 60)] * 2,
        update(4, "A-1", 90, deleted=True),
        update(1, "A-1", 240, status="Failed", priority=P1),
        update(5, "A-2", 24 * 60, deleted=True),
        update(6, "A-3", -1, status="Failed"),
    ],
    "projects": [("A", "A")],
}


def test_compare_runs_ignores_intermediate_versions(answer):
    assert answer("compare_runs", **HISTORY_TABLES) == [
        ("A-1", "A", "changed", "Failed", "Failed", None, P1, None, None),
        ("A-2", "A", "deleted", "Failed", None, None, None, "Kim", None),
        ("A-3", "A", "new", None, "Failed", None, None, None, None),
    ]


def test_change_log_skips_deletions_and_initial_versions(answer):
    assert answer("field_change_log", **HISTORY_TABLES) == [
        (1, "priority", "A-1", at_minute(240), None, P1),
        (1, "status", "A-1", at_minute(240), "In Test", "Failed"),
        (2, "status", "A-1", at_minute(60), "Failed", None),
        (3, "status", "A-1", at_minute(60), None, "In Test"),
    ]


def test_status_history_closes_period_on_delete_and_keeps_zero_length_periods(answer):
    assert answer("status_history", **HISTORY_TABLES) == [
        ("A-1", 1, "A", "Failed", None, at_minute(60), 1),
        ("A-1", 2, "A", None, at_minute(60), at_minute(60), 1),
        ("A-1", 3, "A", "In Test", at_minute(60), at_minute(90), 1),
        ("A-1", 4, "A", "Failed", at_minute(240), None, 1),
        ("A-2", 1, "A", "Failed", None, at_minute(24 * 60), 1),
        ("A-3", 1, "A", "Failed", at_minute(-1), None, 1),
    ]


def test_status_duration_is_null_when_period_predates_updates(answer):
    assert answer("status_transitions", **HISTORY_TABLES) == [
        ("A", "", "In Test", 1, 1, 1, 0.0),
        ("A", "Failed", "", 1, 1, 0, None),
        ("A", "In Test", "Failed", 1, 1, 1, 3.0),
    ]


def test_daily_backlog_rolls_over_at_midnight(answer):
    daily_rows = answer("daily_open_backlog", **HISTORY_TABLES)
    assert [row[2:] for row in daily_rows] == [(2, 0, 1)] * 28 + [
        (3, 0, 2),
        (3, 1, 2),
    ] + [(2, 1, 2)] * 30


def test_missing_ranges_use_latest_total(answer):
    pages = [
        page(1, make_page_body([{}] * 2, 8)),
        page(2, make_page_body([{}] * 4, 9), start_at=2),
        page(3, make_page_body([{}], 9), start_at=3),
        page(4, make_page_body([{}], 9), start_at=7),
        page(5, None, start_at=7, http_status=503),
        page(6, "<html>", fetch_id=2),
        page(7, make_page_body([], 0), fetch_id=3),
    ]
    assert answer("plan_fetch_restart", search_pages=pages) == [
        (1, "ALPHA", 0, 2, 9),
        (1, "ALPHA", 6, 7, 9),
        (1, "ALPHA", 8, 9, 9),
        (2, "ALPHA", 0, None, None),
    ]


def mapping(mapping_id, heading, path, transform=None):
    columns = {"heading": heading, "field_path": path, "transform_name": transform}
    return {
        "mapping_id": mapping_id,
        "project": "ALPHA",
        "source_field": "team",
        **columns,
    }


ELEMENTS = [
    {"fields": {"team": {"value": "b"}, "Team": None}},
    {"fields": {"team": "a"}},
    7,
]
RAW_TABLES = {
    "search_pages": [page(1, make_page_body(ELEMENTS, 3))],
    "field_mappings": [
        mapping(1, "Team", "fields.team.value"),
        mapping(2, "TEAM", "fields.Team"),
        mapping(3, " ", "fields.team.name", "Date fix"),
        mapping(4, "Seq", "fields..team"),
    ],
}


def test_mappings_are_validated_statically_and_against_fetched_pages(answer):
    assert [row[:2] for row in answer("validate_mappings", **RAW_TABLES)] == [
        (2, "not_fetched"),
        (2, "repeated_heading"),
        (3, "blank_heading"),
        (3, "never_found"),
        (3, "unknown_transform"),
        (4, "bad_path"),
        (4, "reserved_heading"),
    ]


def test_field_discovery_is_case_sensitive_and_reports_json_types(answer):
    assert answer("discover_custom_fields", **RAW_TABLES) == [
        ("ALPHA", "Team", 3, 1, 1, "", None, False),
        ("ALPHA", "team", 3, 2, 0, "object,string", "a", True),
    ]


def test_tied_workloads_have_same_rank(answer):
    assignments = [
        ("B-1", "Kim", P2),
        ("A-1", "Kim", P1),
        ("A-2", None, None),
        ("A-3", "", None),
    ]
    issues = [
        issue(n, key, status="Failed", assignee=assignee, priority=priority)
        for n, (key, assignee, priority) in enumerate(
            [*assignments, ("A-4", "kim", None)]
        )
    ]
    assert answer(
        "assignee_workload", issues=[*issues, issue(9, "A-9", assignee="Kim")]
    ) == [
        ("", 2, 1, 0, "A", 0.4, 1),
        ("Kim", 2, 2, 2, "A", 0.4, 1),
        ("kim", 1, 1, 0, "A", 0.2, 3),
    ]


def test_component_names_are_not_split_on_commas(answer):
    component_lists = [["UI", "db", "UI"], ["API,UI", "UI"], [None, ""]]
    issues = [
        issue(n, "A-1", components=names, status="Failed")
        for n, names in enumerate(component_lists)
    ]
    assert answer("single_component_counts", issues=[*issues, issue(9, "A-9")]) == [
        ("A", "", 2, 1, 0, None),
        ("A", "API,UI", 1, 1, 1, "UI"),
        ("A", "UI", 2, 2, 2, "API,UI"),
        ("A", "db", 1, 1, 1, "UI"),
    ]
