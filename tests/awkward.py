"""Generate a small tracker dataset in which nearly every value is an edge case.

All data is synthetic, including the corrupted texts and response bodies. One hot key holds a third
of the rows of each table, keys move between projects, timestamps tie and fall into a
daylight-saving gap, and any JSON value may have the wrong type.
"""

from __future__ import annotations

import copy
import json
import re
from datetime import datetime, timedelta
from itertools import count
from random import Random
from typing import Any

from issuemill.functions.fields import PRIORITIES
from tests.builders import Row, comment, make_issue_fields, page

PROJECTS = ["ALPHA", "ALPHA", "ALPHA", "BETA", "OPS", "HIDDEN", "007", "a/b=c %", ""]
KEYS = [
    *(f"ALPHA-{n}" for n in range(1, 45)),
    *(f"OPS-{n}" for n in range(1, 25)),
    "odd_key",
    "",
]
STATUSES = [
    "New Bug",
    "New Bug",
    "In Test",
    "Failed",
    "Triage",
    "Closed",
    " new bug",
    "",
    None,
]
PEOPLE = [
    "Ana",
    "Ana",
    "ana",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "Bell\x07",
    "",
    None,
]
# These two symbols sort in opposite orders by code point and by UTF-16 code unit.
SYMBOLS = ["\N{HALFWIDTH WHITE CIRCLE}", "\N{BUG}"]
COMPONENTS = ["API", "UI", "API", "UI", "db", "Forms, Maps", *SYMBOLS, "", None]
TEXTS = [
    "It crashes",
    'say "hi", \\ then \\"',
    "one\ntwo\r\nthree\rfour\n",
    "\r",
    "  padded  ",
    "#note",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "NULL",
    "404",
    "2.000000000000000001",
    "3\n",
    "nul\x00",
    "café \N{BUG} \N{LINE SEPARATOR}",
    '""',
    "",
    None,
]
DATES = [
    "2023-05-30T19:45:53.082-0800",
    "2023-05-31T03:45:53.082+0000",
    "2023-12-31T23:59:59.999-1800",
    "2024-01-02T09:30:00.000+0000",
    "2024-01-02T09:30:00.001+0000",
    "2024-01-29T00:30:00.000+0100",
    "2024-03-10T02:30:00.000+0000",
    "2023-03-12T02:30:00.000+0000",
    "1969-12-28T23:00:00.000+0000",
    "2023-02-29T10:00:00.000+0000",
    "2023-05-30T24:00:00.000+0000",
    "2023-05-30T10:00:00.000+1801",
    "2023-05-30T10:00:00.000+0000\n",
    "2023-06-14T08:12:45Z",
    "bad",
    "",
    None,
]
SPRINTS = [
    "S[id=4,name=One,x=1]",
    "S[name=Red, Blue,x]",
    "S[name=Tail]",
    "S[name=",
    "S@9[id=4,x]",
]
PATHS = [
    "key",
    "key.more",
    "fields",
    "summary",
    "fields..name",
    "fields.summary",
    "fields.Summary",
    "fields.created",
    "fields.created.day",
    "fields.status",
    "fields.status.name",
    "fields.status.other",
    "fields.components",
    "fields.customfield_10003",
    "fields.comment.comments",
    "fields.customfield_12001",
    "fields.customfield_13005.child.value",
]
JSON_EDGE_CASES = [
    None,
    3,
    0.5,
    1e21,
    2.5e-7,
    100.0,
    True,
    "3",
    "S2",
    "",
    [],
    {},
    [1],
    {"x": 1},
]


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def some(self, factory: Any, max_size: int = 3) -> list | None:
        size = self.random.randint(-1, max_size)
        return None if size < 0 else [factory() for _ in range(size)]

    def rarely_none(self, value: Any) -> Any:
        return None if self.random.random() < 0.06 else value

    def key(self) -> str:
        return "ALPHA-1" if self.random.random() < 1 / 3 else self.pick(KEYS)

    def time(self) -> datetime:
        base_times = [
            (1, 31, 23),
            (2, 1, 9),
            (2, 29, 23),
            (3, 10, 1),
            (3, 10, 2),
            (3, 31, 23),
        ]
        offset = timedelta(
            minutes=10 * self.random.randrange(9), microseconds=self.pick([0, 0, 1])
        )
        return datetime(2024, *self.pick(base_times)) + offset

    def prose(self) -> str | None:
        prefix = self.pick(
            ["Blocked by ", "Duplicate of ", "Duplicate of Duplicate of ", "fix_", ""]
        )
        mention = f"{prefix}{self.pick([*KEYS, 'GONE-1', 'UTF-8'])}{self.pick(['', '.', '. ', 'b'])}"
        return self.pick([mention, self.pick(TEXTS)])

    def comment(self) -> Row | None:
        repeated = comment("Ana", "again", DATES[0])
        randomized = comment(self.pick(PEOPLE), self.prose(), self.pick(DATES))
        return self.rarely_none(
            self.pick(
                [repeated, randomized, randomized, {**randomized, "author": None}]
            )
        )

    def fields(self) -> Row | None:
        pick = self.pick
        values = make_issue_fields(
            summary=pick(TEXTS),
            description=self.prose(),
            issue_type=pick(["Bug", "Task", None]),
            status=pick(STATUSES),
            priority=pick(
                [*PRIORITIES, PRIORITIES[0], PRIORITIES[0], "p2 high ", "", None]
            ),
            resolution=pick(["Duplicate", "Duplicate", "Fixed", None, None]),
            assignee=pick(PEOPLE),
            reporter=pick(PEOPLE),
            created=pick(DATES[:9] + DATES),
            updated=pick(DATES),
            components=self.some(lambda: pick(COMPONENTS)),
            sprints=self.some(lambda: pick([*SPRINTS, "", None])),
            bug_type=pick(["Defect", None]),
            environment=pick(["Live", "*", "", None]),
            severity=pick(["S1", "S2", "S3", "S12", "S1\n", None]),
            comments=self.some(self.comment, 4),
        )
        return self.rarely_none(
            {name: self.rarely_none(value) for name, value in values.items()}
        )

    def loosened(self, value: Any) -> Any:
        if self.random.random() < 0.08:
            return copy.deepcopy(self.pick(JSON_EDGE_CASES))
        if isinstance(value, dict):
            return {
                k: self.loosened(v)
                for k, v in value.items()
                if self.random.random() > 0.05
            }
        return (
            [self.loosened(entry) for entry in value]
            if isinstance(value, list)
            else value
        )

    def element(self) -> Any:
        custom_fields = {
            "customfield_12001": self.pick(JSON_EDGE_CASES),
            "customfield_13005": {"value": "Day", "child": {"value": self.pick(TEXTS)}},
        }
        return self.loosened(
            {"key": self.key(), "fields": {**(self.fields() or {}), **custom_fields}}
        )

    def answer(self, size: int, total: int) -> Row:
        payload = {
            "maxResults": self.pick([2, 1000, "2", None]),
            "total": total,
            "issues": [self.element() for _ in range(size)],
        }
        json_options = {
            "ensure_ascii": self.pick([True, False]),
            "indent": self.pick([None, 1]),
        }
        return {"body": json.dumps(payload, **json_options)}

    def failure(self, valid_body: str) -> Row:
        malformed = [
            valid_body[:-1],
            valid_body + " x",
            valid_body + "]",
            valid_body + ",1",
            "",
            None,
        ]
        wrong_schema = [
            "null",
            "[]",
            '{"total": "3", "issues": []}',
            '{"total": 3.0, "issues": []}',
        ]
        http_errors = [
            {"http_status": status, "body": valid_body} for status in (None, 503)
        ]
        return self.pick(
            [*({"body": body} for body in malformed + wrong_schema), *http_errors]
        )

    def pages(self) -> list[Row]:
        rows, page_ids = [], count(1)
        for fetch_no in range(45):
            fetch = {"fetch_id": fetch_no // 2, "project": PROJECTS[2 + fetch_no % 7]}
            is_large = fetch_no in (0, 7)
            total = 40 if is_large else self.random.randrange(7)
            size = self.pick([1, 2, 3])
            for start in range(0, max(total, 1), size):
                faults = ["lost", "shifted", "short", "total"]
                fault = self.pick([None] * 14 + faults) if fetch_no else None
                n_issues = max(min(size, total - start) - (fault == "short"), 0)
                success = self.answer(
                    n_issues, total + (fault == "total") * self.pick([-2, 1])
                )
                other_attempts = [
                    self.failure(success["body"]),
                    self.answer(n_issues, total),
                ]
                responses = [
                    success,
                    *self.random.sample(other_attempts, self.pick([0, 0, 1, 2])),
                ]
                self.random.shuffle(responses)
                offset = start + (fault == "shifted") * self.pick([-1, 1, 9])
                for response in other_attempts[:1] if fault == "lost" else responses:
                    columns = {
                        **fetch,
                        **response,
                        "fetched_at": self.time(),
                        "start_at": offset,
                    }
                    rows.append(page(next(page_ids), **columns))
        return self.with_copies(rows)

    def retries(self, pages: list[Row]) -> list[Row]:
        """Generate retry responses for each offset of each fetch, most with its last reported total."""
        totals = {(row["fetch_id"], row["project"]): 3 for row in pages}
        for row in sorted(pages, key=lambda row: row["page_id"]):
            if total_match := re.search(r'"total": (\d+),', row["body"] or ""):
                totals[row["fetch_id"], row["project"]] = int(total_match[1])
        rows, page_ids = [], count(1)
        for (fetch_id, project), total in totals.items():
            for start in [*range(total + 1), 0]:
                success = self.answer(
                    self.pick([0, 1, 1, 1, 2, 3]), total + self.pick([0] * 9 + [1])
                )
                response = self.pick([success] * 8 + [self.failure(success["body"])])
                request = {"fetch_id": fetch_id, "project": project, "start_at": start}
                rows.append(page(next(page_ids), **request, **response))
        return self.with_copies(rows)

    def responses(self) -> list[tuple]:
        """Generate single-issue responses: valid, wrong key, missing project, malformed or failed."""
        rows = []
        for response_id in self.random.sample(range(1000), 160):
            key = self.key()
            extra = {
                "project": {"key": self.pick(PROJECTS)},
                "a.b": 2**63,
                "A.b": self.pick(TEXTS),
            }
            fields = {**(self.fields() or {}), **extra, **dict.fromkeys(SYMBOLS, 1e21)}
            body_key = self.pick([key] * 9 + KEYS[:1])
            body = json.dumps(self.loosened({"key": body_key, "fields": fields}))
            failures = [
                (200, body[:-1]),
                (200, "<html>"),
                (404, "{}"),
                (403, body),
                (None, None),
            ]
            rows.append(
                (
                    response_id,
                    key,
                    self.time(),
                    *self.pick([(200, body)] * 9 + failures),
                )
            )
        return self.with_copies(rows)

    def with_copies(self, rows: list) -> list:
        rows = [*rows, *self.random.sample(rows, len(rows) // 10), *[rows[0]] * 12]
        return self.random.sample(rows, len(rows))

    def issues(self) -> list[tuple]:
        seq_numbers = [*self.random.sample(range(-50, 400), 178), -(2**63), 2**63 - 1]
        shared_fields = self.fields()
        return [
            (
                seq,
                self.pick(PROJECTS),
                self.key(),
                self.pick([shared_fields, *[self.fields()] * 7]),
            )
            for seq in seq_numbers
        ]

    def updates(self) -> list[tuple]:
        rows = []
        for update_id in self.random.sample(range(1000), 200):
            key = self.pick([*[self.key()] * 9, "NEW-1"])
            is_deleted = self.random.random() < 0.15
            timestamps = self.time(), self.time()
            fields = None if is_deleted else self.fields()
            rows.append(
                (update_id, self.pick(PROJECTS), key, *timestamps, is_deleted, fields)
            )
        return self.with_copies(rows)

    def mappings(self) -> list[tuple]:
        headings = [
            "Title",
            "title",
            "Seq",
            " ",
            "",
            "Sev.",
            "a`b",
            "Owner",
            "Due",
            "Area",
        ]
        transforms = [
            None,
            "date fix",
            "name concat",
            "latest comment",
            "sprint name",
            "Date Fix",
        ]
        sources = ["summary", "status", "components", "key"]
        path_transforms = [
            (path, name) for path in PATHS for name in self.random.sample(transforms, 4)
        ]
        return [
            (n, *map(self.pick, ([*PROJECTS[:4], "UNUSED"], headings, sources)), *pair)
            for n, pair in enumerate(path_transforms)
        ]

    def cell_rules(self) -> list[tuple]:
        operators = ["equals", "contains", "longer_than", "number_above", "sounds_like"]
        operands = ["", "2", "-1.5", "404", "é", "1e1", None]
        limits = [None, None, None, 0, 2, 9, 40]
        pairs = [(operator, operand) for operator in operators for operand in operands]
        return [
            (n, *pair, *self.random.choices(limits, k=4))
            for n, pair in enumerate(pairs)
        ]

    def tables(self) -> dict[str, list]:
        requested = [
            "OPS",
            "ALPHA",
            "HIDDEN",
            "alpha",
            "BETA",
            "OPS",
            "IDLE",
            "007",
            "a/b=c %",
            "",
        ]
        visible = ["ALPHA", "BETA", "OPS", "IDLE", "UNASKED", "007", "a/b=c %", ""]
        return {
            "issues": self.issues(),
            "issue_updates": self.updates(),
            "search_pages": (pages := self.pages()),
            "current_threads": [
                (
                    n,
                    self.pick([*[self.key()] * 9, "NEW-1"]),
                    self.time(),
                    self.some(self.comment),
                )
                for n in range(90)
            ],
            "issue_lookups": [
                (n, self.pick([*[self.key()] * 4, None, " OPS-1"]), self.time(), fresh)
                for n, fresh in enumerate([True, False, None] * 35)
            ],
            "projects": [(code, f'Name "{code[:1]}" ') for code in visible],
            "report_requests": [(7 * n % 11, code) for n, code in enumerate(requested)],
            "status_overrides": [
                ("OPS", "Triage"),
                ("OPS", "Triage"),
                ("OPS", ""),
                ("GONE", "x"),
            ],
            "field_mappings": self.mappings(),
            "cell_rules": self.cell_rules(),
            "retry_pages": self.retries(pages),
            "issue_responses": self.responses(),
        }
