"""Tests for approximate aggregates and sampling against exact results computed in plain Python."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuemill.operators import backlog, people
from issuemill.queries import analytics
from issuemill.queries.sql import get_duckdb_sql
from tests.builders import RUN_TIME, make_df, issue
from tests.support import collect_sorted_rows, run_duckdb

VALID_DATE = "2023-05-01T00:00:00.000+0000"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_nested_value(value, *keys):
    for key in keys:
        value = value and value[key]
    return value


def parse_utc(text):
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    if re.fullmatch(r".{23}[+-]\d{4}", text) and abs(
        timestamp.utcoffset()
    ) <= timedelta(hours=18):
        return timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return None


def load_stored_issues(data_dir):
    open_seqs = set(
        run_duckdb(get_duckdb_sql("filter_open"), data_dir)["seq"].to_pylist()
    )
    rows = pq.read_table(f"{data_dir}/issues.parquet").sort_by("seq").to_pylist()
    return [{**row, "is_open": row["seq"] in open_seqs} for row in rows]


def test_participant_estimates_are_within_five_percent(spark, data_dir):
    participants = defaultdict(set)
    for row in load_stored_issues(data_dir):
        fields, project = row["fields"], row["project"]
        comments = get_nested_value(fields, "comment", "comments") or []
        events = [
            (get_nested_value(fields, "reporter"), get_nested_value(fields, "created"))
        ]
        for person, raw_timestamp in events + [
            (get_nested_value(c, "author"), get_nested_value(c, "updated"))
            for c in comments
        ]:
            if get_nested_value(person, "displayName") is not None and (
                timestamp := parse_utc(raw_timestamp)
            ):
                month = f"{timestamp:%Y-%m}"
                for group in (
                    (0, project, month),
                    (1, project, "*"),
                    (2, "*", month),
                    (3, "*", "*"),
                ):
                    participants[group].add(person["displayName"])

    estimates = collect_sorted_rows(analytics.approx_participants(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(participants)
    for *group, estimate in estimates:
        exact = len(participants[tuple(group)])
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    single_issue_df = make_df(
        spark, "issues", [issue(1, "A-1", reporter="", created=VALID_DATE)]
    )
    many_reporters_df = single_issue_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    ).withColumn(
        "fields",
        F.col("fields").withField("reporter.displayName", F.col("n").cast("string")),
    )
    sketches_df = people.build_participant_sketches(many_reporters_df)
    assert len(sketches_df.first().sketch) < 17_000
    estimate = people.estimate_participants(sketches_df).first().n_people
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_age_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    ages = defaultdict(list)
    for row in load_stored_issues(data_dir):
        if row["is_open"] and (created := parse_utc(row["fields"]["created"])):
            for group in (False, row["project"]), (True, "*"):
                ages[group].append(max((RUN_TIME - created).days, 0))

    estimates = collect_sorted_rows(analytics.approx_age_percentiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(ages[group])) for group in ages
    )
    for is_total, project, n, *estimated_ages in estimates:
        sorted_ages = sorted(ages[is_total, project])
        for percentile, estimate in zip((50, 90, 99), estimated_ages):
            low, high = (
                sorted_ages[math.ceil((percentile + offset) * n / 100) - 1]
                for offset in (-1, 1)
            )
            assert low <= estimate <= high


def test_sample_is_uniform_with_exact_size_per_stratum(spark, data_dir):
    strata = defaultdict(list)
    latest_by_key = {row["issue_key"]: row for row in load_stored_issues(data_dir)}
    for row in sorted(latest_by_key.values(), key=lambda row: row["seq"]):
        if row["is_open"]:
            priority = get_nested_value(row["fields"], "priority", "name") or ""
            strata[row["project"], priority].append(row["issue_key"])

    sample = collect_sorted_rows(analytics.review_sample(spark, data_dir))
    expected = [
        (*stratum, n + 1)
        for stratum, keys in strata.items()
        for n in range(min(5, len(keys)))
    ]
    assert [row[:3] for row in sample] == sorted(expected)
    assert len({row[3] for row in sample}) == len(sample)
    assert all(
        row[3] in strata[row[:2]] and row[4] == len(strata[row[:2]]) for row in sample
    )
    centered_ranks = [
        (strata[row[:2]].index(row[3]) + 0.5) / row[4] - 0.5
        for row in sample
        if row[4] > 5
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    issues_df = make_df(spark, "issues", [issue(n, f"A-{n}") for n in range(200)])
    baseline = collect_sorted_rows(backlog.stratified_sample(issues_df, size=3, seed=1))
    assert len(baseline) == 3
    assert (
        collect_sorted_rows(
            backlog.stratified_sample(issues_df.repartition(7), size=3, seed=1)
        )
        == baseline
    )
    assert (
        collect_sorted_rows(backlog.stratified_sample(issues_df, size=3, seed=2))
        != baseline
    )
