from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from issuemill.operators.groups import SLICE_ROWS_SETTING
from issuemill.queries import streams
from issuemill.queries.sql import get_duckdb_sql, list_sql_queries
from issuemill.schemas import TABLE_SCHEMAS
from issuemill.sources.arrivals import read_file_stream, replayed
from issuemill.sources.tracker import Tracker
from issuemill.storage.tables import (
    BUCKET_ROWS_SETTING,
    BucketedMergeTable,
    VersionedTable,
)
from issuemill.streaming.activity import EditBursts, HourlyActivity
from issuemill.streaming.open_issues import (
    EscalationAlerts,
    OpenListing,
    PriorityCounts,
)
from issuemill.streaming.pages import PageIngest
from issuemill.streaming.threads import NewComments
from tests.builders import (
    MARCH,
    make_arrow_table,
    comment,
    make_df,
    issue,
    page,
    make_page_body,
    update,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    count_stored_rows,
    settings,
)

URGENT_FIELDS = {"status": "Failed", "priority": "P1 V. High"}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a table's input directory and returns its file stream."""
    file_counter = count()

    def write_input_file(table, rows):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        return read_file_stream(
            spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
        )

    return write_input_file


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    "name", [name for name in list_sql_queries() if name.startswith("stream_")]
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, deliver, folder, monkeypatch, name
):
    input_streams = {}
    original_commit = VersionedTable.commit

    def replay_out_of_order(tracker, table):
        if table not in input_streams:
            rows = pq.read_table(tracker.path(table)).to_pylist()
            Random(name).shuffle(rows)
            input_streams[table] = [
                deliver(table, rows[offset::2]) for offset in range(2)
            ][-1]
        return input_streams[table]

    def fail_after_commit(table, base, datasets, batch_id=None):
        original_commit(table, base, datasets, batch_id)
        if batch_id == 1:
            raise InterruptedError

    monkeypatch.setattr(streams, "replayed", replay_out_of_order)
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: folder)
    query = getattr(streams, name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupt"
    ):
        patch.setattr(VersionedTable, "commit", fail_after_commit)
        query(spark, awkward_dir)
    assert_matches_sql(query(spark, awkward_dir), get_duckdb_sql(name), awkward_dir)


@pytest.mark.parametrize("name", ["counts", "alerts", "comments"])
def test_single_key_batch_prunes_state_buckets(
    spark, ten_issues, deliver, folder, monkeypatch, name
):
    rows = [
        issue(n, f"ALPHA-{n}", comments=[comment("Kim", "old")]) for n in range(1000)
    ]
    issues_df = make_df(spark, "issues", rows)
    statuses = ten_issues.open_statuses
    scanned_counts = []
    original_buckets_of = BucketedMergeTable.buckets_of

    def spy_buckets_of(table, batch):
        scanned_counts.append(count_scanned_rows(original_buckets_of(table, batch)))
        return original_buckets_of(table, batch)

    monkeypatch.setattr(BucketedMergeTable, "buckets_of", spy_buckets_of)
    updates_stream = deliver(
        "issue_updates", [update(1, "ALPHA-7", 0, **URGENT_FIELDS)]
    )
    thread = [comment("Kim", "old"), comment("Kim", "new")]
    threads_stream = deliver("current_threads", [(1, "ALPHA-7", MARCH, thread)])
    with settings(spark, {BUCKET_ROWS_SETTING: "100"}):
        if name == "counts":
            job = PriorityCounts(folder, issues_df, ten_issues.admitted, statuses)
            result_df = job.catch_up(updates_stream).filter("n > 0")
        elif name == "alerts":
            result_df = EscalationAlerts(folder, issues_df, statuses).catch_up(
                updates_stream
            )
        else:
            result_df = NewComments(folder, issues_df).catch_up(threads_stream)
    assert result_df.count() == 1 and 0 < sum(scanned_counts) < 100


def test_late_update_merges_two_bursts(spark, deliver, folder):
    def run_bursts_job(*updates):
        job = EditBursts(spark, folder, gap=timedelta(minutes=10))
        bursts_df = job.catch_up(deliver("issue_updates", updates))
        return collect_sorted_rows(bursts_df, "n_updates", "last_update_id")

    assert run_bursts_job(update(1, "A-1", 0), update(2, "A-1", 20)) == [(1, 1), (1, 2)]
    assert run_bursts_job(update(3, "A-1", 10), update(2, "A-1", 20)) == [(3, 2)]


@pytest.mark.parametrize("slice_rows", ["25000", "2"])
def test_batch_writes_only_changed_bursts(spark, deliver, tmp_path, slice_rows):
    job = EditBursts(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver("issue_updates", [update(n, "A-1", 60 * n) for n in range(10)])
    )
    # These extend the first burst backwards, merge two middle bursts, and tie with the last one's start.
    late_updates = [
        update(10, "A-1", -5),
        update(11, "A-1", 270),
        update(-1, "A-1", 540),
    ]
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        bursts_df = job.catch_up(deliver("issue_updates", late_updates))
    unchanged = [(n, 1) for n in (1, 2, 3, 6, 7, 8)]
    expected = sorted([(0, 2), (5, 3), (9, 2), *unchanged])
    assert collect_sorted_rows(bursts_df, "last_update_id", "n_updates") == expected
    assert count_stored_rows(tmp_path / "job" / "bursts") == 10 + 3 + 2


def test_bursts_handle_duplicates_null_keys_and_null_timestamps(spark, deliver, folder):
    null_key_update = update(1, "A-1", 0) | {"issue_key": None}
    null_time_update = update(2, "A-1", 0) | {"changed_at": None}
    job = EditBursts(spark, folder)
    valid_update = update(3, "A-1", 10)
    job.catch_up(
        deliver(
            "issue_updates",
            [null_key_update, null_time_update, valid_update, valid_update],
        )
    )
    job.catch_up(deliver("issue_updates", []))
    bursts_df = job.catch_up(
        deliver(
            "issue_updates", [null_key_update, valid_update, update(4, "A-1", 0, True)]
        )
    )
    assert collect_sorted_rows(
        bursts_df, "issue_key", "started_at", "n_updates", "last_update_id"
    ) == [
        (None, MARCH, 1, 1),
        ("A-1", None, 1, 2),
        ("A-1", MARCH, 2, 3),
    ]


def test_late_update_retracts_alert(ten_issues, deliver, folder):
    def run_alerts_job(*updates):
        job = EscalationAlerts(folder, ten_issues.issues, ten_issues.open_statuses)
        return collect_sorted_rows(
            job.catch_up(deliver("issue_updates", updates)), "update_id", "reason"
        )

    assert run_alerts_job(update(1, "ALPHA-2", 20, **URGENT_FIELDS)) == [
        (1, "reopened")
    ]
    late_updates = update(2, "ALPHA-2", 5, status="Failed"), update(
        3, "ALPHA-2", 10, **URGENT_FIELDS
    )
    assert run_alerts_job(*late_updates) == [(3, "raised")]


def test_late_update_does_not_reopen_closed_issue(ten_issues, deliver, folder):
    def run_listing_job(*updates):
        projects_df = ten_issues.admitted.filter("project = 'OPS'")
        job = OpenListing(
            folder, ten_issues.issues, projects_df, ten_issues.open_statuses
        )
        return collect_sorted_rows(
            job.catch_up(deliver("issue_updates", updates)), "issue_key"
        )

    assert run_listing_job(
        update(1, "OPS-1", 9), update(2, "OPS-2", 9, status="Triage")
    ) == [("OPS-2",)]
    assert run_listing_job(update(3, "OPS-1", 5, status="Triage")) == [("OPS-2",)]


def test_bad_pages_and_keyless_elements_are_quarantined_once(spark, deliver, folder):
    # The malformed responses are synthetic test data.
    body_with_invalid_key = make_page_body([{"key": "A-1"}, {"key": 7}], 2)
    pages = [page(1, body_with_invalid_key), page(2, "<html>", http_status=503)]
    job = PageIngest(spark, folder)
    deliver("search_pages", pages)
    issues_df = job.catch_up(deliver("search_pages", pages))
    assert collect_sorted_rows(issues_df, "issue_key", "n_seen") == [("A-1", 1)]
    assert collect_sorted_rows(job.quarantine.read(), "body", "verdict") == [
        ("<html>", "http_error")
    ]
    assert collect_sorted_rows(job.keyless.read(), "item_index", "raw_json") == [
        (1, '{"key":7}')
    ]


def test_default_local_session_uses_one_state_store_per_core(spark, deliver, folder):
    conf_key = "spark.sql.shuffle.partitions"
    default_session = spark.newSession()
    default_session.conf.unset(conf_key)
    deliver("issue_updates", [update(1, "A-1", 0)])
    updates_stream = read_file_stream(
        default_session,
        f"{Path(folder).parent}/issue_updates",
        TABLE_SCHEMAS["issue_updates"],
    )
    assert HourlyActivity(default_session, folder).catch_up(updates_stream).count() == 1

    state_store_dirs = list(Path(folder).glob("checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert default_session.conf.get(conf_key, None) is None


@pytest.mark.parametrize("n_files", [1, 2, 7])
def test_replay_produces_multiple_micro_batches(
    spark, awkward_dir, tmp_path, folder, n_files
):
    updates_df = Tracker(spark, awkward_dir).updates
    tracker = Tracker(spark, str(tmp_path / "tables"))
    updates_df.repartition(n_files).write.parquet(tracker.path("issue_updates"))
    hourly_df = HourlyActivity(spark, folder).catch_up(
        replayed(tracker, "issue_updates")
    )
    assert VersionedTable(spark, f"{folder}/hours").current().batch_id >= 2
    assert (
        sum(n for (n,) in collect_sorted_rows(hourly_df, "n_updates"))
        == updates_df.distinct().count()
    )
