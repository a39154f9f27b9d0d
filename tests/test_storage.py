import csv
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from issuemill.operators.mapping import FieldMapping
from issuemill.storage.csv_export import read_listing_csv, write_listing_csv
from issuemill.storage.datasets import PROJECT_PARTITION_COLS
from issuemill.storage.scratch import CHECKPOINT_SETTING, scratch_folder
from issuemill.storage.tables import (
    MergeTable,
    DeduplicatingTable,
    VersionedTable,
    publish,
)
from tests.support import get_query_plan, collect_sorted_rows, settings


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_ones_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).withColumn("n", F.lit(1))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken").isNull())
        )
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
    ]


def test_commit_on_stale_version_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_version = table.current()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, [table.stage(spark.range(5))])


def test_add_is_idempotent_per_batch_id(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], add_up)
    for batch_id in (0, 0, 1, 1):
        table.add(make_ones_df(spark, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 1)]
    assert collect_sorted_rows(table.unmerged()) == [(0, 1), (0, 1), (1, 1)]


def test_compaction_preserves_rows_and_skips_large_old_dataset(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], add_up, max_datasets=3)
    table.add(make_ones_df(spark, 20_000))
    large_dataset = table.datasets()[0]
    for _ in range(5):
        table.add(make_ones_df(spark, -1, 1))
    assert table.current().number == 6
    assert len(table.datasets()) <= 3 and table.datasets()[0] == large_dataset
    assert collect_sorted_rows(table.read().filter("id < 2")) == [
        (-1, 5),
        (0, 6),
        (1, 1),
    ]

    data_dirs = {path.name for path in tmp_path.glob("data-*")}
    assert set(table.obsolete_folders()) == data_dirs - {
        dataset.name for dataset in table.datasets()
    }


def test_project_codes_round_trip_as_partition_values(spark, tmp_path):
    codes = ["007", "", "a/b=c %", "ops", "OPS "]
    df = spark.createDataFrame(enumerate(codes), "n int, project string")
    assert collect_sorted_rows(
        publish(df, str(tmp_path), "rows", PROJECT_PARTITION_COLS)
    ) == collect_sorted_rows(df)


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    # Synthetic values: every sequence of up to three characters that CSV readers treat specially.
    values = ["".join(chars) for chars in product(["", *'",\\\n\r #é'], repeat=3)] + [
        "NULL",
        "404",
    ]
    mapping = FieldMapping(
        [("Sev., `x`", "key", "key", "a"), ("Note", "key", "key", "b")]
    )
    rows = [("007", n, value, value[::-1]) for n, value in enumerate(values, 1)]
    listing_df = spark.createDataFrame(
        rows[::-1], "project string, row_no long, a string, b string"
    )
    for entry in mapping:
        listing_df = listing_df.withMetadata(entry.column, {"heading": entry.heading})
    write_listing_csv(listing_df.repartition("project"), str(tmp_path / "out"))

    assert (
        collect_sorted_rows(read_listing_csv(spark, str(tmp_path / "out"), mapping))
        == rows
    )
    (csv_path,) = tmp_path.glob("out/project=007/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["row_no", "Sev., `x`", "Note"]
    assert records == [[str(n), a, b] for _, n, a, b in rows]


def fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_folder(session, "step").startswith(
        "hdfs:///shared/issuemill-app/step-"
    )


def test_scratch_folder_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(fake_cluster_session({}), "step")


def test_initial_load_merges_only_rows_with_duplicate_keys(spark, tmp_path):
    merge_input_counts = []

    def max_by_id(rows):
        merge_input_counts.append(rows.count())
        return rows.groupBy("id").agg(F.max("n").alias("n"))

    table = DeduplicatingTable(spark, str(tmp_path), ["id"], max_by_id, max_datasets=2)
    table.load(
        make_ones_df(spark, 1000).union(
            make_ones_df(spark, 5).withColumn("n", F.lit(2))
        )
    )
    assert merge_input_counts == [10]
    assert collect_sorted_rows(table.read()) == [
        (key, 2 if key < 5 else 1) for key in range(1000)
    ]
    table.load(make_ones_df(spark, 1002))
    assert collect_sorted_rows(table.read()) == [
        (key, 2 if key < 5 else 1) for key in range(1002)
    ]


@pytest.mark.parametrize("sieve_words", [1, 1024])
def test_merge_finds_changed_keys_without_shuffling_existing_rows(
    spark, tmp_path, monkeypatch, sieve_words
):
    monkeypatch.setattr("issuemill.storage.tables._SIEVE_WORDS", sieve_words)
    table = MergeTable(spark, str(tmp_path), ["id"], add_up)
    table.add(make_ones_df(spark, 1000))
    table.add(make_ones_df(spark, 990, 1010))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = table.read()
        assert "SortMergeJoin" not in get_query_plan(merged_df)
        assert collect_sorted_rows(merged_df) == [
            (key, 1 + (990 <= key < 1000)) for key in range(1010)
        ]
