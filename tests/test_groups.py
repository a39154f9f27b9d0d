from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from issuemill.operators import groups
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import SLICE_ROWS_SETTING, Groups
from tests.support import get_query_plan, collect_sorted_rows, settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    SLICE_ROWS_SETTING: "500",
}


@pytest.fixture(scope="module")
def rows(spark):
    choice = Random(3).choice
    data = [
        (
            choice(["big", "big", "mid", "", f"k{n % 40}"]),
            choice([None, *"aé"]),
            n,
            choice([None, n % 7]),
        )
        for n in range(600)
    ]
    return spark.createDataFrame(
        data, "key string, tag string, id long, value long"
    ).cache()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and a non-uniform sort column."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return spark.range(60_000).select(
        key.alias("key"), F.pow("id", 3).cast("long").alias("seq")
    )


def largest_task_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("slice_rows", [1, 20, 10_000])
@pytest.mark.parametrize(("keys", "order"), [(["key"], ["tag", "id"]), ([], ["id"])])
def test_sliced_scans_match_native_windows_for_any_slice_size(
    spark, rows, keys, order, slice_rows
):
    value = F.col("value")
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = group_window.orderBy(*order).rowsBetween(
        1, Window.unboundedFollowing
    )
    cases = {
        "number": (
            groups.row_number(),
            F.row_number().over(group_window.orderBy(*order)),
        ),
        "sum": (
            groups.sum_before(value, 3),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)) + 3,
        ),
        "max": (groups.max_before(value), F.max(value).over(preceding_window)),
        "previous": (
            groups.previous(value),
            F.last(value, True).over(preceding_window),
        ),
        "following": (
            groups.following(value),
            F.first(value, True).over(following_window),
        ),
        "size": (groups.group_size(), F.count("*").over(group_window)),
        "least": (groups.group_min(value), F.min(value).over(group_window)),
    }
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        sliced_window = Groups.of(rows, keys, order)
    assert (sliced_window.cuts is None) == (slice_rows == 10_000)

    for input_df in (rows, rows.where("id % 5 = 0")):
        actual_df = sliced_window.scan(
            input_df, {name: scan for name, (scan, _) in cases.items()}
        )
        expected_df = input_df.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sliced_joins_match_native_joins_including_null_keys(spark, rows, how):
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("z", 3), (None, 4)], "tag string, x int"
    )
    with settings(spark, {SLICE_ROWS_SETTING: "10"}):
        joined_df = Groups.of(rows, ["tag"], ["id"]).join(rows, right_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(right_df, "tag", how)
    )


def test_row_number_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        numbered_df = Groups.of(skewed, ["key"], ["seq"]).scan(
            skewed, {"n": groups.row_number()}
        )
        assert largest_task_share(numbered_df) < 0.1


def test_join_spreads_hot_key_across_partitions_with_mismatched_key_types(
    spark, skewed
):
    right_df = spark.range(-1, 5000).select(F.col("id").cast("int").alias("key"))
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = Groups.of(skewed, ["key"], ["seq"]).join(skewed, right_df)
        assert largest_task_share(joined_df) < 0.1
        assert joined_df.count() == skewed.count()


def test_slice_boundary_count_is_bounded(spark, skewed, monkeypatch):
    monkeypatch.setattr(groups, "MAX_CUTS", 30)
    with settings(spark, {SLICE_ROWS_SETTING: "1"}):
        assert Groups.of(skewed, [], ["seq"]).cuts.most_per_group in range(20, 40)


def test_latest_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_query_plan(groups.latest_per_group(skewed, ["key"], ["seq"]))
    assert "WindowGroupLimit" in plan and "1, Partial" in plan


@pytest.mark.parametrize("table", ["status_overrides", "admitted"])
def test_skewed_project_is_split_when_lookup_table_cannot_be_broadcast(
    spark, skewed, ten_issues, table
):
    issues_df = skewed.selectExpr(
        "if(key < 0, 'OPS', string(key)) as project",
        "named_struct('status', named_struct('name', string(seq))) as fields",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, skew_join_settings):
        if table == "admitted":
            joined_df = issues_df.join(ten_issues.admitted, "project", "left")
        else:
            # Small override tables are inlined, so add enough rows to force a join.
            padding_df = spark.range(groups.MAX_INLINE_ROWS).selectExpr(
                "string(id) as project", "'x' as status"
            )
            joined_df = OpenStatuses(
                padding_df.union(ten_issues.read("status_overrides"))
            ).mark(issues_df)
        assert largest_task_share(joined_df) < 0.1
