"""Triage views of the open issue backlog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import weighted_mode, null_to_empty, null_to_zero
from issuemill.functions.dates import (
    MS_PER_DAY,
    to_epoch_ms,
    instant_ms,
    ms_to_timestamp,
    whole_days_until,
)
from issuemill.functions.fields import (
    PRIORITIES,
    created_ms,
    field,
    fields,
    section_name,
)
from issuemill.operators.counts import TOTAL_LABEL
from issuemill.operators.groups import top_n_per_group
from issuemill.operators.versions import get_current_values
from issuemill.storage.scratch import materialize

# Inclusive age ranges in days; the last has no upper bound.
AGE_BANDS = ((0, 6), (7, 29), (30, 89), (90, 364), (365, None))


def count_by_age_band(open_issues: DataFrame, run_time: datetime) -> DataFrame:
    """Count issues per project and priority, bucketed by age in whole days as of `run_time`."""
    ages = open_issues.select(
        "project",
        null_to_empty(field("priority")).alias("priority"),
        whole_days_until(created_ms(), run_time).alias("age"),
    )
    age = F.col("age")
    band_counts = [
        F.count_if(age >= low if high is None else age.between(low, high)).alias(
            f"n_{low}_{high or 'up'}"
        )
        for low, high in AGE_BANDS
    ]
    return ages.groupBy("project", "priority").agg(
        F.count("*").alias("n_open"),
        *band_counts,
        F.count_if(age.isNull()).alias("n_undated"),
        F.max(age).alias("max_age_days"),
        F.avg(age).alias("mean_age_days"),
    )


def age_percentiles(
    open_issues: DataFrame,
    run_time: datetime,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of issue age in days, per project and overall.

    Estimates come from bounded-size, mergeable sketches with a rank error of at most 0.01%.
    Issues without a valid creation date are excluded.
    """
    ages = open_issues.select(
        "project", whole_days_until(created_ms(), run_time).alias("age")
    )
    estimates = F.percentile_approx(
        "age", [percentile / 100 for percentile in percentiles], 10_000
    )
    summary = (
        ages.dropna(subset="age")
        .rollup("project")
        .agg(
            (F.grouping_id() > 0).alias("is_total"),
            F.count("*").alias("n_issues"),
            estimates.cast("array<double>").alias("days"),
        )
    )
    percentile_cols = [
        F.get("days", i).alias(f"p{percentile}_days")
        for i, percentile in enumerate(percentiles)
    ]
    return summary.fillna(TOTAL_LABEL, "project").select(
        "is_total", "project", "n_issues", *percentile_cols
    )


def find_stale_issues(
    marked_issues: DataFrame, run_time: datetime, idle_days: int = 30
) -> DataFrame:
    """Find open issues with no update or comment for at least `idle_days`, or with no valid date.

    Expects all stored rows with their `is_open` column, so that comment threads can be reduced to
    a single timestamp before deduplicating by issue key.
    """
    comment_dates = F.coalesce(field("comments")["updated"], F.array())
    activity_dates = F.concat(
        F.array(field("created"), field("updated")), comment_dates
    )
    is_open = F.col("is_open")
    current = get_current_values(
        marked_issues,
        is_open=is_open,
        priority=field("priority"),
        assignee=field("assignee"),
        last_ms=F.array_max(F.transform(activity_dates, instant_ms)),
    )
    days_since_activity = F.floor(
        (to_epoch_ms(run_time) - F.col("last_ms")) / MS_PER_DAY
    )
    return current.filter(
        is_open & F.coalesce(days_since_activity >= idle_days, F.lit(True))
    ).select(
        "issue_key",
        "project",
        "priority",
        "assignee",
        ms_to_timestamp(F.col("last_ms")).alias("last_activity"),
        days_since_activity.alias("idle_days"),
    )


def _top_n_with_group_size(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with their rank (`place`) and `group_size`.

    Both the top-N and the count are reduced map-side, so a large group is never shuffled in full.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    return top_n_per_group(df, keys, order_by, count, "place").join(
        group_sizes, list(keys)
    )


def get_most_urgent_issues(
    open_issues: DataFrame, count: int = 5, priorities: Sequence[str] = PRIORITIES
) -> DataFrame:
    """Return the top `count` issues per project and section, by highest priority and then oldest."""
    urgency = null_to_zero(
        F.array_position(F.lit(list(reversed(priorities))), field("priority"))
    )
    candidates = open_issues.select(
        "project",
        section_name().alias("components"),
        "issue_key",
        *fields("priority", "summary"),
        urgency.alias("urgency"),
        created_ms().alias("created"),
        "seq",
    )
    order_by = [F.desc("urgency"), F.asc_nulls_last("created"), "seq"]
    return _top_n_with_group_size(
        candidates, ["project", "components"], order_by, count
    ).select(
        "project",
        "components",
        "place",
        "issue_key",
        "priority",
        "summary",
        F.col("group_size").alias("section_size"),
    )


def stratified_sample(
    open_issues: DataFrame, size: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly sample `size` issues per project and priority.

    Issues are ranked by a seeded hash of their key, so the sample does not depend on row order or
    partitioning.
    """
    candidates = open_issues.select(
        "project", null_to_empty(field("priority")).alias("priority"), "issue_key"
    )
    key_hash = F.xxhash64(F.lit(seed).cast("long"), "issue_key")
    return _top_n_with_group_size(
        candidates, ["project", "priority"], [key_hash, "issue_key"], size
    ).select(
        "project",
        "priority",
        F.col("place").alias("draw_no"),
        "issue_key",
        "group_size",
    )


def workload(
    open_issues: DataFrame, urgent_priorities: Sequence[str] = PRIORITIES[:2]
) -> DataFrame:
    """Rank assignees by open issue count across projects. Unassigned issues are grouped under ''."""
    per_project = open_issues.groupBy(
        null_to_empty(field("assignee")).alias("assignee"), "project"
    ).agg(
        F.count("*").alias("n"),
        F.count_if(field("priority").isin(*urgent_priorities)).alias("n_urgent"),
    )
    per_assignee = materialize(
        per_project.groupBy("assignee").agg(
            F.sum("n").alias("n_open"),
            F.count("*").alias("n_projects"),
            F.sum("n_urgent").alias("n_urgent"),
            weighted_mode(F.col("project"), F.col("n")).alias("main_project"),
        ),
        "workload",
    )
    # N issues yield at most sqrt(2N) distinct `n_open` values, so these can be ranked in a single
    # task and broadcast regardless of the number of assignees.
    higher_load_window = Window.orderBy(F.desc("n_open")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_open = F.sum(F.col("n_open") * F.col("count")).over(Window.partitionBy())
    load_ranks = (
        per_assignee.groupBy("n_open")
        .count()
        .select(
            "n_open",
            (F.col("n_open") / total_open).alias("share"),
            (null_to_zero(F.sum("count").over(higher_load_window)) + 1).alias(
                "load_rank"
            ),
        )
    )
    return per_assignee.join(F.broadcast(load_ranks), "n_open").select(
        *per_assignee.columns, "share", "load_rank"
    )
