"""Project flow metrics: weekly intake, sprint summaries and time to first response.

Each function takes stored issues and deduplicates them by key, keeping the row with the highest
`seq`. The required nested fields are projected before deduplication to keep the shuffle small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.functions.dates import to_epoch_ms, instant_ms, week_number, week_start
from issuemill.functions.fields import created_ms, field, fields
from issuemill.functions.transforms import (
    SPRINT_NAME_PREFIX,
    last_entry,
    name_in_sprint,
)
from issuemill.operators.groups import Groups, group_sum, sum_before
from issuemill.operators.versions import get_current_values
from issuemill.storage.scratch import materialize


def weekly_intake(issues: DataFrame) -> DataFrame:
    """Count created and resolved issues per project and week, with a running unresolved total.

    Weeks with no activity are included. Valid dates span 200 years, which bounds the size of each
    window partition.
    """
    resolved_ms = F.when(field("resolution").isNotNull(), instant_ms(field("updated")))
    issue_weeks_df = get_current_values(
        issues, created=week_number(created_ms()), resolved=week_number(resolved_ms)
    ).dropna(subset="created")
    resolved_week = F.when(F.isnotnull("resolved"), F.greatest("created", "resolved"))
    events = F.stack(F.lit(2), "created", F.lit(True), resolved_week, F.lit(False))
    weekly_counts_df = (
        issue_weeks_df.select("project", events.alias("week", "is_creation"))
        .dropna(subset="week")
        .groupBy("project", "week")
        .agg(
            F.count_if("is_creation").alias("n_created"),
            F.count_if(~F.col("is_creation")).alias("n_resolved"),
        )
    )
    project_window = Window.partitionBy("project").orderBy("week")
    running_totals_df = weekly_counts_df.withColumns(
        {
            "n_unresolved": F.sum(F.col("n_created") - F.col("n_resolved")).over(
                project_window
            ),
            "last_quiet_week": F.coalesce(
                F.lead("week").over(project_window) - 1, "week"
            ),
        }
    )
    has_activity = F.col("each_week") == F.col("week")
    each_week = F.explode(F.sequence("week", "last_quiet_week"))
    return running_totals_df.withColumn("each_week", each_week).select(
        "project",
        week_start(F.col("each_week")).alias("week_start"),
        *[
            F.when(has_activity, F.col(name)).otherwise(0).alias(name)
            for name in ("n_created", "n_resolved")
        ],
        "n_unresolved",
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def forecast_intake(
    issues: DataFrame, run_time: datetime, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast weekly new issues per project with a least-squares trend, starting at the run's week.

    The series covers the complete weeks since the project's first issue. Weeks with no issues add
    nothing to the sums and only affect the series length, so they need no gap filling.
    """
    current_week = week_number(F.lit(to_epoch_ms(run_time)))
    history_df = get_current_values(
        issues, week=week_number(created_ms()) - current_week
    ).filter("week < 0")
    stats_df = history_df.groupBy("project").agg(
        (-F.min("week")).alias("n_weeks"),
        F.count("*").alias("n"),
        F.sum("week").alias("moment"),
    )
    n_weeks, n_issues = F.col("n_weeks"), F.col("n")
    mean_week = -(n_weeks + 1) / 2
    sum_of_squares = n_weeks * (n_weeks * n_weeks - 1) / 12
    slope = F.coalesce(
        F.try_divide(F.col("moment") - mean_week * n_issues, sum_of_squares), F.lit(0.0)
    )
    forecast = n_issues / n_weeks + slope * (F.col("ahead") - mean_week)
    return stats_df.withColumn(
        "ahead", F.explode(F.lit(list(range(weeks_ahead))))
    ).select(
        "project",
        week_start(current_week + F.col("ahead")).alias("week_start"),
        "n_weeks",
        _zero_if_negligible(slope).alias("slope"),
        _zero_if_negligible(F.greatest(forecast, F.lit(0.0))).alias("forecast"),
    )


def sprint_summary(issues: DataFrame) -> DataFrame:
    """Count the total, newly started, carried-over, resolved and unresolved issues per sprint."""
    named_sprints = F.filter(
        field("sprints"), lambda sprint: sprint.contains(SPRINT_NAME_PREFIX)
    )
    issue_sprints_df = get_current_values(
        issues,
        names=F.transform(named_sprints, name_in_sprint),
        is_resolved=field("resolution").isNotNull(),
    )
    sprint = F.col("sprint")
    sprint_names = F.col("names")
    is_resolved = F.col("is_resolved")
    is_last_sprint = last_entry(sprint_names) == sprint
    return (
        issue_sprints_df.withColumn("sprint", F.explode(F.array_distinct(sprint_names)))
        .groupBy("project", "sprint")
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if(F.get(sprint_names, 0) == sprint).alias("n_started"),
            F.count_if(~is_last_sprint).alias("n_carried_over"),
            F.count_if(is_last_sprint & is_resolved).alias("n_resolved"),
            F.count_if(is_last_sprint & ~is_resolved).alias("n_left"),
        )
    )


def _compute_first_response_times(issues: DataFrame) -> DataFrame:
    """Compute `wait`, the milliseconds to first response, for each issue with a creation date.

    It is null if no one other than the reporter has commented.
    """
    comments = field("comments")
    created = F.col("created")
    projected_df = issues.select(
        "issue_key",
        "project",
        "seq",
        *fields("priority", "reporter"),
        created_ms().alias("created"),
        comments["author"]["displayName"].alias("authors"),
        comments["updated"].alias("dates"),
    )

    def compute_response_time(author: Column, date: Column) -> Column:
        is_response = author.isNotNull() & ~author.eqNullSafe(F.col("reporter"))
        return F.when(is_response, instant_ms(date) - created)

    response_times = F.filter(
        F.zip_with("authors", "dates", compute_response_time), lambda ms: ms >= 0
    )
    return get_current_values(
        projected_df,
        priority=null_to_empty("priority"),
        created=created,
        wait=F.array_min(response_times),
    ).dropna(subset="created")


def first_response_times(issues: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the time to the first non-reporter comment.

    Percentiles come from a cumulative count over the distinct response times, so no task has to
    hold an entire group.
    """
    keys = ["project", "priority"]
    histogram_df = materialize(
        _compute_first_response_times(issues)
        .groupBy(*keys, "wait")
        .agg(F.count("*").alias("n_issues"), F.count("wait").alias("n")),
        "response-times",
    )
    cumulative_df = Groups.of(histogram_df, keys, ["wait"]).scan(
        histogram_df,
        {"n_shorter": sum_before(F.col("n")), "n_all": group_sum(F.col("n"))},
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = (F.col("n_shorter") + F.col("n")) * 100 >= F.col(
            "n_all"
        ) * percent
        return F.min(F.when(meets_threshold, F.col("wait")))

    return cumulative_df.groupBy(*keys).agg(
        F.sum("n_issues").alias("n_issues"),
        F.sum("n").alias("n_answered"),
        compute_percentile(50).alias("median_wait_ms"),
        compute_percentile(90).alias("p90_wait_ms"),
    )
