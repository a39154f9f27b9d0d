"""Issue change history derived from successive issue versions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty, null_to_false
from issuemill.functions.dates import MICROS_PER_HOUR, micros_between, timestamp_literal
from issuemill.functions.fields import PRIORITIES, field, fields
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import (
    following,
    group_size,
    previous,
    row_number,
    sum_before,
)
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping
from issuemill.operators.versions import (
    VERSION_ORDER,
    distinct_versions,
    last_versions,
    window_by_issue_key,
    timelines,
    union_versions,
)


def _get_non_deleted_versions(issues: DataFrame, updates: DataFrame) -> DataFrame:
    return union_versions(issues, updates.filter(~F.col("is_deleted")))


def get_open_issues_as_of(
    issues: DataFrame,
    updates: DataFrame,
    open_statuses: OpenStatuses,
    as_of: datetime,
    mapping: FieldMapping = REPORT_MAPPING,
) -> DataFrame:
    """Return a flattened point-in-time snapshot of the issues that were open at `as_of`.

    Non-open versions still count when selecting the latest version, but carry no report values.
    """
    versions = union_versions(
        issues, updates.filter(F.col("changed_at") <= timestamp_literal(as_of))
    )
    report_values = F.when(F.col("is_open"), F.struct(*mapping.values(versions.schema)))
    latest = last_versions(
        open_statuses.mark(versions).withColumn("flat", report_values)
    )
    return latest.filter("is_open").select("project", "update_id", "flat.*")


def diff_open_listing(
    issues: DataFrame, updates: DataFrame, open_statuses: OpenStatuses
) -> DataFrame:
    """Compare the open-issue listing before and after applying all updates to the stored issues.

    `change` is 'new', 'reopened', 'closed', 'deleted' or, for an issue that stays open with
    a different status, priority or assignee, 'changed'.
    """
    tracked_fields = ("status", "priority", "assignee")
    state = F.struct(
        "project",
        "is_deleted",
        "is_open",
        F.struct(*fields(*tracked_fields)).alias("cells"),
    )
    old_and_new_states = (
        open_statuses.mark(union_versions(issues, updates, ",".join(tracked_fields)))
        .select("issue_key", *VERSION_ORDER, "seq", state.alias("state"))
        .groupBy("issue_key")
        .agg(
            F.max_by("state", "seq").alias("old"),
            F.max_by("state", F.struct(*VERSION_ORDER, "seq")).alias("new"),
        )
    )
    was_open = F.col("old.is_open")
    is_open = F.col("new.is_open")
    change = (
        F.when(was_open.isNull() & is_open, "new")
        .when(~was_open & is_open, "reopened")
        .when(was_open & F.col("new.is_deleted"), "deleted")
        .when(was_open & ~is_open, "closed")
        .when(was_open & ~F.col("old.cells").eqNullSafe(F.col("new.cells")), "changed")
    )
    value_cols = [
        F.col(f"{side}.cells.{name}").alias(f"{side}_{name}")
        for name in tracked_fields
        for side in ("old", "new")
    ]
    return old_and_new_states.select(
        "issue_key", "new.project", change.alias("change"), *value_cols
    ).dropna(subset="change")


def get_field_changes(
    issues: DataFrame, updates: DataFrame, mapping: FieldMapping = REPORT_MAPPING
) -> DataFrame:
    """Return one row per update and report column that changed since the previous version."""
    # Issues without updates have no changes, so filter them out before flattening.
    versions = _get_non_deleted_versions(
        window_by_issue_key(issues).matching(issues, updates), updates
    )
    value_array = F.array(
        *[value.cast("string") for value in mapping.values(versions.schema)]
    )
    version_values = versions.select(
        "issue_key", *VERSION_ORDER, "seq", value_array.alias("new")
    )
    with_previous = timelines(union_versions(issues, updates)).scan(
        distinct_versions(version_values), {"old": previous(F.col("new"))}
    )
    exploded_values = F.inline(F.arrays_zip(F.lit(mapping.columns), "old", "new"))
    return (
        with_previous.dropna(subset="old")
        .select(
            "issue_key",
            *VERSION_ORDER,
            exploded_values.alias("column_name", "old_value", "new_value"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "update_id",
            "column_name",
            "issue_key",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def status_periods(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per contiguous period that an issue spent in one status (SCD Type 2).

    A deletion closes the current period without opening a new one. `valid_from` is null if the
    period began before the stored fetch, and `valid_to` is null if the period is ongoing.
    """
    versions = (
        union_versions(issues, updates)
        .withColumn("status", field("status"))
        .drop("fields")
    )
    window = timelines(versions)
    state = F.struct("is_deleted", "status")
    numbered = window.scan(
        distinct_versions(versions),
        {"before": previous(state), "version_no": row_number(), "n_all": group_size()},
    )
    state_changes = window.scan(
        numbered.filter(~state.eqNullSafe(F.col("before"))),
        {
            "period_no": sum_before((~F.col("is_deleted")).cast("int"), start=1),
            "next": following(F.struct("changed_at", "version_no")),
        },
    )
    end_version_no = F.coalesce("next.version_no", F.col("n_all") + 1)
    return state_changes.filter(~F.col("is_deleted")).select(
        "issue_key",
        "period_no",
        "project",
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        (end_version_no - F.col("version_no")).alias("n_versions"),
    )


def status_transitions(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Count status transitions per project, with the mean time spent in the source status.

    A period that began before the stored fetch has no known duration and is excluded from the mean.
    """
    versions = _get_non_deleted_versions(issues, updates)
    window = timelines(versions)
    status = F.col("status")
    deduplicated = distinct_versions(
        versions.withColumn("status", null_to_empty(field("status")))
    )
    status_changes = window.scan(
        deduplicated, {"from_status": previous(status)}
    ).filter(~status.eqNullSafe(F.col("from_status")))
    transitions = window.scan(
        status_changes, {"entered": previous(F.struct("changed_at"))}
    )
    duration_micros = micros_between(F.col("entered.changed_at"), F.col("changed_at"))
    mean_hours = (
        F.avg(duration_micros.cast("decimal(24,4)")).cast("double") / MICROS_PER_HOUR
    )
    return (
        transitions.dropna(subset="from_status")
        .groupBy("project", "from_status", status.alias("to_status"))
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("issue_key").alias("n_issues"),
            F.count(duration_micros).alias("n_timed"),
            mean_hours.alias("mean_stay_hours"),
        )
    )


def daily_open_counts(
    issues: DataFrame,
    updates: DataFrame,
    projects: DataFrame,
    open_statuses: OpenStatuses,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return each project's end-of-day open issue counts for every day in the date range.

    Each open interval contributes +1 on its start date and -1 on its end date, and a running sum
    of these deltas gives the counts. This avoids cross joining issues with dates, and each
    partition of the two windows below holds at most one row per day in the range.
    """
    if last_day < first_day:
        raise ValueError("the period ends before it starts")
    updates_to_date = updates.filter(F.col("changed_at").cast("date") <= last_day)
    day = F.greatest(F.col("changed_at").cast("date"), F.lit(first_day))
    versions = union_versions(
        issues, updates_to_date, "status,priority,assignee"
    ).withColumn("day", day)
    end_of_day_versions = last_versions(versions, per=["issue_key", "day"])
    end_day = F.lead("day").over(Window.partitionBy("issue_key").orderBy("day"))
    open_intervals = open_statuses.keep(
        end_of_day_versions.withColumn("until", end_day)
    )

    metrics = {
        "n_open": F.lit(True),
        "n_p1": null_to_false(field("priority") == PRIORITIES[0]),
        "n_unassigned": field("assignee").isNull(),
    }
    boundaries = F.stack(F.lit(2), "day", F.lit(1), "until", F.lit(-1)).alias(
        "report_date", "sign"
    )
    daily_deltas = (
        open_intervals.select(
            "project", boundaries, *[c.cast("int").alias(n) for n, c in metrics.items()]
        )
        .groupBy("project", "report_date")
        .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in metrics])
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit((last_day - first_day).days)))
    date_spine = projects.select("project", day_offsets.alias("offset")).select(
        "project", F.date_add(F.lit(first_day), "offset").alias("report_date")
    )
    cumulative_window = Window.partitionBy("project").orderBy("report_date")
    return (
        date_spine.join(daily_deltas, ["project", "report_date"], "left")
        .fillna(0)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
    )
