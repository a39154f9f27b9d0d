"""Issue counts by project, priority, component and severity.

Functions that take `marked_issues` require the `is_open` column added by `OpenStatuses.mark`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import weighted_mode, null_to_empty, null_to_zero
from issuemill.functions.fields import PRIORITIES, component_set, field, fields
from issuemill.operators.projects import filter_by_projects

TOTAL_LABEL = "*"


def _explode_priorities(df: DataFrame, priorities: Sequence[str]) -> DataFrame:
    ranked = df.select(
        "*", F.posexplode(F.lit(list(priorities))).alias("priority_rank", "priority")
    )
    return ranked.withColumn("priority_rank", F.col("priority_rank") + 1)


def fill_missing_priorities(
    counts: DataFrame,
    groups: DataFrame,
    priorities: Sequence[str] = PRIORITIES,
    keys: Sequence[str] = ("project",),
) -> DataFrame:
    """Return the count `n` for every group and listed priority, filling missing counts with zero."""
    grid = _explode_priorities(groups.select(*keys), priorities)
    joined = grid.join(counts, [*keys, "priority"], "left")
    return joined.select(
        *keys, "priority_rank", "priority", null_to_zero("n").alias("n")
    )


def priority_matrix(
    issues: DataFrame,
    projects: DataFrame,
    selected_projects: Sequence[str],
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Pivot counts to one row per priority, with a column per selected project and one for the rest."""
    selected_projects = list(dict.fromkeys(selected_projects))
    project = F.col("project")
    counts = (
        filter_by_projects(issues, projects)
        .groupBy(*fields("priority"))
        .agg(
            F.array(
                *[F.count_if(project == code) for code in selected_projects],
                F.count_if(~project.isin(selected_projects)),
            ).alias("counts")
        )
    )
    grid = _explode_priorities(issues.sparkSession.range(1).select(), priorities)
    column_names = [*selected_projects, "other_projects"]
    return grid.join(counts, "priority", "left").select(
        "priority_rank",
        "priority",
        *[
            null_to_zero(F.get("counts", index)).alias(name)
            for index, name in enumerate(column_names)
        ],
    )


def compute_project_totals(
    marked_issues: DataFrame,
    projects: DataFrame,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Compute per-project totals, including the number of open issues the priority counts omit."""
    is_open = F.col("is_open")
    issues = marked_issues.select("project", "issue_key", is_open, *fields("priority"))
    totals = issues.groupBy("project").agg(
        F.count("*").alias("n_all"),
        F.count_distinct("issue_key").alias("n_keys"),
        F.count_if(is_open).alias("n_open"),
        F.count_if(is_open & F.col("priority").isin(*priorities)).alias("n_counted"),
    )
    return (
        projects.select("project", "project_name")
        .join(totals, "project", "left")
        .fillna(0)
        .withColumn("n_uncounted", F.col("n_open") - F.col("n_counted"))
    )


def single_component_counts(marked_issues: DataFrame) -> DataFrame:
    """Count issues per project and individual component, with its top co-occurring component.

    Issues are pre-aggregated by distinct component set, so each set is exploded once regardless of
    how many issues share it. The row pairing a component with itself holds that component's totals.
    """
    per_set = marked_issues.groupBy("project", component_set().alias("names")).agg(
        F.count("*").alias("n_issues"), F.count_if("is_open").alias("n_open")
    )
    component_names = F.when(F.size("names") == 0, F.lit([""])).otherwise(
        F.col("names")
    )
    per_pair = (
        per_set.withColumn("component", F.explode(component_names))
        .withColumn("partner", F.explode(component_names))
        .groupBy("project", "component", "partner")
        .agg(
            F.sum("n_issues").alias("n_issues"),
            F.sum("n_open").alias("n_open"),
            F.sum(F.when(F.size("names") > 1, F.col("n_issues")).otherwise(0)).alias(
                "n_shared"
            ),
        )
    )
    is_self_pair = F.col("partner") == F.col("component")
    totals = [
        F.max(F.when(is_self_pair, F.col(name))).alias(name)
        for name in ("n_issues", "n_open", "n_shared")
    ]
    top_partner = weighted_mode(
        F.when(~is_self_pair, F.col("partner")), F.col("n_issues")
    )
    return per_pair.groupBy("project", "component").agg(
        *totals, top_partner.alias("top_partner")
    )


def severity_environment_totals(marked_issues: DataFrame) -> DataFrame:
    """Count issues by project, severity and environment, with all subtotals and the grand total.

    `level` is the grouping ID: a bitmask with 4, 2 and 1 set when the respective dimension is
    rolled up. Rows are pre-aggregated per reporter, so the cube expands counts, not raw issues.
    """
    dimensions = ["project", "severity", "environment"]
    per_reporter = marked_issues.groupBy(
        "project",
        null_to_empty(field("severity")).alias("severity"),
        null_to_empty(field("environment")).alias("environment"),
        *fields("reporter"),
    ).agg(F.count("*").alias("n_issues"), F.count_if("is_open").alias("n_open"))
    totals = per_reporter.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_issues").alias("n_issues"),
        F.sum("n_open").alias("n_open"),
        F.count_distinct("reporter").alias("n_reporters"),
    )
    return totals.fillna(TOTAL_LABEL, dimensions).select(
        "level", *dimensions, "n_issues", "n_open", "n_reporters"
    )
