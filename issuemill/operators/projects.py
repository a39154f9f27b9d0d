"""Select the projects a report covers: those that are both requested and in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.groups import (
    Groups,
    prepare_lookup,
    collect_if_small,
    sum_before,
)


def create_project_requests(spark: SparkSession, projects: Sequence[str]) -> DataFrame:
    """Create a request table from project codes, numbered from 1 in the given order."""
    codes = F.lit(list(projects)).cast("array<string>")
    requests = spark.range(1).select(F.posexplode(codes).alias("request_no", "project"))
    return requests.withColumn("request_no", F.col("request_no").cast("long") + 1)


def _get_requested_projects(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    # Use a union instead of a join: Spark then estimates the result size as the sum of the inputs
    # rather than their product, so a small result is still broadcast when joined to the issues.
    visible = catalog.select("project", "project_name", F.lit(True).alias("is_visible"))
    return (
        requests.select("project", "request_no")
        .unionByName(visible, allowMissingColumns=True)
        .groupBy("project")
        .agg(
            F.min("request_no").alias("first_request_no"),
            F.count("request_no").alias("n_requests"),
            (F.count("is_visible") > 0).alias("is_admitted"),
            F.max("project_name").alias("project_name"),
        )
        .filter("n_requests > 0")
    )


def get_admitted_projects(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each requested project in the catalog, with its name and first request number."""
    admitted = _get_requested_projects(requests, catalog).filter("is_admitted")
    return prepare_lookup(
        admitted.select("project", "project_name", "first_request_no")
    )


def denied_projects(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct projects in `requests` that are missing from the catalog."""
    return requests.select("project").distinct().join(catalog, "project", "left_anti")


def get_project_access(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each requested project with `is_admitted` and, if admitted, its `report_order`."""
    ordered_requests = requests.withColumnRenamed("request_no", "first_request_no")
    numbered = Groups.of(ordered_requests, [], ["first_request_no"]).scan(
        _get_requested_projects(requests, catalog),
        {"report_order": sum_before(F.col("is_admitted").cast("int"), start=1)},
    )
    return numbered.withColumn(
        "report_order", F.when(F.col("is_admitted"), F.col("report_order"))
    )


def filter_by_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep the rows whose project appears in `projects`."""
    return df.join(projects, "project", "left_semi")


def push_down_project_filter(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Apply a pushdown-friendly project filter if `projects` is small; otherwise return all rows.

    This avoids a join, so it suits wide rows that are filtered exactly in a later, narrower step.
    """
    if (codes := collect_if_small(projects.select("project"))) is None:
        return df
    return df.filter(F.col("project").isin([code for (code,) in codes]))


def with_project_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `project_name`, dropping rows whose project is not in the catalog."""
    return df.join(catalog.select("project", "project_name"), "project")
