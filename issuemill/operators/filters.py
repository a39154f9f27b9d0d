"""Issue filters: by open status and by exact field values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_false, quoted
from issuemill.functions.fields import field
from issuemill.operators.groups import prepare_lookup, collect_if_small
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping

# Statuses treated as open for projects without overrides.
DEFAULT_OPEN_STATUSES = ("New Bug", "Investigate/Fix", "In Test", "Failed")


@dataclass(frozen=True)
class OpenStatuses:
    """Per-project open statuses. Matching is exact, and a null status is never open.

    A project's rows in `overrides` (project, status) replace the default list for that project.
    """

    overrides: DataFrame | None = None
    default: Sequence[str] = DEFAULT_OPEN_STATUSES

    def attach(self, df: DataFrame) -> DataFrame:
        """Add an `open_statuses` column listing the open statuses for each row's project."""
        default = F.lit(list(self.default)).cast("array<string>")
        if self.overrides is None:
            return df.withColumn("open_statuses", default)
        lookup_df = self.overrides.groupBy("project").agg(
            F.collect_set("status").alias("open_statuses")
        )
        return df.join(prepare_lookup(lookup_df), "project", "left").withColumn(
            "open_statuses", F.coalesce("open_statuses", default)
        )

    @cached_property
    def _few_overrides(self) -> list[Row] | None:
        if self.overrides is None:
            return []
        return collect_if_small(self.overrides.select("project", "status"))

    @cached_property
    def _open_somewhere(self) -> list[str] | None:
        """Return the statuses that are open in any project, or None if too large to inline."""
        rows = self._few_overrides
        if (
            rows is None
            and (rows := collect_if_small(self.overrides.select("status").distinct()))
            is None
        ):
            return None
        return sorted({*self.default, *[row.status for row in rows]} - {None})

    def mark(self, issues: DataFrame) -> DataFrame:
        """Add a non-null `is_open` flag to nested issues.

        The expression starts with a simple IN list of statuses, so filtering on the flag benefits
        from predicate pushdown. Small override tables are inlined as literals; large ones are joined.
        """
        status = field("status")
        project = F.col("project")
        is_open = status.isNotNull()
        if self._open_somewhere is not None:
            is_open &= status.isin(self._open_somewhere)
        if self._few_overrides is None:
            is_open &= null_to_false(F.array_contains("open_statuses", status))
            return (
                self.attach(issues).withColumn("is_open", is_open).drop("open_statuses")
            )

        override_rows = [row for row in self._few_overrides if row.project is not None]
        override_keys = {
            f"{len(code)}:{code}{label}"
            for code, label in override_rows
            if label is not None
        }
        matches_override = F.concat(
            F.length(project), F.lit(":"), project, status
        ).isin(sorted(override_keys))
        has_override = project.isin(sorted({code for code, _ in override_rows}))
        is_open &= F.when(has_override, matches_override).otherwise(
            status.isin(list(self.default))
        )
        return issues.withColumn("is_open", is_open)

    def keep(self, issues: DataFrame) -> DataFrame:
        """Filter nested issues to those with an open status."""
        return self.mark(issues).filter("is_open").drop("is_open")


def build_equality_filter(
    values: Mapping[str, str | None] | None = None,
    project: str | None = None,
    mapping: FieldMapping = REPORT_MAPPING,
) -> Column:
    """Build a predicate matching flattened rows on `values` (keyed by heading) and, if given, `project`.

    Values are compared as whole strings with null-safe equality, so None matches null.
    """
    condition = F.lit(True) if project is None else F.col("project") == project
    for heading, value in (values or {}).items():
        condition &= quoted(mapping[heading].column).eqNullSafe(value)
    return condition


def apply_filters(flat_df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Apply several filters in one pass, returning one row per match with a 1-based `filter_no`."""
    filter_numbers = [
        F.when(condition, number).otherwise(0)
        for number, condition in enumerate(conditions, 1)
    ]
    matched_df = flat_df.filter(reduce(or_, conditions, F.lit(False)))
    return matched_df.withColumn(
        "filter_no", F.explode(F.array_remove(F.array(*filter_numbers), 0))
    )
