"""A Spark data source for paginated search, with filter pushdown to prune page requests.

Planning fetches the first page of each project left after filtering, to get its total and its
effective page size. Each partition is a `range` of offsets, so the plan size does not grow with the
number of issues. Prefer `PagedSource` for very many projects, since it also plans on the executors,
or to continue reading when some projects fail.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuemill.functions import json_scanner
from issuemill.functions.loose_json import parse_large_json
from issuemill.operators.mapping import REPORT_MAPPING
from issuemill.operators.pages import make_element_decoder
from issuemill.schemas import FIELDS
from issuemill.sources.paged import LivePages

# Spark plans and reads Python data sources in worker processes, which may not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"


def _to_project_predicate(condition: datasource.Filter) -> Callable[[str], bool] | None:
    """Convert a filter to a predicate on the project key, or return None if unsupported."""
    if isinstance(condition, datasource.Not):
        child_predicate = _to_project_predicate(condition.child)
        return child_predicate and (lambda project: not child_predicate(project))
    if condition.attribute != ("project",):
        return None
    return {
        datasource.EqualTo: lambda project: project == condition.value,
        datasource.EqualNullSafe: lambda project: project == condition.value,
        datasource.In: lambda project: project in condition.value,
        datasource.StringStartsWith: lambda project: project.startswith(
            condition.value
        ),
    }.get(type(condition))


class _SearchReader(datasource.DataSourceReader):
    """Reads the issues of `projects` with offsets from `low` (inclusive) to `high` (exclusive)."""

    def __init__(
        self, fetch_page: Callable[..., tuple], connections: int, options: dict
    ) -> None:
        self._ask = fetch_page
        self._connections = connections
        self._request = int(options["pageSize"]), options["fields"]
        self.projects: list[str] = json.loads(options["projects"])
        self.low, self.high = 0, sys.maxsize

    def _page(self, project: str, start_at: int) -> tuple[str, dict[str, Any]]:
        status, body, page = self._ask(project, start_at, *self._request)
        if not page:
            raise OSError(
                f"the search of {project} failed at offset {start_at}: status {status}"
            )
        return body, page

    def _lanes(self, project: str) -> list[datasource.InputPartition]:
        _, first_page = self._page(project, 0)
        total = first_page["total"]
        page_size = max(len(first_page["issues"]), 1)
        page_offsets = range(
            self.low - self.low % page_size, min(total, self.high), page_size
        )
        splits = [
            page_offsets[i :: self._connections] for i in range(self._connections)
        ]
        return [
            datasource.InputPartition((project, total, page_size, split))
            for split in splits
            if split
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        with ThreadPoolExecutor(self._connections) as pool:
            partitions = [
                part
                for project_parts in pool.map(self._lanes, self.projects)
                for part in project_parts
            ]
        return partitions or [datasource.InputPartition(("", 0, 0, range(0)))]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        project, total, page_size, page_offsets = partition.value
        for start_at in page_offsets:
            body, page = self._page(project, start_at)
            issue_offsets = range(start_at, min(start_at + page_size, total))
            if (page["total"], len(page["issues"])) != (total, len(issue_offsets)):
                raise OSError(f"the search of {project} changed at offset {start_at}")
            scanned = json_scanner.scan(body, open_levels=2, verbatim=True)
            elements = scanned.parts["issues"].parts.values()
            columns = [
                [project] * len(issue_offsets),
                issue_offsets,
                [element.fitted for element in elements],
            ]
            yield pa.record_batch(columns, ["project", "issue_offset", "element"])


class _PushdownSearchReader(_SearchReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Prune page requests. Pages are fetched whole, so Spark must still apply every filter."""
        for condition in filters:
            if predicate := _to_project_predicate(condition):
                self.projects = list(filter(predicate, self.projects))
            elif getattr(condition, "attribute", None) == ("issue_offset",):
                self._limit_offsets(condition)
        return filters

    def _limit_offsets(self, condition: datasource.Filter) -> None:
        filter_type = type(condition)
        if filter_type in (
            datasource.EqualTo,
            datasource.GreaterThanOrEqual,
            datasource.GreaterThan,
        ):
            self.low = max(
                self.low, condition.value + (filter_type is datasource.GreaterThan)
            )
        if filter_type in (
            datasource.EqualTo,
            datasource.LessThanOrEqual,
            datasource.LessThan,
        ):
            self.high = min(
                self.high, condition.value + (filter_type is not datasource.LessThan)
            )


class SearchTable:
    """Registers the issues returned by a page function as a data source in the Spark session.

    Pushed filters prune requests when `PUSHDOWN_SETTING` is enabled, as it is in sessions created
    by `build_session`. The query fails if a page fails, is incomplete or reports a different total,
    so a partially read project is never mistaken for a complete one.
    """

    def __init__(self, spark: SparkSession, pages: LivePages) -> None:
        self._spark = spark
        self._format = format_name = f"issue_search_{uuid.uuid4().hex}"
        reader_cls = (
            _PushdownSearchReader
            if spark.conf.get(PUSHDOWN_SETTING) == "true"
            else _SearchReader
        )
        fetch_page = pages.with_retries()
        connections = pages.connections

        class IssueSearch(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return "project string, issue_offset long, element string"

            def reader(self, schema: StructType) -> _SearchReader:
                return reader_cls(fetch_page, connections, self.options)

        spark.dataSource.register(IssueSearch)

    def read(
        self,
        projects: Sequence[str],
        where: Column | str = "true",
        fields: str = REPORT_MAPPING.source_fields,
        page_size: int = 1000,
        field_types: StructType = FIELDS,
    ) -> DataFrame:
        """Return the projects' nested issues and `issue_offset`. Each action reruns the search.

        `where` is a condition on `project` and `issue_offset` that is pushed down to the source.
        Filters on the result are not pushed down: Spark keeps one set of pushed filters per load,
        so a query that filtered it in two ways, such as a union, would silently lose rows.
        """
        project_keys = list(dict.fromkeys(projects))
        options = {
            "projects": json.dumps(project_keys),
            "fields": fields,
            "pageSize": page_size,
        }
        raw_df = (
            self._spark.read.format(self._format)
            .options(**options)
            .load()
            .filter(where)
        )
        too_large_error = F.raise_error(
            F.concat(F.lit("an issue is too large in "), "project")
        )
        element_array = F.array(
            F.coalesce(parse_large_json(F.col("element")), too_large_error)
        )
        decode_element = make_element_decoder(fields, field_types)

        def to_issue_struct(raw: Column) -> Column:
            return F.struct(
                "project", "issue_offset", decode_element(raw).alias("issue")
            )

        # The generator acts as a barrier that blocks pushdown of downstream filters.
        issues = raw_df.select(F.inline(F.transform(element_array, to_issue_struct)))
        return issues.select("project", "issue_offset", "issue.*")
