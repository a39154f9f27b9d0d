"""Build the bug report: all, open and by-item listings, priority counts and table of contents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.functions.display import table_name, format_table_title
from issuemill.functions.fields import PRIORITIES, field, section_name
from issuemill.operators import counts, listings
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import Groups, row_number, sum_before
from issuemill.operators.mapping import (
    REPORT_MAPPING,
    FieldMapping,
    to_display_cells,
    split_field_list,
)
from issuemill.operators.projects import (
    get_admitted_projects,
    denied_projects,
    create_project_requests,
    push_down_project_filter,
)
from issuemill.operators.workbook import INFO_SHEET, TITLE_ROW, build_info_sheet
from issuemill.plans.carry_over import (
    DIGESTS,
    compute_content_digests,
    row_hashes,
    sum_row_hashes,
    with_source_runs,
)
from issuemill.plans.saved_report import (
    CONTENTS,
    INFO_CELLS,
    LISTINGS,
    PRIORITY_COUNTS,
    SavedReport,
    build_contents_entry,
)
from issuemill.sources.paged import PagedSource
from issuemill.sources.tracker import Tracker
from issuemill.storage.datasets import PROJECT_PARTITION_COLS
from issuemill.storage.files import join_path
from issuemill.storage.runs import DEFAULT_PREFIX, Run
from issuemill.storage.scratch import materialize, materialize_counted
from issuemill.storage.tables import publish, union_all

RESULTS_FOLDER = "Results"

# Needed to derive the open flag, section and priority, even if the mapping omits these fields.
_REQUIRED_FIELDS = "status,components,priority"
_PRIORITY_COL = "_priority"


@dataclass(frozen=True)
class _MaterializedRows:
    """Materialized flattened rows, with the aggregates and windows shared by the report tables."""

    rows: DataFrame
    n_rows: int
    by_seq: Groups
    tally: DataFrame
    by_section: Groups

    @classmethod
    def store(cls, cells_df: DataFrame, keys: Sequence[str]) -> _MaterializedRows:
        rows_df, n_rows = materialize_counted(cells_df, "flat-issues")
        # Only open issues are counted by section and priority.
        dims = [
            F.when(F.col("is_open"), F.col(c)).alias(c)
            for c in ("section", _PRIORITY_COL)
        ]
        agg_df = rows_df.groupBy(*keys, "is_open", *dims).agg(
            F.count("*").alias(listings.ISSUE_COUNT_COL),
            sum_row_hashes().alias("_hashes"),
        )
        counts_df, n_groups = materialize_counted(agg_df, "tally")
        by_seq = Groups.of(rows_df, keys, ["seq"], n_rows)
        return cls(
            rows_df,
            n_rows,
            by_seq,
            counts_df,
            Groups.of(counts_df, keys, ["section"], n_groups),
        )


@dataclass
class Report:
    """Builds the report tables as DataFrames, each covering all subjects.

    Subjects (see `operators.listings`) are identified by `keys`, which defaults to the project,
    and sorted by the `order` columns. Once `flattened` sets `flat`, it is used instead of `issues`.
    """

    issues: DataFrame
    subjects: DataFrame
    open_statuses: OpenStatuses = OpenStatuses()
    mapping: FieldMapping = REPORT_MAPPING
    priorities: Sequence[str] = PRIORITIES
    keys: Sequence[str] = listings.PROJECT_KEYS
    order: Sequence[str] = ("first_request_no",)
    flat: _MaterializedRows | None = None

    @classmethod
    def of(cls, tracker: Tracker, run_time: datetime) -> Report:
        """Create the standard report for a tracker's admitted projects."""
        subjects_df = listings.build_subjects(tracker.admitted, run_time)
        return cls(tracker.issues, subjects_df, tracker.open_statuses)

    @cached_property
    def open_issues(self) -> DataFrame:
        return self.open_statuses.keep(self.issues)

    def flattened(self) -> Report:
        """Return this report backed by materialized flat rows, so the issues are scanned once.

        Counts, sections and digests in turn share a single scan of the materialized rows.
        """
        if self.flat is not None:
            return self
        cells_df = self._cells.join(self.subjects, list(self.keys), "left_semi")
        return replace(self, flat=_MaterializedRows.store(cells_df, self.keys))

    @cached_property
    def _marked(self) -> DataFrame:
        """Issues with the open flag, section and priority columns used for grouping."""
        if self.flat is not None:
            return self.flat.rows
        derived_cols = {"section": section_name(), _PRIORITY_COL: field("priority")}
        return self.open_statuses.mark(self.issues).withColumns(derived_cols)

    @cached_property
    def _cells(self) -> DataFrame:
        if self.flat is not None:
            return self.flat.rows
        passthrough_cols = [*self.keys, "seq", "is_open", "section", _PRIORITY_COL]
        cells_df = to_display_cells(self._marked, self.mapping, passthrough_cols)
        return cells_df.withColumn("_hashes", row_hashes(cells_df))

    @property
    def _counted(self) -> DataFrame:
        """Input for issue counts: the pre-aggregated counts if available, else the issue rows."""
        return self._marked if self.flat is None else self.flat.tally

    @cached_property
    def _n_issues(self) -> int:
        return self.issues.count() if self.flat is None else self.flat.n_rows

    @cached_property
    def _by_seq(self) -> Groups:
        return (
            self._groups(self.keys, ["seq"]) if self.flat is None else self.flat.by_seq
        )

    def _groups(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Groups:
        return Groups.of(self._marked, partition_cols, order_cols, self._n_issues)

    def sections(self) -> DataFrame:
        """Return the by-item listing's sections with their row counts, start rows and titles."""
        window = (
            self._groups(self.keys, ["section"])
            if self.flat is None
            else self.flat.by_section
        )
        open_df = self._counted.filter("is_open")
        return listings.sections(
            open_df, self.subjects, LISTINGS["by_item"], TITLE_ROW, window
        )

    def listing(self, kind: str) -> DataFrame:
        """Return one of the `LISTINGS`, clustered so that each subject spans few output files."""
        cells_df = self._cells if kind == "all" else self._cells.filter("is_open")
        if kind == "by_item":
            filtered_df = cells_df.join(self.subjects, list(self.keys), "left_semi")
            window = self._groups(self.keys, ["section", "seq"])
            rows_df = filtered_df if self.flat is None else cells_df
            return listings.build_sectioned_listing(rows_df, self.sections(), window)
        rows_df = listings.listing(
            cells_df, self.subjects, LISTINGS[kind], self._by_seq
        )
        return listings.with_sheet_row(rows_df, TITLE_ROW)

    def titles(self, kind: str) -> DataFrame:
        """Return each subject's listing title, with Count:0 for subjects that have no rows."""
        issues_df = self.issues if kind == "all" else self.open_issues
        return listings.titles(issues_df, self.subjects, LISTINGS[kind], self.keys)

    def priority_counts(self) -> DataFrame:
        """Count open issues per subject and priority."""
        open_df = self._counted.filter("is_open")
        priority = F.col(_PRIORITY_COL).alias("priority")
        issue_count = F.sum(listings.issue_count_per_row(open_df)).alias("n")
        counts_df = open_df.groupBy(*self.keys, priority).agg(issue_count)
        return counts.fill_missing_priorities(
            counts_df, self.subjects, self.priorities, self.keys
        )

    def contents(self) -> DataFrame:
        """Return the table of contents, with each table's position, row count and title.

        Only by-item tables are omitted when empty. `subject_no` is the zero-based subject index.
        """
        issue_count = listings.issue_count_per_row(self._counted)
        totals_df = self._counted.groupBy(*self.keys).agg(
            F.sum(issue_count).alias("n_all"),
            F.sum(F.when(F.col("is_open"), issue_count)).alias("n_open"),
        )
        n_tables = F.when(F.col("n_open") > 0, len(LISTINGS)).otherwise(
            len(LISTINGS) - 1
        )
        numbered_df = Groups.of(self.subjects, [], self.order).scan(
            self.subjects.join(totals_df, list(self.keys), "left").fillna(
                0, ["n_all", "n_open"]
            ),
            {"first_no": sum_before(n_tables, start=1), "subject_no": row_number(0)},
        )
        kinds = F.posexplode(F.slice(F.lit(list(LISTINGS)), 1, n_tables)).alias(
            "index", "kind"
        )
        table_no = F.col("first_no") + F.col("index")
        caption = F.get(F.lit(list(LISTINGS.values())), "index")
        n_rows = F.when(F.col("kind") == "all", F.col("n_all")).otherwise(
            F.col("n_open")
        )
        return numbered_df.select("*", kinds).select(
            table_no.alias("table_no"),
            *self.keys,
            "kind",
            table_name(caption).alias("table_name"),
            n_rows.alias("n_rows"),
            format_table_title(caption, n_rows).alias("title"),
            "subject_no",
        )

    def info_sheet(self) -> DataFrame:
        """Return the info sheet's cells: the contents alongside each subject's priority counts."""
        contents_df = materialize(self.contents(), CONTENTS)
        return build_info_sheet(contents_df, self.priority_counts(), self.keys)

    def digests(self) -> DataFrame:
        """Return a content digest per subject, used to detect changes to any of its listings."""
        counts_df = None if self.flat is None else self.flat.tally
        return compute_content_digests(self._cells, self.subjects, self.keys, counts_df)

    def save(
        self,
        run: Run,
        extra_datasets: Mapping[str, DataFrame] | None = None,
        since: Run | None = None,
    ) -> SavedReport:
        """Write the datasets that the run has not completed yet, then mark the run as finished.

        Pass a finished run in the same folder as `since` for an incremental save: listings are
        rebuilt only for subjects that have changed since that run. See `carry_over`.
        """
        spark, changed_report, source_runs = self.issues.sparkSession, self, []
        if since and not run.dataset_names():
            run.save(DIGESTS, with_source_runs(self.digests(), since, LISTINGS))
        completed = run.dataset_names()
        if DIGESTS in completed:
            reused_df = run.read(DIGESTS).dropna(subset="held_in")
            source_runs = reused_df.agg(F.sort_array(F.collect_set("held_in"))).first()[
                0
            ]
            changed_report = self._only(
                self.subjects.join(reused_df, list(self.keys), "left_anti")
            )
        changed_report = changed_report.flattened()
        full_report = self if source_runs else changed_report

        def save_task(
            name: str,
            build_df: Callable[[], DataFrame],
            partition_by: Sequence[str] = (),
        ) -> Callable:
            return lambda: name in completed or run.save(name, build_df(), partition_by)

        def build_contents() -> DataFrame:
            info_rows_df = self.subjects.select(F.explode(F.lit(list(self.priorities))))
            info_entry_df = build_contents_entry(
                0, INFO_SHEET, PRIORITY_COUNTS, info_rows_df
            )
            return union_all([full_report.contents(), info_entry_df])

        def build_info_cells() -> DataFrame:
            tasks = [
                save_task(CONTENTS, build_contents),
                save_task(PRIORITY_COUNTS, full_report.priority_counts),
            ]
            run_concurrently(spark, *tasks)
            contents_df = run.read(CONTENTS).filter("table_no > 0")
            return build_info_sheet(contents_df, run.read(PRIORITY_COUNTS), self.keys)

        run_concurrently(
            spark,
            save_task(INFO_CELLS, build_info_cells),
            save_task(DIGESTS, full_report.digests),
            *[
                save_task(
                    kind, partial(changed_report.listing, kind), PROJECT_PARTITION_COLS
                )
                for kind in LISTINGS
            ],
            *[
                save_task(name, partial(extra_datasets.get, name))
                for name in extra_datasets or {}
            ],
        )
        run.finish(draws_on=source_runs)
        return SavedReport(spark, run.path)

    def _only(self, subjects_df: DataFrame) -> Report:
        """Restrict the report to the given subjects, pruning other files if the subset is small."""
        subjects_df = materialize(subjects_df, "subjects")
        issues_df = push_down_project_filter(self.issues, subjects_df)
        return replace(self, issues=issues_df, subjects=subjects_df, flat=None)

    def publish_listings(self, folder: str) -> dict[str, DataFrame]:
        """Overwrite the audited table for each listing kind in `folder`, and read them back."""
        report = self.flattened()
        tasks = [
            partial(
                publish,
                report.listing(kind),
                folder,
                kind,
                PROJECT_PARTITION_COLS,
                audited=True,
            )
            for kind in LISTINGS
        ]
        return dict(zip(LISTINGS, run_concurrently(self.issues.sparkSession, *tasks)))


def run_report(
    tracker: Tracker,
    output: str,
    run_time: datetime,
    projects: Sequence[str] | None = None,
    mapping: FieldMapping = REPORT_MAPPING,
    open_statuses: OpenStatuses | None = None,
    prefix: str = DEFAULT_PREFIX,
    name: str | None = None,
    resume: bool = False,
    source: PagedSource | None = None,
    since: str | None = None,
) -> SavedReport:
    """Run the full report and save it in `output`/Results, under `name` or a dated default name.

    `projects` and `open_statuses` default to the tracker's requests and overrides. Projects that
    are not visible are skipped and recorded in the `denied_projects` dataset. By default the
    tracker's stored issues are used. If `source` is given, the report's projects and fields are
    fetched from it instead, and a failed fetch aborts the run.

    `resume` continues the run called `name`, or else the latest run with the prefix, keeping its
    original name and run time. Completed datasets are not rewritten.

    `since` names an earlier run in the same folder and makes this run incremental. Unchanged
    projects are not rebuilt; the new report references their existing listings. Projects whose
    earlier listings have missing files are rebuilt even if unchanged.
    """
    spark = tracker.spark
    folder = join_path(output, RESULTS_FOLDER)
    mapping.check_types(spark, tracker.schema("issues"))
    resumed_run = Run.latest(spark, folder, prefix, name) if resume else None
    if resumed_run and resumed_run.is_finished:
        return SavedReport(spark, resumed_run.path)
    base_run = SavedReport(spark, join_path(folder, since)).run if since else None

    catalog_df = tracker.catalog
    requests_df = (
        tracker.requests
        if projects is None
        else create_project_requests(spark, projects)
    )
    admitted_df = materialize(
        get_admitted_projects(requests_df, catalog_df), "admitted"
    )
    if source is None:
        # Filter on a literal project list so that every scan can skip other projects' files.
        is_requested = (
            F.lit(True) if projects is None else F.col("project").isin(list(projects))
        )
        issues_df = tracker.issues.filter(is_requested)
    else:
        fields = ",".join(
            split_field_list(f"{mapping.source_fields},{_REQUIRED_FIELDS}")
        )
        search = replace(
            source, projects=projects, fields=fields, field_types=tracker.field_types
        )
        issues_df = search.read_projects(admitted_df)

    run = resumed_run or Run.start(spark, folder, run_time, prefix, name)
    subjects_df = listings.build_subjects(admitted_df, run.run_time)
    report = Report(
        issues_df, subjects_df, open_statuses or tracker.open_statuses, mapping
    )
    return report.save(
        run, {"denied_projects": denied_projects(requests_df, catalog_df)}, base_run
    )
