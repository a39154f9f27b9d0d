"""Load, verify and copy a finished report using only its saved files."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.functions.columns import null_to_zero
from issuemill.operators import workbook
from issuemill.operators.pages import FETCH_KEYS
from issuemill.plans.carry_over import DIGESTS, read_saved_listing
from issuemill.storage.datasets import CorruptDatasetError
from issuemill.storage.runs import Run
from issuemill.storage.tables import union_all

CONTENTS = "contents"
PRIORITY_COUNTS = "priority_counts"
INFO_CELLS = "info_cells"

# Listing kinds in build order, mapped to their per-project table name templates.
LISTINGS = {
    "all": "All {project} Bugs",
    "open": "Open {project} Bugs",
    "by_item": "Open {project} Bugs by Item",
}


def build_contents_entry(
    table_no: int | Column, name: str, kind: str, df: DataFrame
) -> DataFrame:
    """Build the table of contents row for a table that spans an entire dataset."""
    return df.agg(F.count("*").alias("n_rows")).withColumns(
        {
            "table_no": F.lit(table_no).cast("long"),
            "kind": F.lit(kind),
            "table_name": F.lit(name),
        }
    )


def _audit_dataset(run: Run, name: str) -> Row:
    n_rows = error_message = None
    try:
        dataset = run.dataset(name)
        n_rows = dataset.receipt and dataset.receipt["n_rows"]
        dataset.verify(run.folder)
    except (CorruptDatasetError, FileNotFoundError) as error:
        error_message = str(error)
    return Row(run_name=run.name, dataset=name, n_rows=n_rows, fault=error_message)


def _audit_run(run: Run) -> list[Row]:
    if not run.is_finished:
        raise FileNotFoundError(f"{run.path} holds no finished report")
    targets = [(run, name) for name in run.dataset_names()]
    targets += product(map(run.sibling, run.draws_on), LISTINGS)
    return run_concurrently(
        run.folder.spark, *[partial(_audit_dataset, *args) for args in targets]
    )


def audit_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report in full and verify its integrity, even if it cannot be opened.

    Returns one row per `dataset` with its `run_name`, the `n_rows` originally written and a `fault`
    message, which is null if the data is intact. Listings of referenced runs are included.
    """
    schema = "run_name string, dataset string, n_rows long, fault string"
    return spark.createDataFrame(_audit_run(Run(spark, path)), schema)


class SavedReport:
    """An ordered list of named tables, each of which can also be read as a sheet of cells.

    `contents` has one row per table, with its zero-based `table_no`, its `table_name` and the name
    of its dataset as `kind`. A table with a `project` is that project's subset of the dataset.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.run = Run(spark, path)
        if not self.run.is_finished:
            raise FileNotFoundError(f"{path} holds no finished report")
        self.contents = self.run.read(CONTENTS)
        self._keys = [key for key in FETCH_KEYS if key in self.contents.columns]
        self._added: dict[str, DataFrame] = {}

    def dataset(self, kind: str) -> DataFrame:
        """Return a full dataset, across all projects."""
        if kind in LISTINGS:
            return read_saved_listing(self.run, kind)
        return self._added[kind] if kind in self._added else self.run.read(kind)

    def table(self, index_or_name: int | str) -> DataFrame | None:
        """Return the table at this index or the first with this exact name; None if not found."""
        entry = self._entry(index_or_name)
        return None if entry is None else self._rows(entry)

    def sheet(self, index_or_name: int | str) -> DataFrame | None:
        """Return one table's sheet in the `cells` format, reading only its project's files."""
        if (entry := self._entry(index_or_name)) is None:
            return None
        contents_df = self.contents.filter(F.col("table_no") == entry.table_no)
        return self._cells(contents_df, {entry.kind: self._rows(entry)})

    def cells(self) -> DataFrame:
        """Return every `cell` in the workbook with its sheet, row, column and optional `link`."""
        kinds = self.contents.agg(F.collect_set("kind")).first()[0]
        return self._cells(self.contents, {kind: self.dataset(kind) for kind in kinds})

    def verify(self) -> None:
        """Raise `CorruptDatasetError` listing all errors that `audit_report` finds, if any."""
        if errors := [result.fault for result in _audit_run(self.run) if result.fault]:
            raise CorruptDatasetError("; ".join(errors))

    def add_table(self, name: str, df: DataFrame, last: bool = True) -> None:
        """Append a table, or prepend it if `last` is False. Nothing is written until `save_as`."""
        if self.table(name) is not None:
            raise ValueError(f"the report already has a table called {name!r}")
        kind = f"table{len(self.run.dataset_names()) + len(self._added)}"
        self._added[kind] = df
        entry_df = build_contents_entry(
            self.contents.count() if last else 0, name, kind, df
        )
        shifted_df = self.contents.withColumn(
            "table_no", F.col("table_no") + (0 if last else 1)
        )
        self.contents = union_all([shifted_df, entry_df])

    def save_as(self, name: str, folder: str | None = None) -> SavedReport:
        """Write a standalone copy, with any added tables, next to this report or in `folder`."""
        spark = self.run.folder.spark
        folder = folder or self.run.path.rstrip("/").rpartition("/")[0]
        target_run = Run.start(spark, folder, self.run.run_time, name=name)

        def copy_dataset(kind: str) -> None:
            df = self.contents if kind == CONTENTS else self.dataset(kind)
            if kind == DIGESTS:
                df = df.withColumn("held_in", F.lit(None).cast("string"))
            target_run.save(kind, df, self._partition_by(kind))

        run_concurrently(
            spark, *[partial(copy_dataset, kind) for kind in self._kinds()]
        )
        target_run.finish()
        return SavedReport(spark, target_run.path)

    def recounted(self) -> DataFrame:
        """Return the contents with `n_rows` recomputed from the datasets, to check completeness."""
        counts_df = union_all(
            [
                self.dataset(kind)
                .groupBy(self._keys if self._partition_by(kind) else [])
                .count()
                .withColumn("kind", F.lit(kind))
                for kind in self._kinds()
                if kind not in (CONTENTS, DIGESTS, INFO_CELLS)
            ]
        )
        join_key = F.struct("kind", *self._keys).alias("place")
        keyed_counts_df = counts_df.select(join_key, "count")
        joined_df = self.contents.select("*", join_key).join(
            keyed_counts_df, "place", "left"
        )
        return joined_df.withColumn("n_rows", null_to_zero("count")).select(
            self.contents.columns
        )

    def _entry(self, index_or_name: int | str) -> Row | None:
        column = "table_name" if isinstance(index_or_name, str) else "table_no"
        return (
            self.contents.filter(F.col(column) == index_or_name)
            .orderBy("table_no")
            .first()
        )

    def _rows(self, entry: Row) -> DataFrame:
        df = self.dataset(entry.kind)
        for key in self._keys:
            if entry[key] is not None:
                df = df.filter(F.col(key) == entry[key])
        return df

    def _cells(
        self, contents_df: DataFrame, datasets: dict[str, DataFrame]
    ) -> DataFrame:
        cell_dfs = [
            workbook.build_contents_backlinks(
                contents_df.filter(F.col("kind") != PRIORITY_COUNTS)
            )
        ]
        if listings := {kind: df for kind, df in datasets.items() if kind in LISTINGS}:
            cell_dfs.append(
                workbook.build_listing_sheets(contents_df, listings, self._keys)
            )
        for kind in datasets.keys() - LISTINGS.keys():
            entry = contents_df.filter(F.col("kind") == kind).first()
            if kind == PRIORITY_COUNTS:
                sheet_df = self.dataset(INFO_CELLS)
            else:
                sheet_df = workbook.build_flat_sheet(datasets[kind], entry.table_name)
            sheet_cols = {
                "sheet_no": F.lit(entry.table_no),
                "sheet_name": F.lit(entry.table_name),
            }
            cell_dfs.append(sheet_df.withColumns(sheet_cols))
        return union_all(cell_dfs).select(workbook.CELL_COLUMNS)

    def _kinds(self) -> list[str]:
        return [*self.run.dataset_names(), *self._added]

    def _partition_by(self, kind: str) -> list[str]:
        return [] if kind in self._added else list(self.run.dataset(kind).partition_by)
