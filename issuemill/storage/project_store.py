"""Storage for nested issues, partitioned by project and kept in fetch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_zero
from issuemill.operators.groups import prepare_lookup
from issuemill.storage.datasets import PROJECT_PARTITION_COLS
from issuemill.storage.tables import VersionedTable, union_all


class ProjectStore:
    """An issue store supporting appends and per-project overwrites without rewriting other data.

    Each write is a batch, numbered by `input_no`. A small manifest (`holdings`) records which
    batches contain each project's current rows. The batch and manifest are committed atomically, so
    a project is never partially replaced. Batches with no current rows are dropped from the table
    version, so read cost does not grow with the store's history. Incoming rows must have a `row_no`
    that starts at 1 within each project.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, PROJECT_PARTITION_COLS)

    def holdings(self) -> DataFrame:
        """Return the manifest: `project`, `input_no`, `n_rows` and, for overwrites, `fetch_id`."""
        datasets = self._table.current().datasets
        if datasets:
            return datasets[0].read(self._table.folder)
        return self._table.folder.spark.sql(
            "SELECT '' AS project, 0 AS input_no, 0L AS n_rows, 0L AS fetch_id WHERE false"
        )

    def append(self, issues: DataFrame) -> None:
        """Append rows after each project's existing rows, without merging or deduplicating."""
        manifest = self.holdings()
        row_counts = manifest.groupBy("project").agg(F.sum("n_rows").alias("n_stored"))
        renumbered_df = issues.join(
            prepare_lookup(row_counts), "project", "left"
        ).withColumn("row_no", F.col("row_no") + null_to_zero("n_stored"))
        self._write(renumbered_df.drop("n_stored"), manifest)

    def replace(self, fetches: DataFrame, issues: DataFrame) -> None:
        """Overwrite each fetched project's rows with the fetch's issues, even if there are none."""
        self._write(
            issues, self.holdings().join(fetches, "project", "left_anti"), fetches
        )

    def read(self) -> DataFrame:
        """Read the current rows. Columns missing from a batch are filled with nulls."""
        manifest, *batches = [
            d.read(self._table.folder) for d in self._table.datasets()
        ]
        df = union_all(batches)
        join_keys = ["project", "input_no"]
        return df.join(manifest.select(join_keys), join_keys).select(df.columns)

    def _write(
        self,
        issues: DataFrame,
        retained_entries: DataFrame,
        fetches: DataFrame | None = None,
    ) -> None:
        base_version = self._table.current()
        input_no = F.lit(base_version.number + 1)
        batch_df = issues.withColumn("input_no", input_no)
        staged_batch = self._table.stage(
            batch_df.withMetadata("input_no", {"value": base_version.number + 1})
        )

        staged_df = staged_batch.read(self._table.folder)
        row_counts = staged_df.groupBy("project").agg(F.count("*").alias("n_rows"))
        if fetches is not None:
            row_counts = fetches.select("project", "fetch_id").join(
                row_counts, "project", "left"
            )
        manifest = union_all(
            [
                retained_entries,
                row_counts.fillna(0, "n_rows").withColumn("input_no", input_no),
            ]
        )
        staged_manifest = self._table.stage(manifest, partition_by=())
        active_input_nos = (
            staged_manifest.read(self._table.folder)
            .agg(F.collect_set("input_no"))
            .first()[0]
        )
        active_batches = [
            d
            for d in base_version.datasets[1:]
            if d.metadata("input_no")["value"] in active_input_nos
        ]
        self._table.commit(
            base_version, [staged_manifest, *active_batches, staged_batch]
        )
