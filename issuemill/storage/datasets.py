"""Write-once Parquet datasets and the metadata needed to read them back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuemill.functions.columns import null_to_empty, null_to_zero, quoted
from issuemill.storage.files import Folder, join_path

PROJECT_PARTITION_COLS = ("project",)

# Nested issues are stored with a Bloom filter on their key, sized per row group. Keys are unsorted,
# so without it a lookup would have to scan every row group.
_NESTED_ISSUE_COLS = {"issue_key", "fields"}
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#issue_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#issue_key": "11",
}


class CorruptDatasetError(OSError):
    """Raised when the stored data does not match what was written."""


def _audit_aggregates(schema: StructType, partition_by: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count and a checksum of the columns that Spark can hash."""
    hashable_cols = [
        (
            null_to_empty(quoted(column.name))
            if column.name in partition_by
            else quoted(column.name)
        )
        for column in schema
        if not any(
            type_name in column.dataType.simpleString()
            for type_name in ("map<", "variant")
        )
    ]
    checksum = null_to_zero(F.bit_xor(F.xxhash64(F.lit(0), *hashable_cols)))
    return [F.count("*").alias("n_rows"), checksum.alias("checksum")]


@dataclass(frozen=True)
class Dataset:
    """A dataset's directory name (relative to its parent), schema and partition columns.

    An audited dataset stores its write metrics in `receipt`: the `n_rows` and `checksum` observed
    during the write, and the total file size as `n_bytes`.
    """

    name: str
    schema: dict[str, Any]
    partition_by: Sequence[str] = ()
    receipt: dict[str, int] | None = None

    @classmethod
    def write(
        cls,
        df: DataFrame,
        parent: Folder,
        name: str,
        partition_by: Sequence[str] = (),
        audited: bool = False,
    ) -> Dataset:
        """Write the DataFrame to a directory that does not exist yet.

        If `audited`, verify that the files contain as many rows as were written. This needs no
        second scan: rows are counted during the write, and Parquet footers hold the files' counts.
        """
        dataset = cls(name, df.schema.jsonValue(), list(partition_by))
        observation = Observation()
        output_df = (
            df.observe(observation, *_audit_aggregates(df.schema, partition_by))
            if audited
            else df
        )
        writer = output_df.write.options(
            **(
                _BLOOM_FILTER_OPTIONS
                if _NESTED_ISSUE_COLS <= set(output_df.columns)
                else {}
            )
        )
        writer.partitionBy(*partition_by).parquet(join_path(parent.path, name))
        if audited:
            dataset = replace(
                dataset, receipt={**observation.get, "n_bytes": parent.size_of(name)}
            )
            dataset._expect(parent, n_rows=dataset.read(parent).count())
        return dataset

    def metadata(self, column: str) -> dict[str, Any]:
        """Return a column's metadata from the stored schema."""
        return StructType.fromJson(self.schema)[column].metadata

    def read(self, parent: Folder) -> DataFrame:
        """Read the dataset as it was written, even if it is empty.

        Raises `CorruptDatasetError` if an audited dataset has lost or gained a file since then.
        """
        if self.receipt:
            self._expect(parent, n_bytes=self._n_bytes(parent))
        schema = StructType.fromJson(self.schema)
        df = parent.spark.read.schema(schema).parquet(join_path(parent.path, self.name))
        if not self.partition_by:
            return df
        # Spark stores an empty partition value as null, and moves partition columns to the end.
        return df.fillna("", list(self.partition_by)).select(*map(quoted, schema.names))

    def has_its_files(self, parent: Folder) -> bool:
        """Return whether the dataset would pass the size check in `read`, without reading rows."""
        return not self.receipt or self._n_bytes(parent) == self.receipt["n_bytes"]

    def verify(self, parent: Folder) -> None:
        """Scan an audited dataset in full and raise `CorruptDatasetError` if any value changed."""
        if not self.receipt:
            return
        df = self.read(parent)
        try:
            metrics = df.agg(*_audit_aggregates(df.schema, self.partition_by)).first()
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            path = join_path(parent.path, self.name)
            raise CorruptDatasetError(
                f"{path} has a file that cannot be read"
            ) from error
        self._expect(parent, **metrics.asDict())

    def _n_bytes(self, parent: Folder) -> int:
        return parent.size_of(self.name) if parent.has(self.name) else 0

    def _expect(self, parent: Folder, **metrics: int) -> None:
        for metric, actual in metrics.items():
            if actual != (expected := self.receipt[metric]):
                path = join_path(parent.path, self.name)
                raise CorruptDatasetError(
                    f"{path} has {metric} {actual}, but {expected} was written"
                )


def repartition_by_project(df: DataFrame) -> DataFrame:
    """Rebalance by project to avoid small files, while splitting large projects across tasks."""
    return df.hint("rebalance", "project")
