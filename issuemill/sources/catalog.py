"""Read the catalog of visible projects from a JSON Lines export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.schemas import TEXT, nullable_struct

_CATALOG_SCHEMA = nullable_struct(key=TEXT, name=TEXT, unreadable=TEXT)


@dataclass(frozen=True)
class CatalogExport:
    """JSON Lines files with one object per project. Only `key` and `name` are read."""

    spark: SparkSession
    path: str

    def _lines(self) -> DataFrame:
        raw_df = self.spark.read.json(
            self.path, _CATALOG_SCHEMA, columnNameOfCorruptRecord="unreadable"
        )
        return raw_df.withColumn(
            "is_project", F.isnull("unreadable") & F.isnotnull("key")
        )

    def projects(self) -> DataFrame:
        """Return one row per distinct key, taking the minimum name if exports conflict."""
        return (
            self._lines()
            .filter("is_project")
            .groupBy(F.col("key").alias("project"))
            .agg(F.min("name").alias("project_name"))
        )

    def count_unreadable(self) -> int:
        """Count the lines that are malformed JSON or have no project key."""
        return self._lines().filter(~F.col("is_project")).count()
