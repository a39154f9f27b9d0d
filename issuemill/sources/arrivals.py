"""Streaming sources that read Parquet files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from issuemill.sources.tracker import Tracker
from issuemill.storage.scratch import scratch_folder

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and new Parquet files in `folder`, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replayed(tracker: Tracker, table: str, min_batches: int = 3) -> DataFrame:
    """Replay a stored table in at least `min_batches` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    spark = tracker.spark
    path = tracker.path(table)
    schema = tracker.schema(table)
    df = tracker.read(table)
    if _count_files(df) < min_batches:
        path = scratch_folder(spark, table)
        df.write.option("maxRecordsPerFile", -(-df.count() // min_batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = min(max(_count_files(df) // min_batches, 1), FILES_PER_BATCH)
    return read_file_stream(spark, path, schema, files_per_batch)


def _count_files(df: DataFrame) -> int:
    # Count in the JVM: `DataFrame.inputFiles` would make one Py4J call per file name.
    return len(df._jdf.inputFiles())
