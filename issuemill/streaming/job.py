"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.dates import timestamp_literal
from issuemill.session import is_local
from issuemill.storage.files import join_path
from issuemill.storage.tables import (
    MergeFunction,
    BucketedMergeTable,
    MergeTable,
    VersionedTable,
)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    To restart a job, create a new instance with the same folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables from a micro-batch, which may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last processed micro-batch."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .foreachBatch(self._run_batch)
        )
        with _local_shuffle_partitions(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the whole batch also commits the state store, even if nothing is written.
        with cached(batch):
            self.on_batch(batch, batch_id)

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.folder, name))

    def _merge_table(
        self, name: str, keys: Sequence[str], merge_fn: MergeFunction
    ) -> MergeTable:
        return MergeTable(self.spark, join_path(self.folder, name), keys, merge_fn)

    def _keyed_table(
        self, name: str, keys: Sequence[str], merge_fn: MergeFunction
    ) -> BucketedMergeTable:
        return BucketedMergeTable(
            self.spark, join_path(self.folder, name), keys, merge_fn
        )


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless set explicitly.

    A stream keeps a state store for each partition, and Spark's default of 200 is never coalesced.
    """
    if (
        not is_local(spark)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is not None
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within the context. Preserves lineage and provides size stats."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    Unlike `dropDuplicates`, this uses partial aggregation to reduce duplicates before the shuffle.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def get_time_bounds(
    batch: DataFrame, column: str, margin: timedelta
) -> tuple[Column, Column]:
    """Return the min and max timestamps padded by `margin`, or nulls for an empty batch.

    The bounds are literals, so Parquet predicate pushdown can skip rows the batch cannot affect.
    """
    earliest, latest = batch.agg(F.min(column), F.max(column)).first()
    if earliest is None:
        return F.lit(None), F.lit(None)
    return timestamp_literal(earliest - margin), timestamp_literal(latest + margin)
