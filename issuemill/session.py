"""SparkSession configuration tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a second, slower parse of pages that contain duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Push filters down to `SearchTable` to limit the requests it makes.
    "spark.sql.python.filterPushdown.enabled": "true",
    # One row can hold a page of a thousand issues, so the default batch size of 4,096 is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Capturing a Python call site for every expression dominates planning time for wide mappings.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports and micro-batches reuse the same generated code, so cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streams never drop late rows, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Batch jobs favor throughput over short GC pauses. A capped young generation reuses its memory,
# whereas a growing one spends much of a short job waiting for the OS to allocate new pages.
# A larger metaspace threshold avoids the full GCs that loading Spark's classes would trigger.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:MaxNewSize=1g -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Listing local directories on the driver is faster than launching a job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if `local_cores` is set, else on spark-submit's master."""
    deploy_settings = _local_settings(local_cores) if local_cores else CLUSTER_SETTINGS
    conf = {**SETTINGS, **deploy_settings, **(settings or {})}
    return SparkSession.builder.appName("issuemill").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
