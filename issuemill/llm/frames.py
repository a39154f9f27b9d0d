"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty, quoted
from issuemill.operators.groups import Groups
from issuemill.storage.scratch import scratch_folder

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A single row can be a megabyte, so keep row groups small and check their size early.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 8,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of the setting's previous values, restored as in-flight writes finish.
_SAVED_CLEANUP_SETTINGS: dict[SparkSession, list[str]] = {}
_CLEANUP_SETTINGS_LOCK = Lock()


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(null_to_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select Arrow-compatible `doc_id` and `text`, dropping other columns to avoid name collisions.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct so their names cannot collide with temporary columns."""
    return F.struct(*[quoted(name) for name in df.columns]).alias("row")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last concurrent write finishes."""
    with _CLEANUP_SETTINGS_LOCK:
        _SAVED_CLEANUP_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CLEANUP_SETTINGS_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _SAVED_CLEANUP_SETTINGS[spark].pop())


def write_compact(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new folder as Parquet and read it back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough disk
    for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in shared scratch storage so it survives executor loss."""
    return write_compact(df, scratch_folder(df.sparkSession, label))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join on keys that may be skewed in `df`, splitting hot keys by `salt_col`."""
    return Groups.of(df, keys, [salt_col]).join(df, other, how)


def blocks_needed(n_rows: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed to hold `n_rows`, with a minimum of one."""
    return F.greatest(F.ceil(n_rows / rows_per_block), F.lit(1))


def collect_most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows with the highest counts from a materialized table.

    The cutoff comes from a log-scale histogram with four bins per doubling, which avoids a sort.
    """
    log_bin = F.floor(4 * F.log2(count_col))
    for cutoff_bin, n_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        if (max_rows := max_rows - n_rows) < 0:
            return counts.filter(log_bin > cutoff_bin).toArrow()
    return counts.toArrow()
