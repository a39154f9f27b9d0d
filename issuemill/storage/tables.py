"""Versioned tables with overwrite, append and merge writes. Each supports one writer at a time."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_zero, quoted
from issuemill.storage.datasets import Dataset
from issuemill.storage.files import Folder, join_path

MergeFunction = Callable[[DataFrame], DataFrame]

BUCKET_ROWS_SETTING = "spark.issuemill.bucketRows"
DEFAULT_BUCKET_ROWS = 100_000
# Cap the bucket count to bound the list of buckets to read. Past the cap, buckets grow instead.
_MAX_BUCKETS = 1 << 16
_BUCKET_COL = "bucket_no"

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
_SIEVE_WORDS = 1 << 19


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its datasets and the ID of the last micro-batch they include."""

    number: int = 0
    datasets: tuple[Dataset, ...] = ()
    batch_id: int = -1


class VersionedTable:
    """A table of Parquet datasets, tracked by the latest commit marker in `_versions`.

    Writes with a streaming `batch_id` are idempotent: a batch that is already committed is
    skipped when Spark replays it after a failure. With `audited`, data is committed only after
    verifying that the written files contain every row (see `Dataset`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_datasets: int = 12,
        audited: bool = False,
    ) -> None:
        self.folder = Folder(spark, path)
        self.audited = audited
        self.partition_by = partition_by
        self.max_datasets = max_datasets
        self._markers = Folder(spark, join_path(path, "_versions"))

    def current(self) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been committed."""

        def is_missing(version: int) -> bool:
            return not self._markers.has(f"{version}.json")

        # Versions are consecutive from 1, so an exponential search avoids listing every marker.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return TableVersion()
        marker = self._markers.read_marker(f"{version}.json")
        return TableVersion(
            version, tuple(Dataset(**d) for d in marker["datasets"]), marker["batch_id"]
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._markers.has("1.json")

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self.current().batch_id

    def stage(
        self, frame: DataFrame, partition_by: Sequence[str] | None = None
    ) -> Dataset:
        """Write a dataset that is not visible to readers until it is committed."""
        partition_by = self.partition_by if partition_by is None else partition_by
        name = f"data-{uuid.uuid4().hex}"
        return Dataset.write(frame, self.folder, name, partition_by, self.audited)

    def commit(
        self,
        base_version: TableVersion,
        datasets: Sequence[Dataset],
        batch_id: int | None = None,
    ) -> None:
        """Commit the datasets as the next version after `base_version`."""
        marker = {
            "datasets": [asdict(dataset) for dataset in datasets],
            "batch_id": base_version.batch_id if batch_id is None else batch_id,
        }
        self._markers.add_marker(f"{base_version.number + 1}.json", marker)

    def replace(self, frame: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        if not self.includes(batch_id):
            self.commit(self.current(), [self.stage(frame)], batch_id)

    def add(self, frame: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. The cost scales with the number of new rows, not with the table size."""
        if self.includes(batch_id):
            return
        base_version = self.current()
        datasets = [*base_version.datasets, self.stage(self._combine(frame))]
        if len(datasets) > self.max_datasets:
            datasets = self._compacted(datasets)
        self.commit(base_version, datasets, batch_id)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._union(self.datasets())

    def datasets(self) -> tuple[Dataset, ...]:
        """Return the datasets of the current version, oldest first."""
        datasets = self.current().datasets
        if not datasets:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return datasets

    def obsolete_folders(self) -> list[str]:
        """List unreferenced data folders, safe to delete once no job reads or writes the table."""
        in_use = {dataset.name for dataset in self.current().datasets}
        return [
            n for n in self.folder.names() if n.startswith("data-") and n not in in_use
        ]

    def _union(self, datasets: Sequence[Dataset]) -> DataFrame:
        return union_all([dataset.read(self.folder) for dataset in datasets])

    def _combine(self, frame: DataFrame) -> DataFrame:
        return frame

    def _compacted(self, datasets: list[Dataset]) -> list[Dataset]:
        """Compact the newest datasets, skipping older ones larger than all later ones combined."""
        sizes = [self.folder.size_of(dataset.name) for dataset in datasets]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return [
            *datasets[:start],
            self.stage(self._combine(self._union(datasets[start:]))),
        ]


def _split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match a key in `keys_df` and the rest.

    Uses a single-hash Bloom filter, so false positives are possible. Rows with the same key always
    end up on the same side of the split.
    """
    key_hash = F.xxhash64(F.lit(0), *[F.col(key).cast("string") for key in keys])
    word_index = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = null_to_zero("_bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


class MergeTable(VersionedTable):
    """A merge-on-read table that combines new rows with stored rows of the same key.

    `merge_fn` defines the merge, e.g. keeping the latest row or summing counts. It must preserve
    the columns and give the same result however the rows are batched. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        max_datasets: int = 12,
    ) -> None:
        super().__init__(spark, path, max_datasets=max_datasets)
        self.keys = list(keys)
        self.fold = merge_fn

    def _combine(self, frame: DataFrame) -> DataFrame:
        return self.fold(frame)

    def read(self) -> DataFrame:
        """Read the merged rows. A Bloom filter avoids shuffling base rows with unchanged keys."""
        base_dataset, *delta_datasets = self.datasets()
        base_df = base_dataset.read(self.folder)
        if not delta_datasets:
            return base_df
        delta_df = self._union(delta_datasets)
        base_df = base_df.select(
            *self.keys, *map(quoted, base_df.drop(*self.keys).columns)
        )
        candidates, unchanged = _split_by_key_filter(base_df, delta_df, self.keys)
        return union_all([unchanged, self.fold(union_all([candidates, delta_df]))])

    def unmerged(self) -> DataFrame:
        """Read the rows without merging, so callers can filter by key before applying `fold`."""
        return super().read()


class DeduplicatingTable(MergeTable):
    """A merge table whose merge function selects one row per key, so duplicates are harmless."""

    def load(self, frame: DataFrame) -> None:
        """Bulk load rows with few duplicate keys, without shuffling them if the table is empty.

        The initial load writes the rows as is, then the deduplicated rows for any duplicate keys
        as the first delta.
        """
        base_version = self.current()
        if base_version.datasets:
            self.add(frame)
            return
        datasets = [self.stage(frame)]
        staged_df = self._union(datasets)
        duplicate_keys = (
            staged_df.groupBy(self.keys).agg(F.count("*").alias("_n")).filter("_n > 1")
        )
        candidates, _ = _split_by_key_filter(staged_df, duplicate_keys, self.keys)
        self.commit(base_version, [*datasets, self.stage(self.fold(candidates))])


class BucketedMergeTable(MergeTable):
    """A merge table bucketed by key hash, so a batch reads only the buckets containing its keys.

    Each dataset is partitioned by bucket. The bucket count is a power of two that scales with the
    dataset size, which keeps the cost of a key lookup roughly constant as the table grows.
    """

    def stage(
        self, frame: DataFrame, partition_by: Sequence[str] | None = None
    ) -> Dataset:
        target_rows = int(
            frame.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        n_buckets = min(1 << (frame.count() // target_rows).bit_length(), _MAX_BUCKETS)
        bucket = self._bucket(n_buckets).alias(
            _BUCKET_COL, metadata={"n_buckets": n_buckets}
        )
        return super().stage(
            frame.select("*", bucket).hint("rebalance", _BUCKET_COL), [_BUCKET_COL]
        )

    def buckets_of(self, batch: DataFrame) -> DataFrame:
        """Read the unmerged rows of every bucket that a key in the batch hashes to."""
        bucket_counts = [
            (dataset, dataset.metadata(_BUCKET_COL)["n_buckets"])
            for dataset in self.datasets()
        ]
        finest_bucket = self._bucket(max(n_buckets for _, n_buckets in bucket_counts))
        batch_buckets = batch.agg(F.collect_set(finest_bucket)).first()[0]
        pruned_dfs = []
        for dataset, n_buckets in bucket_counts:
            bucket_ids = (
                ", ".join({str(bucket % n_buckets) for bucket in batch_buckets})
                or "null"
            )
            pruned_dfs.append(
                dataset.read(self.folder).filter(f"{_BUCKET_COL} in ({bucket_ids})")
            )
        return union_all(pruned_dfs).drop(_BUCKET_COL)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), n_buckets)

    def _union(self, datasets: Sequence[Dataset]) -> DataFrame:
        return super()._union(datasets).drop(_BUCKET_COL)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns and nested fields with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def publish(
    frame: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    audited: bool = False,
) -> DataFrame:
    """Overwrite the table `name` in `folder` with the given rows and read it back."""
    table = VersionedTable(
        frame.sparkSession, join_path(folder, name), partition_by, audited=audited
    )
    table.replace(frame)
    return table.read()


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    return VersionedTable(spark, join_path(folder, name)).read()
