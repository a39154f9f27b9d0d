"""Exact deduplication using an extendible hash index on shared storage.

See Fagin et al., "Extendible Hashing" (1979). The index is a folder containing two tables:

    directory/    one slot per hash prefix, mapping it to a bucket
    entries/      every row, keyed by bucket, page, hash and position in the collision chain

A bucket is a range of hashes. A bucket with too much distinct text splits in two, and the directory
doubles when a bucket needs more bits than the global depth. Splitting cannot separate duplicates of
one text, so a bucket skewed by duplicates gets overflow pages. Each page is processed by one task,
which chains texts with the same hash and compares their bytes, so a hash collision never produces a
false duplicate.

Only DataFrame functions are used, and the texts are shuffled once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.llm.frames import stored, row_as_struct, write_compact
from issuemill.storage.files import join_path

# The directory is broadcast, so cap it at 2 ** 20 slots. Buckets at this depth grow without splitting.
MAX_DEPTH = 20
_PAGE_ENTRY_COLUMNS = ["bucket", "page", "hash", "chain_no"]


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _build_directory(hash_sizes: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Split buckets until none is overfull, and return the directory slots and global depth."""
    # A single very long text cannot be split, so cap its contribution to the bucket's load.
    load = F.sum(F.least("text_bytes", F.lit(max(bucket_bytes // 8, 1))))
    total_load = hash_sizes.agg(load).first()[0] or 0
    # Start doubling from this depth, since buckets would be overfull at any smaller one.
    depth = min(max(total_load // bucket_bytes, 1).bit_length() - 1, MAX_DEPTH)
    slots = hash_sizes.sparkSession.range(1 << depth).select(
        F.col("id").alias("slot"),
        F.col("id").alias("prefix"),
        F.lit(depth).alias("depth"),
    )
    bucket_window = Window.partitionBy("depth", "prefix")
    while True:
        slot_loads = hash_sizes.groupBy(_hash_prefix(depth).alias("slot")).agg(
            load.alias("load"), F.sum("all_bytes").alias("all_bytes")
        )
        bucket_totals = {
            name: F.sum(name).over(bucket_window) for name in ("load", "all_bytes")
        }
        slots = stored(
            slots.join(slot_loads, "slot", "left").withColumns(bucket_totals).fillna(0),
            "directory",
        )
        is_overfull = F.col("load") > bucket_bytes
        if depth == MAX_DEPTH or slots.filter(is_overfull).isEmpty():
            page_bytes = 2 * F.greatest("load", F.lit(bucket_bytes))
            return (
                slots.select(
                    "slot",
                    F.expr(f"shiftleft(prefix, {depth} - depth)").alias("bucket"),
                    F.greatest(F.ceil(F.col("all_bytes") / page_bytes), F.lit(1)).alias(
                        "n_pages"
                    ),
                ),
                depth,
            )
        depth += 1
        child_slots = F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1))
        slots = slots.withColumn("slot", child_slots).select(
            "slot",
            F.when(is_overfull, F.col("slot"))
            .otherwise(F.col("prefix"))
            .alias("prefix"),
            F.when(is_overfull, depth).otherwise(F.col("depth")).alias("depth"),
        )


def _entries(rows: DataFrame) -> DataFrame:
    """Build the index entries, storing each distinct text once per page, on its kept row."""
    chain_window = Window.partitionBy("bucket", "page", "hash")
    dedup_window = Window.partitionBy("bucket", "page", "hash", "folded").orderBy(
        F.desc("doc_id")
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = rows.repartition("bucket", "page").select(
        "*",
        F.col("row.doc_id").alias("doc_id"),
        fold_ascii_case(F.col("row.text")).alias("folded"),
    )
    ranked = partitioned.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(dedup_window) == 1,
        }
    )
    return ranked.withColumns(
        {
            "chain_no": F.dense_rank().over(chain_window.orderBy("folded")),
            "text_sha256": F.sha2("folded", 256),
            "row": F.when(F.col("kept"), F.col("row")),
        }
    ).drop("folded")


class TextIndex:
    """Deduplication index over `doc_id` and `text`, written to a new folder at `path`.

    Texts of any length are duplicates if they are identical after ASCII case folding; null is
    treated as empty. Each duplicate group keeps the row with the largest id, with null ids ranked
    lowest. If several rows tie on that id, exactly one is kept. Other columns are passed through
    regardless of their names, and empty input produces an empty index.

    Each bucket holds about `bucket_bytes` of distinct text. Setting `hash_bits` below 64 only
    lengthens the collision chains.
    """

    def __init__(
        self,
        docs: DataFrame,
        path: str,
        bucket_bytes: int = 1 << 21,
        hash_bits: int = 64,
    ) -> None:
        text = null_to_empty("row.text")
        # Full lowercasing is faster than ASCII folding and still gives duplicates the same hash.
        text_hash = F.shiftleft(F.xxhash64(F.lower(text)), 64 - hash_bits)
        rows = docs.select(row_as_struct(docs)).withColumn("hash", text_hash)
        n_bytes = F.octet_length(text).cast("long") + 64
        hash_sizes = rows.groupBy("hash").agg(
            F.max(n_bytes).alias("text_bytes"), F.sum(n_bytes).alias("all_bytes")
        )
        directory, self.depth = _build_directory(
            stored(hash_sizes, "text-hashes"), bucket_bytes
        )
        self.directory = write_compact(directory, join_path(path, "directory"))

        bucketed = (
            rows.withColumn("slot", _hash_prefix(self.depth))
            .join(F.broadcast(self.directory), "slot", "left")
            .withColumn("page", F.pmod(F.xxhash64("row.doc_id"), "n_pages"))
        )
        self.entries = write_compact(
            _entries(bucketed.drop("slot")), join_path(path, "entries")
        )

    def _overflow_heads(self) -> DataFrame:
        """Rank the kept rows of overflow pages across their bucket; one row per page and text."""
        dedup_window = Window.partitionBy("hash", fold_ascii_case(F.col("row.text")))
        return self.entries.filter("n_pages > 1 and kept").withColumns(
            {
                "keep_id": F.max("keep_id").over(dedup_window),
                "group_size": F.sum("group_size").over(dedup_window),
                "page_wins": F.row_number().over(
                    dedup_window.orderBy(F.desc("doc_id"), "page")
                )
                == 1,
            }
        )

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and case-folded `text_sha256`."""
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        page_winners = self._overflow_heads().select(
            *_PAGE_ENTRY_COLUMNS, "keep_id", "group_size", "page_wins"
        )
        overflow = (
            self.entries.filter("n_pages > 1")
            .drop("keep_id", "group_size")
            .join(page_winners, _PAGE_ENTRY_COLUMNS)
            .withColumn("kept", F.col("kept") & F.col("page_wins"))
        )
        return (
            self.entries.filter("n_pages = 1")
            .select(columns)
            .union(overflow.select(columns))
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        overflow = self._overflow_heads().filter("page_wins").select("row.*")
        return (
            self.entries.filter("n_pages = 1 and kept").select("row.*").union(overflow)
        )
