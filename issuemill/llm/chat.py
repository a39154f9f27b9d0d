"""Vectorized formatting of conversations into training text with a loss mask.

Strings are not built turn by turn. Each batch's segment lengths are converted to cumulative offsets
and then to scatter indices, which copy the markers, roles and contents into one preallocated Arrow
buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from issuemill.llm.batches import (
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    slice_rows_by_size,
    split_batches,
    build_string_array,
    unpack_string_array,
)
from issuemill.llm.frames import stored, sanitize_text

MAX_PART_TURNS = 4096
MAX_PART_BYTES = 1 << 22
# Multi-part conversation ids are hashed into this many slots to bound the broadcast size.
_HASH_FILTER_SLOTS = 1 << 20
# A turn range holding more than this many parts' worth of bytes is skewed: too large for one task.
_PARTS_PER_TASK = 16

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as `<turn>role<says>text</turn>` followed by a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker, as in `<\/turn>`. The only markers in the output are therefore the
    template's own, and removing each escaping backslash restores the original.
    """

    turn_start: str = "<turn>"
    text_start: str = "<says>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        is_tag = [re.fullmatch(r"<[^<>\\]+>", marker) for marker in set(self.markers)]
        if len(is_tag) < 3 or not all(is_tag):
            raise ValueError("markers must be three different tags, such as <turn>")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in self.markers:
            texts = pc.replace_substring(texts, marker, f"<\\{marker[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in the formatted text."""
        for turn in formatted.split(f"{self.turn_end}\n")[:-1]:
            role, text = turn.removeprefix(self.turn_start).split(self.text_start)
            yield self.unescape(role), self.unescape(text)


def _render_turns(template: ChatTemplate, parts: pa.ListArray) -> dict[str, pa.Array]:
    """Render each list of turns into `text` and `loss_spans`."""
    turn_offsets, turns = unpack_list_array(parts)
    roles = turns.field("role")
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(roles),
        pa.repeat(template.text_start, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(f"{template.turn_end}\n", len(turns)),
    ]
    n_segments, content_idx = len(segments), 3

    sources = [unpack_string_array(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for offsets, _ in sources])
    byte_starts = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_starts[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, (offsets, data) in enumerate(sources):
        shifts = byte_starts[segment_idx:-1:n_segments] - offsets[:-1]
        output[np.arange(len(data)) + np.repeat(shifts, lengths[:, segment_idx])] = data

    char_starts = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    trained_roles = pa.array(template.trained_roles, roles.type)
    is_trained = pc.is_in(roles, trained_roles).to_numpy(zero_copy_only=False)
    part_starts = np.repeat(
        char_starts[n_segments * turn_offsets[:-1]], np.diff(turn_offsets)
    )
    bounds = [
        char_starts[idx::n_segments] - part_starts
        for idx in (content_idx, content_idx + 1)
    ]
    spans = pa.StructArray.from_arrays(
        [bound[is_trained] for bound in bounds], ["start", "end"]
    )
    return {
        "text": build_string_array(
            byte_starts[n_segments * turn_offsets], buffer, pa.string()
        ),
        "loss_spans": build_list_array(
            lengths_to_offsets(is_trained)[turn_offsets], spans
        ),
    }


def _format_parts(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_rows_by_size(batch["n_bytes"].to_numpy()):
            keys = {name: batch[name][row_slice] for name in ("conv_id", "part")}
            yield pa.RecordBatch.from_pydict(
                keys | _render_turns(template, batch["turns"][row_slice])
            )


def _entries(turns: DataFrame, template: ChatTemplate, part_turns: int) -> DataFrame:
    """Convert each turn to a sortable `entry` with its turn range (`stretch`) and `n_bytes`.

    `slot` is a hash of the conversation id. `share` is 0 unless `_range_partition_entries` splits
    the turn range across partitions.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    message_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    markup_length = len("".join(template.markers))
    n_bytes = (
        F.octet_length("entry.role").cast("long")
        + F.octet_length("entry.text")
        + markup_length
    )
    return turns.select(
        F.col("conv_id").cast("long"),
        F.pmod(F.hash(F.col("conv_id").cast("long")), _HASH_FILTER_SLOTS).alias("slot"),
        F.floor(turn / part_turns).alias("stretch"),
        F.lit(0).alias("share"),
        F.struct(turn.alias("turn"), *message_cols).alias("entry"),
    ).withColumn("n_bytes", n_bytes)


def _find_long_conversations(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Return each `slot` with a multi-part conversation; `is_crowded` flags skewed turn ranges."""
    n_bytes = F.col("n_bytes")
    conversation_keys = ["slot", "conv_id"]
    slots = (
        entries.groupBy(*conversation_keys, "stretch")
        .agg(F.sum(n_bytes).alias("n_bytes"))
        .groupBy(conversation_keys)
        .agg(F.count("*").alias("n_stretches"), F.max(n_bytes).alias("n_bytes"))
        .where((F.col("n_stretches") > 1) | (n_bytes > part_bytes))
        .groupBy("slot")
        .agg((F.max(n_bytes) > _PARTS_PER_TASK * part_bytes).alias("is_crowded"))
    )
    return stored(slots, "long-conversations")


def _split_by_slots(
    entries: DataFrame, slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the entries into those in the given slots and the rest."""
    slot_filter = F.broadcast(slots.select("slot"))
    return entries.join(slot_filter, "slot", "left_semi"), entries.join(
        slot_filter, "slot", "left_anti"
    )


def _range_partition_entries(entries: DataFrame) -> DataFrame:
    """Range-partition the entries and record the partition id as `share`, which follows turn order.

    Duplicate rows get a unique id as a tiebreaker. The id is materialized first so that a retried
    task assigns them to the same partitions.
    """
    numbered = stored(
        entries.withColumn("copy", F.monotonically_increasing_id()), "crowded-turns"
    )
    partitioned = numbered.repartitionByRange("conv_id", "entry", "copy").drop("copy")
    return stored(
        partitioned.withColumn("share", F.spark_partition_id()), "spread-turns"
    )


def _group_into_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the sorted `turns` of each `part`: a turn range, or a chunk of an oversized one."""
    n_bytes = F.col("n_bytes")
    partition_keys = ["conv_id", "stretch", "share"]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("entry")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_idx = F.floor((F.sum(n_bytes).over(running_window) - n_bytes) / part_bytes)
    return (
        entries.withColumn(
            "piece", F.shiftleft(F.col("share").cast("long"), 32) + chunk_idx
        )
        .groupBy(*partition_keys, "piece")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("turns"),
            F.sum(n_bytes).alias("n_bytes"),
        )
        .select(
            "conv_id", F.struct("stretch", "piece").alias("part"), "turns", "n_bytes"
        )
    )


def _format_entries(
    entries: DataFrame,
    multipart_slots: DataFrame,
    template: ChatTemplate,
    part_bytes: int,
) -> DataFrame:
    if not (skewed_slots := multipart_slots.where("is_crowded")).isEmpty():
        skewed, non_skewed = _split_by_slots(entries, skewed_slots)
        entries = non_skewed.unionByName(_range_partition_entries(skewed))
    schema = """conv_id long, part struct<stretch: long, piece: long>, text string,
        loss_spans array<struct<start: long, end: long>>"""
    return _group_into_parts(entries, part_bytes).mapInArrow(
        partial(_format_parts, template), schema
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_PART_TURNS,
    part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Format `conv_id`, `turn`, `role` and `text` into `conv_id`, `part`, `text` and `loss_spans`.

    Loss spans are half-open code-point ranges of `text`, one for the content of each turn with a
    trained role. A conversation normally produces one row. So that long conversations need not fit
    in one task, a new part starts at every turn number that is a multiple of `part_turns` and after
    about `part_bytes`. Concatenating the parts in `part` order gives the full conversation. A
    single turn is never split, regardless of length.

    Null roles and texts are treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Rows with
    a null id form one conversation. Other columns are ignored, and empty input produces no rows.

    The texts are scanned for their sizes and then shuffled once. If turn numbers cannot split a
    large conversation (for example, when they are null or all equal), it is first range-partitioned
    across tasks. Its part boundaries may then vary between runs, but the concatenated text is the
    same.
    """
    entries = _entries(turns, template, part_turns)
    return _format_entries(
        entries, _find_long_conversations(entries, part_bytes), template, part_bytes
    )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests


def _digest_parts(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in split_batches(batches, "text") for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(template, *group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, _AUDIT_SCHEMA)


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums to reconcile against the source.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each newline-terminated role
    and text; `loss_chars` and `loss_sha256` over the unescaped text in the loss spans; and
    `formatted_chars`. SHA-256 cannot be parallelized, so a conversation's parts are hashed in order.
    """
    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        partial(_digest_parts, template), from_arrow_schema(_AUDIT_SCHEMA)
    )


def format_and_audit(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_PART_TURNS,
    part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Compute `audit_formatted(format_conversations(...))` with about half the shuffle volume.

    Single-part conversations are audited in the task that formats them. Only conversations that may
    have multiple parts are shuffled again.
    """

    def audit_single_part(entries: DataFrame) -> DataFrame:
        return _group_into_parts(entries, part_bytes).mapInArrow(
            lambda batches: _digest_parts(template, _format_parts(template, batches)),
            from_arrow_schema(_AUDIT_SCHEMA),
        )

    entries = _entries(turns, template, part_turns)
    multipart_slots = _find_long_conversations(entries, part_bytes)
    if multipart_slots.isEmpty():
        return audit_single_part(entries)

    multipart_entries, single_part_entries = _split_by_slots(entries, multipart_slots)
    formatted = _format_entries(
        multipart_entries, multipart_slots, template, part_bytes
    )
    return audit_single_part(single_part_entries).union(
        audit_formatted(formatted, template)
    )
