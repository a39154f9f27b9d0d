"""Composable representation of the alignment between two tokenizations of a byte range.

A *segment* is three packed arrays: the `a` token ids, the `b` token ids, and `steps`, which has one
flag per token end offset indicating whether A, B or both end a token there. Each step is one
alignment link between the two tokens containing the preceding byte. A step where both end is a
shared boundary and closes a group.

A *fragment* stores the tokens that end within a byte range as three segments: the open `prefix`
through the first shared boundary, whose group may have started earlier; the `closed` groups; and
the open `suffix` after the last shared boundary. With no shared boundary, everything is suffix.
Fragments form a monoid under `compose`, so a document's fragments can be merged associatively.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.llm.batches import (
    lengths_to_offsets,
    build_string_array,
    unpack_string_array,
)

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

SEGMENT_FIELDS = ("a", "b", "steps")
_FRAGMENT_PARTS = ("prefix", "closed", "suffix")
_SEGMENT_SCHEMA = "struct<a:binary,b:binary,steps:binary>"
FRAGMENT_SCHEMA = f"struct<prefix:{_SEGMENT_SCHEMA},closed:{_SEGMENT_SCHEMA},suffix:{_SEGMENT_SCHEMA},is_lossless:boolean>"


def _concat_segments(*segments: Column) -> Column:
    empty = F.lit(b"")
    return F.struct(
        *[
            F.concat(empty, *[segment[n] for segment in segments]).alias(n)
            for n in SEGMENT_FIELDS
        ]
    )


def _build_fragment(
    prefix: Column, closed: Column, suffix: Column, is_lossless: Column
) -> Column:
    return F.struct(prefix, closed, suffix, is_lossless).cast(FRAGMENT_SCHEMA)


def identity() -> Column:
    """Return the empty fragment, the identity element of `compose`."""
    return _build_fragment(
        _concat_segments(), _concat_segments(), _concat_segments(), F.lit(True)
    )


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges, joining the left suffix to the right prefix."""
    is_lossless = left["is_lossless"] & right["is_lossless"]
    boundary_segment = _concat_segments(left["suffix"], right["prefix"])
    right_open_parts = (
        left["prefix"],
        left["closed"],
        _concat_segments(left["suffix"], right["suffix"]),
    )
    left_open_parts = (boundary_segment, right["closed"], right["suffix"])
    both_closed_parts = (
        left["prefix"],
        _concat_segments(left["closed"], boundary_segment, right["closed"]),
        right["suffix"],
    )
    return (
        F.when(
            F.length(right["prefix"]["steps"]) == 0,
            _build_fragment(*right_open_parts, is_lossless),
        )
        .when(
            F.length(left["prefix"]["steps"]) == 0,
            _build_fragment(*left_open_parts, is_lossless),
        )
        .otherwise(_build_fragment(*both_closed_parts, is_lossless))
    )


def whole(fragment: Column) -> list[Column]:
    """Return a full document's arrays, treating its prefix as closed; empty unless lossless."""
    segment = _concat_segments(fragment["prefix"], fragment["closed"])
    return [
        F.when(fragment["is_lossless"], segment[n]).otherwise(b"").alias(n)
        for n in SEGMENT_FIELDS
    ]


def split_into_fragments(
    ids: list[np.ndarray],
    ends: list[np.ndarray],
    ranges: np.ndarray,
    is_lossless: np.ndarray,
) -> pa.StructArray:
    """Build one fragment per row of ascending `ranges` from A's and B's token ids and end offsets."""
    end_flags = np.zeros(1 + ends[0].max(initial=0), np.uint8)
    end_flags[ends[0]] = A_ENDS
    end_flags[ends[1]] |= B_ENDS
    step_ends = np.flatnonzero(end_flags)
    steps = end_flags[step_ends]

    start, end = ranges.T
    shared_ends = np.concatenate([[0], step_ends[steps == BOTH_END], [len(end_flags)]])
    first_shared = shared_ends[np.searchsorted(shared_ends, start, "right")]
    last_shared = shared_ends[np.searchsorted(shared_ends, end, "right") - 1]
    split_points = np.column_stack(
        [
            start,
            np.where(first_shared <= end, first_shared, start),
            last_shared.clip(start),
            end,
        ]
    )

    def split_into_parts(values: np.ndarray, value_ends: np.ndarray) -> list[pa.Array]:
        offsets = (
            np.searchsorted(value_ends, split_points.ravel(), "right") * values.itemsize
        )
        slices = build_string_array(offsets, values, pa.binary())
        # Skip every fourth slice, which is the gap between two ranges.
        return [slices[part::4] for part in range(len(_FRAGMENT_PARTS))]

    arrays = map(split_into_parts, [*ids, steps], [*ends, step_ends])
    segments = [
        pa.StructArray.from_arrays(part, SEGMENT_FIELDS) for part in zip(*arrays)
    ]
    return pa.StructArray.from_arrays(
        [*segments, is_lossless], [*_FRAGMENT_PARTS, "is_lossless"]
    )


@dataclass(frozen=True)
class AlignedSegments:
    """Concatenated segments of complete documents, with each document's offset into `steps`."""

    a: np.ndarray
    b: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, id_type: np.dtype) -> AlignedSegments:
        a, b = (unpack_string_array(batch[name])[1].view(id_type) for name in "ab")
        offsets, steps = unpack_string_array(batch["steps"])
        return cls(a, b, steps, offsets)

    def tokens_before(self, side: int) -> np.ndarray:
        """Return how many tokens of one side have ended before each step, followed by the total."""
        return lengths_to_offsets(self.steps & side != 0)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, A token id and B token id of each link."""
        doc_indices = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        a_indices = self.tokens_before(A_ENDS)[:-1]
        b_indices = self.tokens_before(B_ENDS)[:-1]
        return doc_indices, self.a.take(a_indices), self.b.take(b_indices)

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document offsets into the groups, and group offsets into the A and B ids."""
        group_starts = np.append(0, np.flatnonzero(self.steps == BOTH_END) + 1)
        a_offsets, b_offsets = (
            self.tokens_before(side)[group_starts] for side in (A_ENDS, B_ENDS)
        )
        return np.searchsorted(group_starts, self.offsets), a_offsets, b_offsets

    def totals(self, step_values: np.ndarray) -> np.ndarray:
        """Sum per-step values by document."""
        return np.diff(lengths_to_offsets(step_values)[self.offsets])
