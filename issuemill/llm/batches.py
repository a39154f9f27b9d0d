"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input, so limit the text processed at once.
SLICE_BYTES = 1 << 21
_PIECE_BATCH_SIZE = 1 << 13


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the zero-based offsets and flat values of a list array with no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten()


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and a zero-copy byte view of a string array with no nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_string_array(
    offsets: np.ndarray, data: np.ndarray | pa.Buffer, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from offsets and bytes, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert a string array to a list via NumPy, which is several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def slice_rows_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose total size exceeds `limit` by at most one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `limit` bytes in `column`. Rows are never split."""
    for batch in batches:
        for rows in slice_rows_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[rows]


def sum_by_key(
    counts: Iterable[tuple[np.ndarray, np.ndarray]], max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (keys, counts) arrays within a task, yielding rows of `key` and `n`.

    Buffers about `max_rows` rows. Beyond that, partial sums may be flushed, so a key can appear
    more than once in the output.
    """

    def aggregate(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    buffered: list[pa.Table] = []
    for keys, values in counts:
        buffered.append(pa.table({"key": keys, "n": values}))
        if sum(map(len, buffered)) > max_rows:
            buffered = [aggregate(buffered)]
            if len(buffered[0]) > max_rows // 2:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from aggregate(buffered).to_batches()


class PieceCache:
    """Memoizes a function that expands strings to lists.

    Words repeat often, so the expensive `expand` runs on only a small fraction of them. The cache
    is cleared when full, which bounds memory without affecting results.
    """

    def __init__(
        self, expand: Callable[[list[str]], pa.ListArray], max_bytes: int = 1 << 24
    ):
        self._expand = expand
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._lists = self._expand([])

    def expand(self, pieces: pa.ListArray) -> pa.ListArray:
        """Expand every string and concatenate the results within each row."""
        if self._known.nbytes + self._lists.nbytes > self._max_bytes:
            self._forget()
        row_offsets, strings = unpack_list_array(pieces)
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        self._known = encoded.dictionary
        # Arrow's pool would retain the hash table's memory, which Python needs for the next step.
        pa.default_memory_pool().release_unused()
        new_lists = [
            self._expand(
                to_python_strings(self._known[start : start + _PIECE_BATCH_SIZE])
            )
            for start in range(n_cached, len(self._known), _PIECE_BATCH_SIZE)
        ]
        self._lists = pa.concat_arrays([self._lists, *new_lists])
        offsets, values = unpack_list_array(
            self._lists.take(encoded.indices[n_cached:])
        )
        return build_list_array(offsets[row_offsets], values)
