"""Apply user-defined functions to Arrow batches with per-row error isolation."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

from issuemill.schemas import TEXT, nullable_struct

# Takes Arrow arrays of equal length and returns one value per row.
BatchFunction = Callable[..., Any]

RESULT_TYPE = nullable_struct(value=TEXT, error=TEXT)


def wrap_series_function(func: Callable[..., Any]) -> BatchFunction:
    """Wrap a function that takes pandas Series as a batch function."""
    return lambda *columns: func(*[column.to_pandas() for column in columns])


def wrap_scalar_function(func: Callable[..., Any]) -> BatchFunction:
    """Wrap a row-at-a-time Python function as a batch function."""
    return lambda *columns: list(map(func, *[column.to_pylist() for column in columns]))


def with_error_isolation(
    func: BatchFunction, return_type: pa.DataType
) -> Callable[..., pa.StructArray]:
    """Wrap `func` to take a mask and columns and return a `RESULT_TYPE` struct per row.

    Only rows selected by the mask are passed to `func`. Results are cast to `return_type` and then
    to string. A batch that raises is recursively bisected and retried until each failing row is
    isolated and its error recorded, so each failure costs O(log n) extra calls. `func` must process
    rows independently, since it may receive the same row more than once.
    """

    def evaluate_batch(columns: list[pa.Array]) -> pa.Array:
        result = func(*columns)
        result = (
            result
            if isinstance(result, pa.Array)
            else pa.array(result, from_pandas=True)
        )
        if len(result) != len(columns[0]):
            raise ValueError(
                f"{len(result)} values came back for {len(columns[0])} rows"
            )
        return result.cast(return_type).cast(pa.string())

    def wrapper(mask: pa.BooleanArray, *columns: pa.Array) -> pa.StructArray:
        selected = mask.fill_null(False).to_numpy(zero_copy_only=False)
        values = [pa.nulls(1, pa.string())]
        errors = [pa.nulls(1, pa.string())]
        pending = (
            [[column.filter(selected) for column in columns]] if selected.any() else []
        )
        while pending:
            batch = pending.pop()
            try:
                values.append(evaluate_batch(batch))
                errors.append(pa.nulls(len(batch[0]), pa.string()))
            except Exception as error:
                if mid := len(batch[0]) // 2:
                    pending += [
                        [col[mid:] for col in batch],
                        [col[:mid] for col in batch],
                    ]
                else:
                    values.append(pa.nulls(1, pa.string()))
                    errors.append(pa.array([repr(error)]))
        arrays = map(pa.concat_arrays, (values, errors))
        # Unselected rows map to index 0, a placeholder whose value and error are both null.
        indices = np.cumsum(selected) * selected
        return pa.StructArray.from_arrays(arrays, ["value", "error"]).take(indices)

    return wrapper
