"""Conversions between Arrow columns and NumPy matrices for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

_SLICE_BYTES = 2**18


def from_lists(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null list."""
    return _combine_chunks(column).flatten().to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def from_packed(column: ArrowColumn, width: int, dtype: str) -> np.ndarray:
    """Unpack a column produced by :func:`to_packed` into a matrix with one row per non-null value."""
    values = _combine_chunks(column).drop_null().cast(pa.binary())
    if not len(values):
        return np.empty((0, width), dtype)
    _, offsets, data = values.buffers()
    start = int(np.frombuffer(offsets, np.int32, 1, 4 * values.offset)[0])
    return np.frombuffer(data, dtype, len(values) * width, start).reshape(-1, width)


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value. Spark copies binary values in bulk, but lists element by element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def to_packed_view(matrix: np.ndarray) -> pa.Array:
    """Like :func:`to_packed`, but zero-copy for a contiguous ``matrix``, which must not be modified afterwards."""
    _, offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    ).buffers()
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, offsets, data])


def scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Apply ``target[indices] += values`` in place, accumulating duplicate indices. ``target`` must be contiguous."""
    width = target.shape[1]
    np.add.at(
        target.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
    return target


def sum_rows_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` for each distinct index, in index order. Only duplicate indices need a scatter-add."""
    _, first_positions, inverse = np.unique(
        indices, return_index=True, return_inverse=True
    )
    duplicate_positions = np.delete(np.arange(len(indices)), first_positions)
    return scatter_add_rows(
        values[first_positions],
        inverse[duplicate_positions],
        values[duplicate_positions],
    )


def row_slices(matrix: np.ndarray) -> list[slice]:
    """Split the rows into slices that fit in the CPU cache, so processing a slice needs no large copy."""
    rows_per_slice = max(_SLICE_BYTES // max(matrix[:1].nbytes, 1), 1)
    return [
        slice(start, start + rows_per_slice)
        for start in range(0, len(matrix), rows_per_slice)
    ]


def gather_rows(
    target: np.ndarray, chunks: Iterable[np.ndarray], indices: np.ndarray
) -> np.ndarray:
    """Compute ``target[:] = concatenate(chunks)[indices]`` without concatenating. ``indices`` must be distinct."""
    sort_order, start = np.argsort(indices), 0
    sorted_indices = indices[sort_order]
    for chunk in chunks:
        lo, hi = np.searchsorted(sorted_indices, [start, start + len(chunk)])
        target[sort_order[lo:hi]] = (
            chunk if hi - lo == len(chunk) else chunk[sorted_indices[lo:hi] - start]
        )
        start += len(chunk)
    return target


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
