"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20
_ROW_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``n_bytes`` of ``column`` each, to bound task memory."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES,
            n_bytes,
        ):
            yield batch[row_slice]


def slices_by_size(sizes: np.ndarray, target_size: int = _SLICE_BYTES) -> list[slice]:
    """Group consecutive items into slices whose sizes sum to about ``target_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no ``key`` value spans two batches. The input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def split_segments(
    lengths: np.ndarray, max_length: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``max_length``. Return each chunk's segment id, local offset and length."""
    n_chunks = -(-lengths // max_length)
    segment_ids = lengths_to_segment_ids(n_chunks)
    max_length = np.broadcast_to(max_length, len(lengths))[segment_ids]
    starts = ranges(np.zeros_like(n_chunks), n_chunks) * max_length
    return segment_ids, starts, np.minimum(lengths[segment_ids] - starts, max_length)
