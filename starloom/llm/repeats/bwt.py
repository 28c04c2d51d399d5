"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection (Bauer,
Cox and Rosone, "Lightweight Algorithms for Constructing and Inverting the BWT of String Collections", 2013; Cox,
Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very Large Collections of Strings", 2016).

The strings are right-aligned. Step ``j`` inserts the suffix of length ``j`` of every string, which adds one symbol
per string to the BWT. Suffixes are never compared: one scan of the previous step's arrays computes the new rows and
LCP values, and a second scan merges them in. The arrays are therefore only read and written sequentially.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import lengths_to_segment_ids
from starloom.llm.storage import resolve_filesystem

# Precedes every string and sorts before all bytes.
_SENTINEL = 0
_BLOCK_ROWS = 2**17


class SpillBuffer:
    """A write-once, sequentially read buffer of BWT and LCP blocks that spills to a file when full."""

    def __init__(self, folder: str, buffer_bytes: int, block_rows: int = _BLOCK_ROWS):
        self._folder = folder
        self._buffer_bytes = buffer_bytes
        self._block_rows = block_rows
        self._buffer: list[tuple[np.ndarray, np.ndarray]] = []
        self._file = None

    def append(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        if len(bwt) > self._block_rows:
            middle = len(bwt) // 2
            self.append(bwt[:middle], lcp[:middle])
            self.append(bwt[middle:], lcp[middle:])
            return
        self._buffer.append((bwt, lcp))
        if (
            sum(array.nbytes for block in self._buffer for array in block)
            > self._buffer_bytes
        ):
            self._flush()

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self._file:
            if not self._sink.closed:
                self._writer.close()
                self._sink.close()
            with self._system.open_input_stream(self._file) as source:
                for block in pa.ipc.open_stream(source):
                    yield block["bwt"].to_numpy(), block["lcp"].to_numpy()
        yield from self._buffer

    def discard(self) -> None:
        if self._file:
            self._system.delete_file(self._file)

    def _flush(self) -> None:
        blocks, self._buffer = [
            pa.record_batch(list(block), ["bwt", "lcp"]) for block in self._buffer
        ], []
        if not self._file:
            self._system, folder = resolve_filesystem(self._folder)
            self._system.create_dir(folder)
            self._file = f"{folder}/{uuid.uuid4().hex}"
            self._sink = self._system.open_output_stream(self._file)
            self._writer = pa.ipc.new_stream(self._sink, blocks[0].schema)
        for block in blocks:
            self._writer.write_batch(block)


class SuffixOrder(NamedTuple):
    """``rows`` is the inverse suffix array: the rank of the suffix that starts at each byte.

    ``lcp`` holds, for each rank, the length in bytes of the prefix shared with the preceding suffix. The lowest ranks
    belong to the strings' empty suffixes.
    """

    rows: np.ndarray
    lcp: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    new_tape: Callable[[], SpillBuffer],
) -> SuffixOrder:
    """Sort all suffixes of the strings in ``data`` delimited by ``offsets``. LCP values are capped at ``max_lcp``."""
    lengths = np.diff(offsets)
    is_present = np.bincount(data) > 0
    n_strings = len(lengths)
    n_symbols = int(is_present.sum()) + 1
    string_ids = lengths_to_segment_ids(lengths)
    column_ids = offsets[1:][string_ids] - 1 - np.arange(len(data))
    columns = np.full(
        (lengths.max() + 1, n_strings), _SENTINEL, np.min_scalar_type(n_symbols)
    )
    columns[column_ids, string_ids] = np.cumsum(is_present)[data]

    active_strings = rows = np.arange(n_strings)
    symbols = columns[0]
    counts = np.zeros(n_symbols, np.int64)
    buffer = new_tape()
    buffer.append(symbols, np.zeros(n_strings, np.min_scalar_type(max_lcp + 1)))
    for column in columns[1:]:
        counts += np.bincount(symbols, minlength=n_symbols)
        is_active = symbols != _SENTINEL
        bucket_starts = n_strings - counts[_SENTINEL] + np.cumsum(counts) - counts
        rows, changed_rows, changed_lcp = _extend_suffixes(
            buffer, rows[is_active], bucket_starts, max_lcp
        )
        active_strings = active_strings[is_active][
            np.argsort(symbols[is_active], kind="stable")
        ]
        symbols = column[active_strings]
        previous_buffer = buffer
        buffer = new_tape()
        _insert_symbols(
            previous_buffer, buffer, rows, symbols, changed_rows, changed_lcp
        )
        previous_buffer.discard()

    bwt, lcp = map(np.concatenate, zip(*buffer))
    buffer.discard()
    return SuffixOrder(
        _inverse_suffix_array(bwt, columns.shape)[column_ids + 1, string_ids], lcp
    )


def _extend_suffixes(
    buffer: SpillBuffer,
    active_rows: np.ndarray,
    bucket_starts: np.ndarray,
    max_lcp: int,
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at ``active_rows`` by one symbol, and return their new rows and the LCP updates.

    Suffixes preceded by the same symbol keep their relative order when it is prepended. The new LCP of two such
    neighbours is one plus the minimum LCP between their previous rows.
    """
    alphabet = np.arange(len(bucket_starts) + 1)
    unseen = -1
    next_rows = bucket_starts
    min_lcp_since_seen = np.full(len(bucket_starts), unseen)
    new_rows = []
    changed_rows = []
    changed_lcp = []
    start = 0
    for bwt, lcp in buffer:
        sort_order = np.argsort(bwt, kind="stable")
        lcp = np.append(lcp, lcp.dtype.type(max_lcp))
        bounds = np.searchsorted(bwt, alphabet.astype(bwt.dtype), sorter=sort_order)
        shifts = next_rows - bounds[:-1]

        is_active = np.zeros(len(bwt), bool)
        is_active[
            active_rows[slice(*np.searchsorted(active_rows, (start, start + len(bwt))))]
            - start
        ] = True
        ranks = np.flatnonzero(is_active.take(sort_order))
        ranks = ranks[np.argsort(-sort_order[ranks])]
        symbols = bwt[sort_order[ranks]].astype(np.intp)
        new_rows.append(shifts[symbols] + ranks)

        neighbours = np.concatenate(
            [ranks[ranks > bounds[symbols]], ranks[ranks + 1 < bounds[symbols + 1]] + 1]
        )
        changed_rows.append(shifts[bwt[sort_order[neighbours]]] + neighbours)
        changed_lcp.append(
            _range_minima(lcp, sort_order[neighbours - 1], sort_order[neighbours])
        )

        # The predecessor of a symbol's first occurrence in a block, if any, is in an earlier block.
        block_symbols = np.flatnonzero(bounds[2:] > bounds[1:-1]) + 1
        first_rows = sort_order[bounds[block_symbols]]
        last_rows = sort_order[bounds[block_symbols + 1] - 1]
        changed_rows.append(next_rows[block_symbols])
        changed_lcp.append(
            np.minimum(
                min_lcp_since_seen[block_symbols], _range_minima(lcp, -1, first_rows)
            )
        )
        min_lcp_since_seen = np.minimum(min_lcp_since_seen, lcp.min())
        min_lcp_since_seen[block_symbols] = _range_minima(
            lcp, last_rows, np.full(len(block_symbols), len(bwt) - 1)
        )
        next_rows = shifts + bounds[1:]
        start = start + len(bwt)
    extended_lcp = np.minimum(np.concatenate(changed_lcp) + 1, max_lcp)
    return np.sort(np.concatenate(new_rows)), np.concatenate(changed_rows), extended_lcp


def _range_minima(
    lcp: np.ndarray, exclusive_starts: np.ndarray | int, inclusive_ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each row range. This is fastest when the ranges are in descending order."""
    bounds = np.empty(2 * len(inclusive_ends), np.intp)
    bounds[0::2], bounds[1::2] = exclusive_starts, inclusive_ends
    return np.minimum.reduceat(lcp, bounds + 1)[0::2]


def _insert_symbols(
    source: SpillBuffer,
    target: SpillBuffer,
    rows: np.ndarray,
    symbols: np.ndarray,
    changed_rows: np.ndarray,
    changed_lcp: np.ndarray,
) -> None:
    old_rows_before = rows - np.arange(len(rows))
    start = 0
    insert_start = 0
    for old_bwt, old_lcp in source:
        insert_end = np.searchsorted(
            old_rows_before, start - insert_start + len(old_bwt), "right"
        )
        size = len(old_bwt) + insert_end - insert_start
        inserted_rows = rows[insert_start:insert_end] - start
        is_old = np.ones(size, bool)
        is_old[inserted_rows] = False
        bwt = np.empty(size, old_bwt.dtype)
        lcp = np.empty(size, old_lcp.dtype)
        bwt[is_old], lcp[is_old], bwt[inserted_rows] = (
            old_bwt,
            old_lcp,
            symbols[insert_start:insert_end],
        )
        in_block = (changed_rows >= start) & (changed_rows < start + size)
        lcp[changed_rows[in_block] - start] = changed_lcp[in_block]
        target.append(bwt, lcp)
        start, insert_start = start + size, insert_end


def _inverse_suffix_array(bwt: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Return suffix ranks indexed by length and string, by following the LF mapping from the empty suffixes."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    rows = np.empty(shape, np.int64)
    rows[0] = np.arange(shape[1])
    for length in range(1, shape[0]):
        rows[length] = lf_mapping[rows[length - 1]]
    return rows
