"""Suffix-array deduplication: remove every byte covered by a repeat of an earlier substring of a minimum length.

The corpus is partitioned into shards that hold all occurrences of their substrings (see :mod:`routing`). Each
collection of shards is split into overlapping strings of bounded length, which bounds the number of steps of the
column-wise suffix sort in :mod:`bwt` regardless of document length. Repeats are identified as adjacent suffixes in
sorted order with a long common prefix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    run_start_mask,
    split_segments,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from starloom.llm.repeats.bwt import SpillBuffer, sort_suffixes
from starloom.llm.repeats.removal import remove_repeats
from starloom.llm.repeats.routing import (
    RepeatFinder,
    RoutingConfig,
    Runs,
    duplicate_mask,
)
from starloom.llm.repeats.symbols import ByteSymbols
from starloom.llm.words import sequence_hashes
from starloom.sources.files import qualify_path
from starloom.workspace import new_folder_path


@dataclass(frozen=True)
class SuffixDedupConfig:
    """``min_bytes`` is the minimum repeat length to remove. The other settings only affect how work is partitioned.

    A collection's partial Burrows-Wheeler transform spills to files in the shared directory once it exceeds
    ``buffer_bytes``.
    """

    min_bytes: int = 100
    collection_bytes: int = 2**19
    buffer_bytes: int = 2**17
    crowd: int = 2**15


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) every sequence of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Matches never cross document boundaries and are
    detected on the original input. Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``
    and the ``kept`` bytes.

    Null text is treated as empty. Identical rows count as one document and get the same result. Different texts with
    the same id are ordered by hash. Rows with a null ``doc_id`` are excluded from matching and have nothing removed.
    Other columns are ignored.
    """
    deduplicated = _remove_byte_repeats(docs, settings, whole_characters=False)
    return deduplicated.select(
        "row.doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "spans", "kept"
    )


def deduplicate_substrings(
    docs: DataFrame, settings: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove repeats from ``text`` as in :func:`remove_repeated_bytes`, and drop the rows left empty.

    Characters partially covered by a repeat are removed entirely, so the text stays valid UTF-8.
    """
    deduplicated = _remove_byte_repeats(docs, settings, whole_characters=True).where(
        "n_removed < n_symbols"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("kept").cast("string")
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _remove_byte_repeats(
    docs: DataFrame, settings: SuffixDedupConfig, whole_characters: bool
) -> DataFrame:
    def create_finder() -> RepeatFinder:
        spill_dir = qualify_path(
            docs.sparkSession, new_folder_path(docs.sparkSession, "transforms")
        )
        buffer_factory = partial(SpillBuffer, spill_dir, settings.buffer_bytes)
        return partial(find_repeats, window=settings.min_bytes, new_tape=buffer_factory)

    window = settings.min_bytes
    routing = RoutingConfig(
        ByteSymbols, window, 10 * window, settings.collection_bytes, settings.crowd
    )
    return remove_repeats(docs, routing, create_finder, whole_characters)


def find_repeats(
    texts: pa.Array, order: np.ndarray, window: int, new_tape: Callable[[], SpillBuffer]
) -> Runs:
    """Return the runs of windows in ``texts`` that have an earlier occurrence.

    All copies of a passage are split at the same points, producing identical strings that are sorted only once. Hash
    ids are assigned in order of first occurrence, so every ``window``-th id marks evenly spaced points in any copy.
    """
    symbols = ByteSymbols(texts)
    rows, window_offsets, hash_ids = _windows_with_shared_hashes(symbols, window)
    rows, window_offsets, n_windows = _windows_to_runs(
        rows, window_offsets, np.cumsum(hash_ids % window == 0)
    )
    run_ids, segment_offsets, n_windows = split_segments(n_windows, window)
    rows = rows[run_ids]
    window_offsets = window_offsets[run_ids] + segment_offsets
    lengths = n_windows + window - 1
    strings = symbols.spell(
        ranges(symbols.offsets[rows] + window_offsets, lengths),
        lengths_to_offsets(lengths),
    ).dictionary_encode()

    starts = ranges(
        flatten_bytes(strings.dictionary)[1][strings.indices.to_numpy()], n_windows
    )
    rows = rows[lengths_to_segment_ids(n_windows)]
    window_offsets = ranges(window_offsets, n_windows)
    is_duplicate = duplicate_mask(
        _prefix_group_ids(strings.dictionary, window, new_tape)[starts],
        order[rows] + window_offsets,
    )
    return _windows_to_runs(rows[is_duplicate], window_offsets[is_duplicate])


def _prefix_group_ids(
    strings: pa.Array, window: int, new_tape: Callable[[], SpillBuffer]
) -> np.ndarray:
    """Return a group id for the suffix at each byte. Suffixes with the same first ``window`` bytes share an id.

    Strings with no shared hash cannot contain a matching suffix, so they are excluded from the sort.
    """
    symbols = ByteSymbols(strings)
    group_ids = np.arange(symbols.offsets[-1])
    candidate_rows = np.unique(_windows_with_shared_hashes(symbols, window)[0])
    if len(candidate_rows):
        data, offsets = flatten_bytes(strings.take(candidate_rows))
        suffixes = sort_suffixes(data, offsets, window, new_tape)
        interval_ids = len(group_ids) + np.cumsum(suffixes.lcp < window)
        group_ids[ranges(symbols.offsets[candidate_rows], np.diff(offsets))] = (
            interval_ids[suffixes.rows]
        )
    return group_ids


def _windows_with_shared_hashes(
    symbols: ByteSymbols, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset within the text and hash id of each window whose hash occurs more than once."""
    n_windows = np.diff(symbols.offsets) - window + 1
    rows = lengths_to_segment_ids(n_windows)
    starts = ranges(symbols.offsets[:-1], n_windows)
    hash_ids = (
        pa.array(sequence_hashes(symbols.codes(), window)[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.bincount(hash_ids)[hash_ids] > 1
    return (
        rows[is_shared],
        (starts - symbols.offsets[rows])[is_shared],
        hash_ids[is_shared],
    )


def _windows_to_runs(
    rows: np.ndarray, window_offsets: np.ndarray, *split_keys: np.ndarray
) -> Runs:
    run_starts = np.flatnonzero(
        run_start_mask(
            rows, window_offsets - np.arange(len(window_offsets)), *split_keys
        )
    )
    return (
        rows[run_starts],
        window_offsets[run_starts],
        np.diff(np.append(run_starts, len(window_offsets))),
    )
