"""Word-level substring deduplication with Aho-Corasick automata: remove every word covered by a repeated phrase.

Each document is streamed to the shards where its passages could repeat (see :mod:`routing`). For each collection of
shards, repeated windows are verified exactly, and windows that always occur together are merged into passages. The
passages are compiled into an Aho-Corasick automaton, which finds every occurrence in a single pass over the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.matrices import to_packed
from starloom.llm.arrays import ranges
from starloom.llm.repeats.removal import remove_repeats
from starloom.llm.repeats.routing import RoutingConfig, Runs, duplicate_mask
from starloom.llm.repeats.symbols import WordSymbols
from starloom.llm.words import split_words

# Each word is encoded as two characters from disjoint alphabets; this is the size of the second. Having few
# transitions per state keeps the automaton fast, and matches can only start at word boundaries.
_LOW_DIGITS = 64


@dataclass(frozen=True)
class PhraseDedupConfig:
    """``min_words`` is the minimum repeat length to remove. The other settings only affect how work is partitioned."""

    min_words: int = 20
    collection_bytes: int = 2**18
    crowd: int = 2**14


def remove_repeated_phrases(
    docs: DataFrame, settings: PhraseDedupConfig = PhraseDedupConfig()
) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) every sequence of ``min_words`` words that also occurs earlier.

    Words are compared exactly, ignoring the whitespace between them. Occurrences are ordered by document id, then by
    start offset, and repeats are detected on the original input. Returns, for each row, ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``spans`` as word offsets, and the ``kept`` words joined by single spaces.

    Null text has no words. Identical rows count as one document and get the same result. Different texts with the same
    id are ordered by hash. Rows with a null ``doc_id`` are excluded from matching and have nothing removed. Other
    columns are ignored.
    """
    window = settings.min_words
    routing = RoutingConfig(
        WordSymbols, window, 10 * window, settings.collection_bytes, settings.crowd
    )
    return remove_repeats(
        docs, routing, lambda: partial(find_repeats, window=window)
    ).select(
        "row.doc_id",
        F.col("n_symbols").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string"),
    )


def find_repeats(texts: pa.Array, order: np.ndarray, window: int) -> Runs:
    """Return all but the earliest occurrence of each repeated passage in ``texts``, as runs of windows."""
    words = split_words(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts, n_windows = _find_repeated_passages(word_ids, words.offsets, window)
    if not len(starts):
        return starts, starts, n_windows

    high, low = np.divmod(word_ids, _LOW_DIGITS)
    digits = np.stack([1 + _LOW_DIGITS + high, 1 + low], axis=1).astype("<u4")
    encoded_text = digits.tobytes().decode("utf-32-le", "surrogatepass")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(starts, starts + n_windows + window - 1)
    ):
        automaton.add_word(encoded_text[2 * start : 2 * end], passage_id)
    automaton.make_automaton()

    last_char_indices, passage_ids = np.fromiter(
        automaton.iter(encoded_text), (np.int64, 2)
    ).T
    ends = last_char_indices // 2 + 1
    rows = np.searchsorted(words.offsets, ends) - 1
    match_offsets = ends - (n_windows[passage_ids] + window - 1) - words.offsets[rows]
    rows, passage_ids, match_offsets = [
        values[match_offsets >= 0] for values in (rows, passage_ids, match_offsets)
    ]
    is_duplicate = duplicate_mask(passage_ids, order[rows] + match_offsets)
    return (
        rows[is_duplicate],
        match_offsets[is_duplicate],
        n_windows[passage_ids[is_duplicate]],
    )


def _find_repeated_passages(
    word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and window count of one occurrence of each repeated passage.

    Every repeated window belongs to exactly one passage and only occurs as part of that whole passage.
    """
    starts = ranges(offsets[:-1], np.diff(offsets) - window + 1)
    ngram_ids = (
        to_packed(sliding_window_view(word_ids, window)[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    counts = np.bincount(ngram_ids)[ngram_ids]
    pair_keys = np.where(
        np.diff(starts) == 1,
        ngram_ids[:-1].astype(np.int64) * len(ngram_ids) + ngram_ids[1:],
        -1,
    )
    pair_ids = pa.array(pair_keys).dictionary_encode().indices.to_numpy()
    pair_counts = np.bincount(pair_ids)[pair_ids]
    can_merge = (
        (pair_keys >= 0) & (pair_counts == counts[:-1]) & (pair_counts == counts[1:])
    )

    passage_starts = np.flatnonzero(np.append(True, ~can_merge))
    n_windows = np.diff(np.append(passage_starts, len(starts)))
    _, unique_indices = np.unique(ngram_ids[passage_starts], return_index=True)
    repeated_indices = unique_indices[counts[passage_starts[unique_indices]] > 1]
    return starts[passage_starts[repeated_indices]], n_windows[repeated_indices]
