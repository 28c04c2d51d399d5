"""Words of a column of texts, and hashes of word or byte sequences, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import lengths_to_offsets

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The words of several texts laid end to end, and the offsets at which each text's words start."""

    values: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        coded = self.values.dictionary_encode()
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(False)), np.uint64
        )
        return distinct[coded.indices.to_numpy()]


def split_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Split a string or binary column. Null has no words, and ``lower_case`` affects only A to Z."""
    strings = texts.cast(pa.binary()).fill_null(b"").view(pa.string())
    pieces = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_case else strings
    )
    values = pieces.flatten().view(pa.binary())
    is_word = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_word), lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    )


def sequence_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length)):
        hashes = (
            hashes[:-step] * np.uint64(xxhash.xxh3_64_intdigest(bytes([level])) | 1)
            + hashes[step:]
        )
    return mix64(hashes)


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each run of ``length`` consecutive values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which the high bits depend on all bits."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def _doubling_steps(length: int) -> Iterator[int]:
    """The distances at which runs are paired up to grow from one element to ``length``."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step
