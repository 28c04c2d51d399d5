"""Byte and word views of a text column, with a common interface so the same repeat detection works on both."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import to_binary_column, flatten_bytes, to_list_column
from starloom.llm.words import split_words


class ByteSymbols:
    """Texts flattened into one byte sequence. ``offsets`` marks where each text starts."""

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = flatten_bytes(texts)

    def codes(self) -> np.ndarray:
        return self._data

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build new texts from the symbols at ``positions``, split at ``offsets``."""
        return to_binary_column(self._data.take(positions), offsets)

    def widen(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand spans to the nearest UTF-8 character boundaries."""
        is_boundary = np.append(self._data & 0xC0 != 0x80, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            boundaries[np.searchsorted(boundaries, starts, "right") - 1],
            boundaries[np.searchsorted(boundaries, ends)],
        )


class WordSymbols:
    """Word-level counterpart of :class:`ByteSymbols`. New texts are built by joining words with single spaces."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.offsets = self._words.offsets

    def codes(self) -> np.ndarray:
        return self._words.hashes()

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_column(self._words.values.take(positions), offsets), b" "
        )


Symbols = type[ByteSymbols] | type[WordSymbols]
