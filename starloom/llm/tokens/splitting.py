r"""Pre-tokenization for byte-level BPE: split a text column into the words within which merges apply.

Word boundaries are computed for a whole batch at once from adjacent character classes, and match this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.arrays import to_binary_column, run_start_mask, flatten_bytes, ranges

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Pre-tokenizer that emits each special token as one word and splits the text on either side independently."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts and return a flat array of words with the offset of each text's first word."""
        data, offsets = flatten_bytes(texts)
        content = data.tobytes()
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
        char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        special_spans = np.searchsorted(
            char_byte_offsets, self._special_spans(content, offsets)
        )

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(char_byte_offsets, offsets)] = is_boundary[
            special_spans
        ] = True
        is_word_start = self._word_starts(code_points, is_boundary)
        is_word_start[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_byte_offsets = char_byte_offsets[np.flatnonzero(is_word_start)]
        return to_binary_column(data, word_byte_offsets), np.searchsorted(
            word_byte_offsets, offsets
        )

    def _special_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(offsets) if self._special.search(content) else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_word_start = np.append(run_start_mask(char_classes), True) | is_boundary

        # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next word.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes are derived from ``tokenizers`` and cached, because Unicode versions disagree on newer characters.
        """
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == _UNSEEN]):
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _OTHER)
        return self._kinds.take(code_points)
