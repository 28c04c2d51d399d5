"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton.

The merges are compiled once and shipped to the executors. Rows are processed independently without a shuffle, so null
and duplicate ids pass through, and empty input gives an empty result. Each function ignores any extra columns.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    to_list_column,
    lengths_to_offsets,
    slice_batches,
)
from starloom.llm.documents import select_sanitized_texts
from starloom.llm.tokens.automaton import TokenAutomaton, compile_merges
from starloom.llm.tokens.splitting import WordSplitter

_WORD_CACHE_SIZE = 2**17


@dataclass(frozen=True)
class BytePairTokenizer:
    automaton: TokenAutomaton
    special: Mapping[bytes, int]

    @staticmethod
    def from_file(path: str) -> BytePairTokenizer:
        """Load and compile a byte-level BPE ``tokenizers`` file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        labels = {
            token: bytes(map(char_to_byte.get, piece))
            for piece, token in vocab.items()
            if token not in special_tokens.values()
        }
        labels |= {token: content for content, token in special_tokens.items()}
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        automaton = compile_merges(
            [labels.get(token, b"") for token in range(max(labels) + 1)],
            [vocab[char] for char in char_to_byte],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )
        return BytePairTokenizer(automaton, special_tokens)

    def column_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as lists of token ids, caching the result for each word."""
        splitter = WordSplitter(self.special)

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: bytes) -> bytes:
            return array(
                "i",
                (
                    [self.special[word]]
                    if word in self.special
                    else self.automaton.encode(word)
                ),
            ).tobytes()

        def encode_column(texts: pa.Array) -> pa.Array:
            words, word_offsets = splitter.split(texts)
            dict_encoded = words.dictionary_encode()
            packed_ids = pa.array(
                map(encode_word, dict_encoded.dictionary.to_numpy(False)), pa.binary()
            )
            ids, offsets = flatten_bytes(packed_ids.take(dict_encoded.indices))
            return to_list_column(ids.view(np.int32), offsets[word_offsets] // 4)

        return encode_column

    def column_decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of token ids to bytes."""
        labels = pa.array([*self.automaton.labels, b""], pa.binary())

        def decode_column(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            data, offsets = flatten_bytes(
                labels.take(np.minimum(ids.view(np.uint32), len(labels) - 1))
            )
            return to_binary_column(
                data,
                offsets[
                    lengths_to_offsets(
                        pc.list_value_length(id_lists).fill_null(0).to_numpy()
                    )
                ],
            )

        return decode_column


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each row of ``docs`` and return ``doc_id`` and ``token_ids``.

    Null texts are treated as empty, invalid UTF-8 is replaced with U+FFFD, and special token strings map to their ids.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column = tokenizer.column_encoder()
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": encode_column(batch["text"])}
            )

    return select_sanitized_texts(docs).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null lists are treated as empty, null and unknown ids are skipped, and truncated UTF-8 sequences become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_column = tokenizer.column_decoder()
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode_column(batch["token_ids"])}
            )

    id_lists = encoded.select("doc_id", F.col("token_ids").cast("array<int>"))
    return select_sanitized_texts(
        id_lists.mapInArrow(decode_batches, "doc_id long, text binary")
    )


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``token_ids``, ``decoded`` and ``lossless``."""

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_column = tokenizer.column_encoder()
        decode_column = tokenizer.column_decoder()
        for batch in slice_batches(batches, "text"):
            ids = encode_column(batch["text"])
            decoded = decode_column(ids).view(pa.string())
            columns = [batch["doc_id"], ids, decoded, pc.equal(decoded, batch["text"])]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "decoded", "lossless"]
            )

    schema = "doc_id long, token_ids array<int>, decoded string, lossless boolean"
    return select_sanitized_texts(docs).mapInArrow(round_trip_batches, schema)


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes are stored as is, and the rest as U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_unsupported = (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if is_unsupported:
        raise ValueError(
            "Only byte-level BPE with the standard split and no further options is supported."
        )
