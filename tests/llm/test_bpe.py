from __future__ import annotations

import hashlib
import itertools
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.tokens.automaton import START_STATE, compile_merges
from starloom.llm.tokens.bpe import BytePairTokenizer, decode, encode
from starloom.session import create_small_df
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    read_document_rows,
)

FRAGMENTS = [
    *"'' \n\t sdtmrevlaé1!北🙂 \x1c\x85",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "aaa",
    "  ",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return queries.load_bpe_tokenizer()


@pytest.fixture(scope="module")
def to_ids(tokenizer):
    return tokenizer.column_encoder()


def reference_token_ids(hf_tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        enc.ids
        for enc in hf_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def apply_merges_sequentially(tokens: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 7:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(vocab, [0, 1], merges)

    for tokens in itertools.product(range(len(vocab)), repeat=3):
        word = b"".join(vocab[token] for token in tokens)
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        assert automaton.encode(word) == apply_merges_sequentially(list(word), merges)
        assert (state is not None) == (list(tokens) == automaton.encode(word))


def test_rejects_merges_with_forward_references():
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges([b"a", b"aa", b"aaa"], [0], [(1, 0, 2), (0, 0, 1)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_tokenizer(library, to_ids, texts):
    assert to_ids(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
        library, texts
    )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        generate_text(1, 200_000),
        "=" * 100_001,
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    encoded = encode(as_documents(spark, rows), tokenizer)
    assert_same_rows(
        encoded,
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids(library, (text for _, text in rows)),
        ),
    )
    assert_same_rows(
        decode(encoded, tokenizer), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, library, tokenizer
):
    truncated_ids = reference_token_ids(library, ["a🙂"])[0][:-1]
    rows = [(1, truncated_ids), (2, None), (3, [64, None, -1, 10**6, 65])]
    decoded = decode(
        create_small_df(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert_same_rows(decoded, [(1, library.decode(truncated_ids)), (2, ""), (3, "ab")])


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library, tokenizer):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert_same_rows(
        encode(docs, tokenizer), [(0, reference_token_ids(library, ["a�b"])[0])]
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert decode(encode(as_documents(spark, []), tokenizer), tokenizer).count() == 0


def test_query_digests_match_reference_tokenizer(spark, shop, library):
    docs = read_document_rows(shop)
    result = queries.bpe_round_trip(spark, shop)

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
            True,
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(library, (text for _, text in docs))
        )
    ]
    assert_same_rows(result, expected)
    assert "Exchange" not in physical_plan(result)
