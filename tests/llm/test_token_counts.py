from __future__ import annotations

import itertools
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from starloom.llm import queries
from starloom.llm.tokens.counting import (
    WORD_START,
    UnigramVocabulary,
    count_tokens,
    make_word_token_counter,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    read_document_rows,
)


def reference_token_counts(vocabulary: UnigramVocabulary, texts) -> list[int]:
    fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *fallback, *vocabulary.scores.items()],
            0,
            vocabulary.byte_fallback,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [
        len(enc.ids) for enc in tokenizer.encode_batch([text or "" for text in texts])
    ]


def expected_rows(vocabulary: UnigramVocabulary, docs) -> list[tuple]:
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            reference_token_counts(vocabulary, (text for _, text in docs)),
        )
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(10))
def test_ties_and_unknown_characters_match_reference_tokenizer(seed, byte_fallback):
    rng = random.Random(seed)
    pieces = [
        "".join(rng.choices(f"abé{WORD_START}", [4, 4, 1, 1], k=rng.randint(1, 4)))
        for _ in range(25)
    ]
    vocabulary = UnigramVocabulary(
        {piece: -float(rng.randint(1, 4)) for piece in pieces}, byte_fallback
    )
    words = [
        "".join(word)
        for length in range(1, 7)
        for word in itertools.product("abé北", repeat=length)
    ]
    count_word_tokens = make_word_token_counter(vocabulary)
    assert [count_word_tokens(word)[0] for word in words] == reference_token_counts(
        vocabulary, words
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {
        WORD_START: -1.0,
        "a": -1.0,
        "bc": -1.0,
        f"{WORD_START}ab": -2.0,
        "c": -1.0,
    }
    assert make_word_token_counter(UnigramVocabulary(scores, False))("abc") == (3, -3.0)


def test_counts_edge_case_long_and_duplicate_rows_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{WORD_START}a{WORD_START} b",
        generate_text(1, 200_000),
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    vocabulary = queries.load_unigram_vocabulary()
    assert_same_rows(
        count_tokens(as_documents(spark, rows), vocabulary).drop("score"),
        expected_rows(vocabulary, rows),
    )


def test_returns_score_of_best_segmentation(spark):
    vocabulary = UnigramVocabulary(
        {f"{WORD_START}a": -1.5, "b": -2.0, WORD_START: -3.0}, False
    )
    result = count_tokens(as_documents(spark, [(1, "ab b"), (2, None)]), vocabulary)
    assert_same_rows(result, [(1, 4, -8.5), (2, 0, 0.0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            as_documents(spark, []), UnigramVocabulary({"a": -1.0}, False)
        ).count()
        == 0
    )


def test_query_counts_match_reference_tokenizer(spark, shop):
    result = queries.token_counts(spark, shop)
    assert_same_rows(
        result.drop("score"),
        expected_rows(queries.load_unigram_vocabulary(), read_document_rows(shop)),
    )
    assert "Exchange" not in physical_plan(result)
