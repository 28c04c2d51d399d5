from __future__ import annotations

import hashlib
import os
import random
from functools import partial
from itertools import groupby, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.arrays import flatten_bytes, align_batches_by_key
from starloom.llm.repeats import phrases, suffixes
from starloom.llm.repeats.bwt import SpillBuffer, sort_suffixes
from starloom.llm.repeats.phrases import PhraseDedupConfig, remove_repeated_phrases
from starloom.llm.repeats.suffixes import (
    SuffixDedupConfig,
    remove_repeated_bytes,
    deduplicate_substrings,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    read_document_rows,
)

IN_MEMORY = partial(SpillBuffer, "unused", 2**30)


def find_repeated_windows(sequences, window: int) -> list[list[int]]:
    seen, repeat_starts = set(), []
    for symbols in sequences:
        repeat_starts.append([])
        for start in range(len(symbols) - window + 1):
            if (ngram := symbols[start : start + window]) in seen:
                repeat_starts[-1].append(start)
            seen.add(ngram)
    return repeat_starts


def brute_force_dedup(docs, window: int, tokenize) -> list[tuple]:
    """Return the ID, symbol count, removed symbol count, removed spans and retained symbols for each row."""
    distinct = sorted(
        {(doc_id, tokenize(text)) for doc_id, text in docs if doc_id is not None}
    )
    repeat_starts = dict(
        zip(
            distinct,
            find_repeated_windows((symbols for _, symbols in distinct), window),
        )
    )
    results = []
    for doc_id, text in docs:
        symbols = tokenize(text)
        removal_mask = np.zeros(len(symbols) + 1, bool)
        for start in repeat_starts.get((doc_id, symbols), []):
            removal_mask[start : start + window] = True
        boundaries = (
            np.flatnonzero(np.diff(removal_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        retained = [
            symbol
            for symbol, is_removed in zip(symbols, removal_mask)
            if not is_removed
        ]
        results.append((doc_id, len(symbols), int(removal_mask.sum()), spans, retained))
    return results


def expected_byte_dedup(docs, window: int) -> list[tuple]:
    return [
        (*row, bytes(retained))
        for *row, retained in brute_force_dedup(
            docs, window, lambda text: (text or "").encode()
        )
    ]


def expected_phrase_dedup(docs, window: int) -> list[tuple]:
    rows = brute_force_dedup(
        docs, window, lambda text: tuple((text or "").encode().split())
    )
    return [(*row, b" ".join(retained).decode()) for *row, retained in rows]


def build_edge_case_corpus() -> list[tuple]:
    """Build a corpus of duplicates, a shared passage, periodic and two-symbol texts, a long text and edge-case rows."""
    rng = random.Random(0)
    passage = generate_text(1, 30)
    long_text = generate_text(2, 40_000, 10**12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(3, 60)] * 12,
        "a" * 700,
        "a " * 400,
        "xy z " * 150,
        long_text,
    ]
    texts += [
        f"{generate_text(seed, seed % 9)} {passage[seed % 7 :]}\n{generate_text(seed + 99, 12)}"
        for seed in range(10, 50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(30)]
    texts += [long_text[50_000:54_000], long_text[-600:].replace(" ", "\t ")]
    rng.shuffle(texts)
    rows = [((i - 20) * 2**55, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:15],
        (None, passage),
        (1, generate_text(4, 40)),
        (1, generate_text(4, 40)),
        (1, generate_text(5, 40)),
    ]


@settings(max_examples=150, deadline=None)
@given(
    strings=st.lists(st.text("abc", max_size=12), min_size=1, max_size=8).filter(any),
    max_lcp=st.integers(1, 9),
)
def test_column_wise_insertion_sorts_all_suffixes(strings, max_lcp):
    order = sort_suffixes(
        *flatten_bytes(pa.array(strings)), max_lcp, partial(IN_MEMORY, block_rows=5)
    )
    all_suffixes = [
        (string[start:], i)
        for i, string in enumerate(strings)
        for start in range(len(string))
    ]
    sorted_suffixes = sorted(all_suffixes + [("", i) for i in range(len(strings))])
    expected_lcp = [
        min(len(os.path.commonprefix([a, b])), max_lcp)
        for (a, _), (b, _) in pairwise(sorted_suffixes)
    ]
    assert order.rows.tolist() == [
        sorted_suffixes.index(suffix) for suffix in all_suffixes
    ]
    assert order.lcp.tolist() == [0, *expected_lcp]


def test_spilled_sort_matches_in_memory_for_all_byte_values_and_cleans_up(tmp_path):
    strings = flatten_bytes(
        pa.array(
            [
                bytes(range(256)) * 2,
                bytes(range(255, -1, -1)),
                bytes(range(256)) + b"\xff\x00",
            ]
        )
    )
    spilled_order = sort_suffixes(
        *strings, 300, partial(SpillBuffer, f"file:{tmp_path}/steps", 500, 200)
    )
    np.testing.assert_equal(spilled_order, sort_suffixes(*strings, 300, IN_MEMORY))
    assert spilled_order.lcp.max() == 256
    assert os.listdir(tmp_path / "steps") == []


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text("ab", min_size=4, max_size=25), min_size=1, max_size=6))
def test_suffix_and_phrase_repeat_finders_match_brute_force(texts):
    order = np.arange(len(texts)) * 100
    suffix_runs = suffixes.find_repeats(pa.array(texts), order, 4, IN_MEMORY)
    phrase_runs = phrases.find_repeats(
        pa.array([" ".join(text) for text in texts]), order, 4
    )
    expected = [
        (row, start)
        for row, starts in enumerate(find_repeated_windows(texts, 4))
        for start in starts
    ]
    for runs in (suffix_runs, phrase_runs):
        assert (
            sorted(
                (row, start + offset)
                for row, start, n in zip(*runs)
                for offset in range(n)
            )
            == expected
        )


@given(keys=st.lists(st.integers(0, 5), min_size=1).map(sorted), size=st.integers(1, 5))
def test_aligned_batches_preserve_rows_without_splitting_keys(keys, size):
    aligned = [
        batch["key"].to_pylist()
        for batch in align_batches_by_key(
            pa.table({"key": keys}).to_batches(size), "key"
        )
    ]
    assert [list(run) for batch in aligned for _, run in groupby(batch)] == [
        list(run) for _, run in groupby(keys)
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(36, collection_bytes=900, buffer_bytes=1500, crowd=150),
    ],
)
def test_byte_dedup_matches_brute_force(spark, dedup):
    docs = build_edge_case_corpus()
    assert_same_rows(
        remove_repeated_bytes(as_documents(spark, docs), dedup),
        expected_byte_dedup(docs, dedup.min_bytes),
    )


@pytest.mark.parametrize(
    "dedup", [PhraseDedupConfig(), PhraseDedupConfig(7, collection_bytes=300, crowd=30)]
)
def test_phrase_dedup_matches_brute_force(spark, as_if_huge, dedup):
    docs = build_edge_case_corpus()
    assert_same_rows(
        remove_repeated_phrases(as_documents(spark, docs), dedup),
        expected_phrase_dedup(docs, dedup.min_words),
    )


def test_substring_dedup_preserves_columns_and_character_boundaries(spark):
    # The repeated span starts at the second byte of one accented character and ends at the first byte of another.
    docs = as_documents(
        spark, [(1, "é the same ä"), (2, "<ĩ the same ö>"), (3, "the same"), (4, None)]
    )
    deduped = deduplicate_substrings(docs, SuffixDedupConfig(8))
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.where("kept = 'unrelated'").select("doc_id", "text"),
        [(1, "é the same ä"), (2, "<>")],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(as_documents(spark, [])).count() == 0


def test_byte_dedup_query_matches_brute_force(spark, shop):
    expected = [
        (*counts, len(spans), hashlib.sha256(retained).hexdigest())
        for *counts, spans, retained in expected_byte_dedup(
            read_document_rows(shop), 100
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, shop), expected)


def test_phrase_dedup_query_matches_reference_sql(spark, shop):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{shop}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.REPEATED_PHRASE_DEDUP_SQL))
    assert_same_rows(queries.repeated_phrase_dedup(spark, shop), collect_rows(expected))
