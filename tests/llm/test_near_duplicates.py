from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.components import connected_components
from starloom.llm.sketching import hyperminhash, large_buckets, near_duplicates
from starloom.llm.sketching.near_duplicates import (
    NearDedupConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from starloom.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    reference_components,
    read_document_rows,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_dedup(docs) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    edges = []
    for row, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            for other, n_shared in Counter(
                other
                for shingle in shingle_sets[row]
                for other in inverted_index[shingle]
            ).items():
                if 100 * n_shared >= 75 * (
                    len(shingle_sets[row]) + len(shingle_sets[other]) - n_shared
                ):
                    edges.append((doc_id, docs[other][0]))
            for shingle in shingle_sets[row]:
                inverted_index[shingle].append(row)
    roots = reference_components(edges)
    return [
        (i, len(shingle_set), roots.get(i, i), roots.get(i, i) == i)
        for (i, _), shingle_set in zip(docs, shingle_sets)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def build_edge_case_corpus() -> list[tuple]:
    """Build a corpus of near-threshold chains and clusters, boilerplate, duplicates, long texts and edge-case rows."""
    rng = random.Random(0)
    words = generate_text(1, 700).split()
    long_text = generate_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa b",
        "éA B",
        long_text,
        apply_random_edits(long_text, 1500, rng),
    ]
    texts += [
        " ".join(words[start : start + 74])
        for start in (*range(0, 300, 10), *range(301, 600, 11))
    ]
    texts += [
        apply_random_edits(generate_text(3, 120), 1 + seed % 4, rng)
        for seed in range(80)
    ]
    texts += [
        f"{generate_text(4, 100)} {generate_text(seed, 5 + seed % 40)}"
        for seed in range(100, 180)
    ]
    texts += [generate_text(5, length) for length in range(1, 12)]
    rng.shuffle(texts)
    rows = [((i - 20) * 2**53, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:10],
        (None, "one"),
        (1, "one"),
        (1, generate_text(3, 120)),
        (1, None),
    ]


def random_sets(n_sets: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        2**64, size=(n_sets, size), dtype=np.uint64
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array(
        [3 << 56 | 0b0001_1010000001 << 42, 3 << 56 | 1 << 55, 9 << 56 | 1 << 55],
        np.uint64,
    )
    nonzero = {
        bucket: register
        for bucket, register in enumerate(hyperminhash.compute_sketches([hashes])[0])
        if register
    }
    assert nonzero == {3: 4 << 10 | 0b1010000001, 9: 1 << 10}


def test_random_collision_rate_matches_correction_term():
    left, right = (
        hyperminhash.compute_sketches(list(np.sort(random_sets(300, size, size))))
        for size in (700, 4000)
    )
    collisions = ((left[:, None] == right) & (right != 0)).sum(axis=2).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(np.array([700]), np.array([4000]))[0], rel=0.1
    )


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_estimates(size):
    unions = random_sets(500, size * 8 // 7, 0)
    left, right = (
        hyperminhash.compute_sketches(list(np.sort(sets)))
        for sets in (unions[:, :size], unions[:, -size:])
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        left, right, np.full(500, size), np.full(500, size)
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        (hyperminhash.band_keys(left, 5) == hyperminhash.band_keys(right, 5))
        .any(axis=1)
        .all()
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(0)
    chain = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (5, 5),
        (7, None),
    ]
    edges += [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    expected = reference_components(edge for edge in edges if None not in edge)
    result = connected_components(create_small_df(spark, edges, "one long, other long"))
    assert_same_rows(
        result.frame, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("large_bucket", [2, 1000])
def test_groups_match_brute_force(spark, monkeypatch, large_bucket):
    monkeypatch.setattr(large_buckets, "_TILE_SHINGLES", 1000)
    docs = build_edge_case_corpus()
    result = find_near_duplicate_groups(
        as_documents(spark, docs), NearDedupConfig(large_bucket=large_bucket)
    )
    assert_same_rows(result, brute_force_near_dedup(docs))


def test_large_groups_and_boilerplate_need_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_links = near_duplicates._CandidateDocs.links
    texts = [
        generate_text(1, 200),
        *(apply_random_edits(generate_text(1, 200), 4, rng) for _ in range(1000)),
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, 30)}" for seed in range(10, 1010)
    ]

    def spy_on_links(candidates, pairs):
        pair_counts.append(pairs.count())
        return original_links(candidates, pairs)

    monkeypatch.setattr(near_duplicates._CandidateDocs, "links", spy_on_links)
    assert (
        find_near_duplicate_groups(as_documents(spark, enumerate(reversed(texts))))
        .where("kept")
        .count()
        == 1001
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_lowest_id_per_group_and_preserves_columns(spark):
    docs = as_documents(
        spark, [(3, "A b"), (2, "a  b"), (4, None), (5, None), (None, "a b")]
    )
    assert_same_rows(
        remove_near_duplicates(docs), collect_rows(docs.where("NOT doc_id <=> 3"))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(as_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, shop):
    assert_same_rows(
        queries.minhash_near_dedup(spark, shop),
        brute_force_near_dedup(read_document_rows(shop)),
    )
