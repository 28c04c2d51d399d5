from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.importance import ResamplingConfig, filter_by_importance, resample
from starloom.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, as_documents, generate_text

RARITY = ResamplingConfig().rarity


def as_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, good boolean")


def n_grams(text: str | None) -> list:
    words = (text or "").encode().split()
    return [
        *words,
        *(pair if pair[0] != pair[1] else "stutter" for pair in zip(words, words[1:])),
    ]


def test_weights_are_unigram_and_bigram_likelihood_ratios(spark):
    texts = [
        *(generate_text(seed, 40, 6 + seed % 3) for seed in range(9)),
        *EDGE_CASE_TEXTS,
        generate_text(9, 300_000, 5),
    ]
    raw_counts = Counter(gram for text in texts for gram in n_grams(text))
    target_counts = Counter(gram for text in texts[:3] for gram in n_grams(text))
    log_ratio = {
        gram: math.log(
            (target_counts[gram] / target_counts.total() + RARITY)
            / ((count - 1) / raw_counts.total() + RARITY)
        )
        for gram, count in raw_counts.items()
    }

    labels = [
        (0, True),
        (1, True),
        (1, True),
        (2, True),
        (3, True),
        (3, False),
        (4, None),
        (None, True),
        (99, True),
    ]
    result = resample(as_documents(spark, enumerate(texts)), as_labels(spark, labels))
    expected = [
        (doc_id, len(grams), sum(map(log_ratio.get, grams)) if grams else None)
        for doc_id, grams in enumerate(map(n_grams, texts))
    ]
    assert_same_rows(result.select("doc_id", "n_features", "log_weight"), expected)

    selected_by_rank = [
        row.selected
        for row in result.orderBy(F.desc_nulls_last("gumbel_key")).collect()
    ]
    n_nonempty = sum(bool(n_grams(text)) for text in texts)
    k = math.ceil(
        n_nonempty * (0.75 + math.sqrt(0.75 * 0.25 * (1 / 4 - 1 / n_nonempty)))
    )
    assert selected_by_rank == [True] * k + [False] * (len(texts) - k)


def test_samples_documents_in_proportion_to_weight(spark):
    docs = as_documents(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(40_000)])
    labels = as_labels(
        spark,
        [(doc_id, True) for doc_id in range(6000) if doc_id % 2 == 0 or doc_id < 2000],
    )
    has_even_id = [
        row.doc_id % 2 == 0
        for row in resample(docs, labels, 0.05).where("selected").collect()
    ]
    assert len(has_even_id) == 2000
    assert sum(has_even_id) / len(has_even_id) == pytest.approx(0.75, abs=0.035)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = as_documents(spark, [(doc_id, "same") for doc_id in range(100)])
    labels = as_labels(spark, [(1, True)])

    def sample_ids(df, seed):
        return sorted(
            collect_rows(
                resample(df, labels, 0.3, ResamplingConfig(seed=seed))
                .where("selected")
                .select("doc_id")
            )
        )

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(3), 1) != sample_ids(docs, 2)
    )


def test_keeps_all_nonblank_documents_with_ids_when_labels_are_empty(spark):
    docs = as_documents(
        spark, [(1, "a b"), (1, "a b"), (2, None), (3, " "), (None, "c")]
    )
    filtered = filter_by_importance(docs, as_labels(spark, []))
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, collect_rows(docs.where("doc_id = 1")))


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_by_importance(
            as_documents(spark, []), as_labels(spark, [(1, True)])
        ).count()
        == 0
    )


def test_selects_held_out_documents_by_quality(spark, large_shop):
    labels = queries.read_quality_labels(spark, large_shop)
    result = resample(
        queries.read_table(spark, large_shop, "documents"),
        labels.where("doc_id % 3 > 0"),
    )
    held_out = result.join(labels.where("doc_id % 3 = 0"), "doc_id")
    selection_rates = dict(
        collect_rows(
            held_out.groupBy("good").agg(F.avg(F.col("selected").cast("double")))
        )
    )
    assert selection_rates[True] > 0.99
    assert selection_rates[False] < 0.05


def test_selects_a_few_unlabelled_duplicates_of_high_quality_document(
    spark, large_shop
):
    docs = queries.read_table(spark, large_shop, "documents")
    labels = queries.read_quality_labels(spark, large_shop)
    original = (
        docs.join(labels, "doc_id")
        .where("good AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
    )
    duplicates = spark.range(-3, 0).select(
        F.col("id").alias("doc_id"), F.lit(original.text).alias("text")
    )
    result = resample(
        docs.select("doc_id", "text").union(duplicates),
        labels.where(F.col("doc_id") != original.doc_id),
    )
    assert result.where("doc_id < 0 AND selected").count() == 3
