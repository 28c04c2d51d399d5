"""Quality filtering by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: a target model on known high-quality text and a
raw model on the whole corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise
to the log weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.matrices import from_packed, to_packed
from starloom.functions.randomness import seeded_hash, seeded_uniform
from starloom.llm.arrays import lengths_to_segment_ids, slice_batches
from starloom.llm.documents import select_texts, exclude_documents
from starloom.llm.steps import materialize_with_cleanup
from starloom.llm.words import sequence_hashes, split_words
from starloom.operators.numbering import with_position
from starloom.workspace import stage

# Number of partitions that each task splits its counts into, and the maximum fan-in when summing one partition.
_COUNT_PARTITIONS = 64
_TASKS_PER_SUM = 256


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    ``max_labels`` caps the number of labelled documents used; above it, a seeded sample is taken.

    ``rarity`` is a smoothing term: features with a lower relative frequency count as rare, so their absence from the
    target text has little effect. This avoids penalizing good documents that are merely unlabelled. A text whose
    unlabelled duplicates make up a large part of the corpus still gets a low weight.
    """

    bucket_bits: int = 18
    rarity: float = 1e-5
    max_labels: int = 500_000
    seed: int = 0


def resample(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Compute importance weights for ``docs`` (``doc_id``, ``text``) and sample ``fraction`` of the rows with words.

    ``labels`` has ``doc_id`` and a boolean ``good``; good documents define the target distribution. ``fraction``
    defaults to the positive label rate plus its standard error, which favours keeping documents. Returns ``doc_id``,
    ``n_features``, ``log_weight``, ``gumbel_key`` and ``selected`` for each row. Other columns are ignored.

    Rows whose text is null or has no words get a null weight. These rows, and rows with a null ``doc_id``, are never
    selected. Null labels are ignored, and conflicting labels for a document resolve to negative. With no positive
    labels all weights are 1, and with no labels at all ``fraction`` defaults to 1. Duplicate rows are weighted and
    selected individually, and ties go to the smaller ``doc_id``.
    """

    def compute() -> DataFrame:
        texts = select_texts(docs)
        sample = _sample_labels(docs, labels, settings)
        log_ratios = docs.sparkSession.sparkContext.broadcast(
            _fit_log_ratios(texts, sample, settings)
        )
        compute_weights = partial(
            _compute_log_weights,
            log_ratios=log_ratios,
            bucket_bits=settings.bucket_bits,
        )
        gumbel_noise = -F.log(
            -F.log(
                F.greatest(
                    seeded_uniform(settings.seed, "gumbel", "doc_id"), F.lit(2.0**-54)
                )
            )
        )
        scored = stage(
            texts.mapInArrow(
                compute_weights, "doc_id long, n_features long, log_weight double"
            ).withColumn(
                "gumbel_key",
                F.when(F.isnotnull("doc_id"), F.col("log_weight") + gumbel_noise),
            ),
            n_eligible=F.count("gumbel_key"),
        )
        n_eligible = scored.totals["n_eligible"]
        k = math.ceil(
            round(
                n_eligible
                * min(
                    (
                        _estimate_positive_rate(sample, n_eligible)
                        if fraction is None
                        else fraction
                    ),
                    1,
                ),
                6,
            )
        )
        ranked = with_position(
            scored.frame, [F.desc_nulls_last("gumbel_key"), "doc_id"], "place"
        ).frame
        return ranked.select(
            *scored.frame.columns, (F.col("place") < k).alias("selected")
        )

    return materialize_with_cleanup(docs.sparkSession, compute).frame


def filter_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows selected by :func:`resample`. Rows that share a ``doc_id`` are kept only if all are selected."""
    rejected = resample(docs, labels, fraction, settings).where(~F.col("selected"))
    return exclude_documents(docs.where(F.isnotnull("doc_id")), rejected)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    deduplicated_labels = (
        labels.select("doc_id", "good")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
    )
    corpus_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return stage(
        corpus_labels.orderBy(seeded_hash(settings.seed, "labels", "doc_id")).limit(
            settings.max_labels
        )
    ).frame


def _estimate_positive_rate(sample: DataFrame, n_docs: int) -> float:
    """Return the positive label rate plus one standard error, or 1 if there are no labels.

    The labels are a sample of the documents, so the standard error includes a finite population correction.
    """
    n_labels, positive_rate = sample.agg(
        F.count("*"), F.avg(F.col("good").cast("double"))
    ).first()
    if not n_labels:
        return 1.0
    return positive_rate + math.sqrt(
        positive_rate * (1 - positive_rate) * (1 / n_labels - 1 / max(n_docs, n_labels))
    )


def _fit_log_ratios(
    texts: DataFrame, sample: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Return the target-to-raw log probability ratio per bucket, fitting both models in one pass over the corpus."""
    labelled_texts = texts.join(F.broadcast(sample), "doc_id", "left").select(
        "text", F.coalesce("good", F.lit(False))
    )
    counts = (
        labelled_texts.toDF("text", "good")
        .mapInArrow(
            partial(_count, bucket_bits=settings.bucket_bits),
            "part long, raw binary, target binary",
        )
        .withColumn("senders", F.expr(f"spark_partition_id() div {_TASKS_PER_SUM}"))
        .groupBy("part", "senders")
        .applyInArrow(_sum_bucket_counts, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw, target = (column.to_numpy() for column in counts.columns)
    # Smoothing both models with the same uniform mixture simplifies to this ratio. The raw count excludes the
    # occurrence being scored (leave-one-out); otherwise every word unique to a document would lower its weight.
    target_freq = target / max(target.sum(), 1)
    raw_freq = (raw - 1) / max(raw.sum(), 1)
    log_ratios = np.zeros(2**settings.bucket_bits)
    if target.any():
        log_ratios[buckets] = np.log(
            (target_freq + settings.rarity) / (raw_freq + settings.rarity)
        )
    return log_ratios


def _hash_ngram_features(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    All bigrams of two identical words map to a single feature, so repetition is detected regardless of the word.
    """
    words = split_words(texts)
    hashes = words.hashes()
    row_ids = lengths_to_segment_ids(np.diff(words.offsets))
    same_row = row_ids[1:] == row_ids[:-1]
    bigram_hashes = sequence_hashes(hashes, 2) * (hashes[1:] != hashes[:-1])
    features = np.concatenate([hashes, bigram_hashes[same_row]])
    return np.concatenate([row_ids, row_ids[1:][same_row]]), (
        features >> np.uint64(64 - bucket_bits)
    ).view(np.int64)


def _count(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, 2**bucket_bits), np.int64)
    for batch in slice_batches(batches, "text"):
        row_ids, buckets = _hash_ngram_features(batch["text"], bucket_bits)
        np.add.at(raw, buckets, 1)
        np.add.at(target, buckets[batch["good"].to_numpy(False)[row_ids]], 1)
    if raw.any():
        packed_counts = [
            to_packed(counts.reshape(_COUNT_PARTITIONS, -1)) for counts in (raw, target)
        ]
        yield pa.record_batch(
            [np.arange(_COUNT_PARTITIONS), *packed_counts], ["part", "raw", "target"]
        )


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    width = len(counts["raw"][0].as_py()) // 8
    raw, target = (
        from_packed(counts[name], width, "int64").sum(axis=0)
        for name in ("raw", "target")
    )
    nonzero = np.flatnonzero(raw)
    return pa.table(
        {
            "bucket": counts["part"][0].as_py() * width + nonzero,
            "raw": raw[nonzero],
            "target": target[nonzero],
        }
    )


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], log_ratios: Broadcast, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        row_ids, buckets = _hash_ngram_features(batch["text"], bucket_bits)
        n_features = np.bincount(row_ids, minlength=len(batch))
        log_weight = pa.array(
            np.bincount(row_ids, log_ratios.value[buckets], len(batch)),
            pa.float64(),
            n_features == 0,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_features": n_features,
                "log_weight": log_weight,
            }
        )
