"""Near-duplicate detection using locality-sensitive hashing (LSH) of HyperMinHash sketches and exact verification.

Only connected components are needed, so an LSH bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each bucket's members are compared with its most central member. This connects nearly all duplicate groups.
3. A bucket is resolved once its members are in one component. In small unresolved buckets, the few cross-component
   pairs are compared directly. Large ones are resolved exactly by :mod:`large_buckets`.

Each comparison first estimates Jaccard similarity from the sketches, and texts are joined only for pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.matrices import from_packed, to_packed
from starloom.llm.arrays import slice_batches
from starloom.llm.components import connected_components, with_component_id
from starloom.llm.documents import select_texts, exclude_documents
from starloom.llm.sketching.hyperminhash import (
    N_BUCKETS,
    REGISTER_DTYPE,
    band_keys,
    estimate_jaccard,
    shingle_hashes,
    compute_sketches,
)
from starloom.llm.sketching.large_buckets import is_similar, find_spanning_pairs
from starloom.llm.steps import materialize_with_cleanup
from starloom.operators.joins import (
    HotKeys,
    join_lookups,
    salted_join,
    with_shuffle_join_hint,
)
from starloom.workspace import SizedTable, stage

_SKETCH_BYTES = 2**22


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity.

    With the defaults, a pair at the threshold has about a one-in-a-million chance of sharing no band of
    ``band_registers`` registers, and a similar chance of being underestimated by more than ``standard_errors`` standard
    errors. Buckets larger than ``large_bucket`` are split across tasks; this setting does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    band_registers: int = 5
    standard_errors: float = 5.0
    large_bucket: int = 16


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Words are
    compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle, and a text that is null or
    has no words matches nothing. Rows that share a ``doc_id`` form one node with the edges of all their texts. A row
    with a null ``doc_id`` has no component and is kept. Other columns are ignored.
    """

    def compute() -> DataFrame:
        texts = select_texts(docs)
        schema = "doc_id long, n_shingles long, digest binary, sketch binary"
        sketches = stage(
            texts.mapInArrow(
                partial(_sketch_batches, width=settings.shingle_words), schema
            )
        ).frame
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = stage(
            valid_sketches.groupBy("digest", "n_shingles", "sketch").agg(
                F.min("doc_id").alias("doc_id")
            )
        ).frame
        digests = valid_sketches.selectExpr("digest", "doc_id AS copy")
        exact_edges = salted_join(
            digests, representatives.select("digest", "doc_id"), "digest"
        ).select("copy", "doc_id")

        members = _find_shared_buckets(representatives, settings)
        centrality = stage(
            members.groupBy("doc_id").agg(F.sum("bucket_size").alias("centrality"))
        )
        candidates = _CandidateDocs.among(texts, representatives, centrality, settings)
        components = connected_components(
            exact_edges.union(candidates.links(_pair_with_centres(members, centrality)))
        )
        if (
            unresolved := _filter_unresolved_buckets(
                with_component_id(members, "doc_id", components)
            )
        ).rows:
            pairs = _find_cross_group_pairs(
                unresolved.frame, candidates.texts, settings
            )
            if (new_edges := stage(candidates.links(pairs))).rows:
                components = connected_components(
                    components.frame.union(new_edges.frame)
                )
        result = with_component_id(
            sketches.select("doc_id", "n_shingles"), "doc_id", components
        )
        return result.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    return materialize_with_cleanup(docs.sparkSession, compute).frame


def remove_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` marks as kept, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, settings).where("NOT kept")
    )


@dataclass(frozen=True)
class _CandidateDocs:
    """Texts and sketches of the documents that share an LSH bucket with another document."""

    texts: DataFrame
    sketches: DataFrame
    settings: NearDedupConfig

    @staticmethod
    def among(
        texts: DataFrame,
        sketches: DataFrame,
        doc_ids: SizedTable,
        settings: NearDedupConfig,
    ) -> _CandidateDocs:
        candidate_ids = with_shuffle_join_hint(doc_ids.select("doc_id"))
        tables = (texts, sketches.select("doc_id", "n_shingles", "sketch"))
        return _CandidateDocs(
            *(
                stage(table.join(candidate_ids, "doc_id", "left_semi")).frame
                for table in tables
            ),
            settings,
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``one``, ``other``) whose full shingle sets meet the similarity threshold.

        The centre of a very large group is paired with every member, so these hot keys are spread across many tasks.
        """
        pairs = stage(pairs).frame
        hot_keys = HotKeys(pairs, ["other", "one"])
        for table, filter_fn in (
            (self.sketches, _filter_by_estimated_jaccard),
            (self.texts, _filter_by_exact_jaccard),
        ):
            for side in ("other", "one"):
                lookup = table.toDF(
                    side, *(f"{side}_{name}" for name in table.columns[1:])
                )
                pairs = hot_keys.join(pairs, lookup, side)
            pairs = pairs.mapInArrow(
                partial(filter_fn, settings=self.settings), "one long, other long"
            )
        return pairs


def _find_shared_buckets(sketches: DataFrame, settings: NearDedupConfig) -> DataFrame:
    assign_buckets = partial(
        _assign_lsh_buckets, band_registers=settings.band_registers
    )
    members = sketches.select("doc_id", "sketch").mapInArrow(
        assign_buckets, "bucket long, doc_id long"
    )
    shared_buckets = stage(
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .where("bucket_size > 1")
    )
    return stage(members.join(with_shuffle_join_hint(shared_buckets), "bucket")).frame


def _pair_with_centres(members: DataFrame, centrality: SizedTable) -> DataFrame:
    centre = F.max_by("doc_id", F.struct("centrality", F.bitwise_not("doc_id"))).alias(
        "one"
    )
    centres = stage(
        join_lookups(members, {"doc_id": centrality}).groupBy("bucket").agg(centre)
    )
    return (
        join_lookups(members, {"bucket": centres})
        .selectExpr("one", "doc_id AS other")
        .where("one != other")
        .distinct()
    )


def _filter_unresolved_buckets(members: DataFrame) -> SizedTable:
    """Return the members of buckets that still span multiple components."""
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("mixed")
    )
    return stage(
        join_lookups(
            members, {"bucket": stage(bucket_flags.where("mixed"))}, "left_semi"
        )
    )


def _find_cross_group_pairs(
    members: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    is_large = F.col("bucket_size") > settings.large_bucket
    left, right = (
        members.where(~is_large).selectExpr(
            "bucket", f"doc_id AS {side}", f"component_id AS {side}_group"
        )
        for side in ("one", "other")
    )
    small_bucket_pairs = (
        left.join(right, "bucket")
        .where("one_group < other_group")
        .select("one", "other")
    )
    large_bucket_pairs = find_spanning_pairs(
        members.where(is_large), texts, settings.shingle_words, settings.percent
    )
    return small_bucket_pairs.union(large_bucket_pairs).distinct()


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = shingle_hashes(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "sketch": to_packed(compute_sketches(shingle_sets)),
            }
        )


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], band_registers: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "sketch", _SKETCH_BYTES):
        keys = band_keys(
            from_packed(batch["sketch"], N_BUCKETS, REGISTER_DTYPE), band_registers
        )
        yield pa.record_batch(
            {
                "bucket": keys.ravel(),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
            }
        )


def _filter_by_estimated_jaccard(
    batches: Iterator[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    threshold = settings.percent / 100
    for batch in batches:
        sizes = (
            batch[name].to_numpy() for name in ("one_n_shingles", "other_n_shingles")
        )
        sketches = (
            from_packed(batch[name], N_BUCKETS, REGISTER_DTYPE)
            for name in ("one_sketch", "other_sketch")
        )
        estimates, n_buckets = estimate_jaccard(*sketches, *sizes)
        error_margin = (
            settings.standard_errors * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        yield batch.select(["one", "other"]).filter(
            estimates + error_margin >= threshold
        )


def _filter_by_exact_jaccard(
    batches: Iterator[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    @lru_cache(2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[start:]
                    for start in range(min(settings.shingle_words, len(words)))
                )
            )
        )

    def is_near_duplicate(left_text: bytes, right_text: bytes) -> bool:
        left = get_shingles(left_text)
        right = get_shingles(right_text)
        return bool(left) and is_similar(
            len(left & right), len(left) + len(right), settings.percent
        )

    for batch in slice_batches(batches, "one_text"):
        texts = (
            batch[name].cast(pa.binary()).fill_null(b"").to_pylist()
            for name in ("one_text", "other_text")
        )
        yield batch.select(["one", "other"]).filter(
            list(map(is_near_duplicate, *texts))
        )
