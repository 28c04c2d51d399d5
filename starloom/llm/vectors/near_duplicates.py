"""Near-duplicate detection for embeddings, using range search over a robust-pruned graph.

1. Deduplicate identical vectors and partition the distinct ones into overlapping shards by clustering.
2. Build a graph per shard and merge each vector's adjacency lists across its shards.
3. In each shard, search the merged graph among its members and verify the candidates in double precision. A pair is
   counted in the first shard containing both vectors, so tasks emit only counts and spanning links, not every pair.
4. Estimate recall by comparing a sample of vectors with all others. If recall is too low, repeat the search with
   more overlap and a wider beam.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.matrices import from_lists
from starloom.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from starloom.llm.components import connected_components, with_component_id
from starloom.llm.steps import repartition_for_compute, materialize_with_cleanup
from starloom.llm.vectors.geometry import (
    paired_dot_products,
    rescale_vectors,
    unit_vectors,
)
from starloom.llm.vectors.graph import NO_NODE, build_graph, range_search
from starloom.llm.vectors.shards import assign_overlapping_shards
from starloom.llm.vectors.tables import (
    collect_sample,
    is_valid_embedding,
    deduplicate_by_id,
    resize_embedding,
)
from starloom.operators.joins import salted_join
from starloom.workspace import SizedTable, checkpoint, stage

# The search runs in single precision, so its cosine threshold is relaxed by this amount.
_ROUNDING_TOLERANCE = 1e-4
_SHARDS_PER_TASK = 16
_AUDIT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GraphDedupConfig:
    """Settings for graph-based near-duplicate detection.

    ``degree``, ``build_beam`` and ``alpha`` control graph construction. ``audit_size`` caps the sample used to measure
    recall. ``overlap`` is how far shards extend past their boundaries, in standard deviations of the cross-boundary
    distance between two vectors at the similarity threshold.
    """

    min_cosine: float = 0.98
    shard_size: int = 2048
    overlap: float = 1.5
    degree: int = 24
    build_beam: int = 24
    search_beam: int = 24
    alpha: float = 1.2
    audit_size: int = 2048
    min_recall: float = 0.97
    seed: int = 0

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)

    def margin(self, width: int) -> float:
        """Return the overlap margin, capped at half the radius, where no boundary can separate two linked vectors."""
        return self.radius * min(self.overlap / math.sqrt(width), 0.5)


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GraphDedupConfig = GraphDedupConfig()
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``, ``label``) that have the same label and high cosine similarity.

    Returns one row per id with ``n_links`` (the number of linked vectors), ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether the row has that id) and ``audited_recall`` (the mean recall of a sampled
    vector's links to non-identical vectors, or null if the sample has no such links).

    Rows are never linked if the label is null, or the vector is null, zero or has a null, infinite or NaN component.
    Short vectors are zero-padded. Duplicate ``vec_id`` values resolve to the greatest row, and rows with a null id are
    dropped. Other columns are ignored.
    """

    def compute() -> DataFrame:
        deduped = deduplicate_by_id(embeddings, "embedding", "label").withColumn(
            "usable", is_valid_embedding() & F.isnotnull("label")
        )
        deduped = stage(
            deduped, width=F.max(F.when(F.col("usable"), F.array_size("embedding")))
        )
        width = deduped.totals["width"] or 1
        valid_rows = deduped.frame.where("usable").select(
            "vec_id", F.xxhash64("label").alias("cell"), resize_embedding(width)
        )
        distinct = stage(
            valid_rows.groupBy("cell", "embedding").agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        links, recall = _search_with_recall_audit(distinct, width, settings)

        link_counts = (
            links.groupBy("vec_id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(distinct.frame, "vec_id")
        )
        vector_results = with_component_id(
            link_counts, "vec_id", connected_components(links.select("vec_id", "root"))
        )
        row_results = _join_vector_results(valid_rows, vector_results)
        all_rows = deduped.frame.select("vec_id").join(row_results, "vec_id", "left")
        component_id = F.nvl("component_id", "vec_id")
        return all_rows.select(
            "vec_id",
            F.expr("coalesce(n_links + copies - 1, 0) AS n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )

    return materialize_with_cleanup(embeddings.sparkSession, compute).frame


def _join_vector_results(rows: DataFrame, vector_results: DataFrame) -> DataFrame:
    """Join each row to its vector's result, using a salted join on the vector hash to handle skew."""
    join_key = F.xxhash64("cell", "embedding").alias("key")
    vector = F.struct("cell", "embedding")
    results = vector_results.select(
        join_key, vector.alias("original"), "n_links", "copies", "component_id"
    )
    return salted_join(
        rows.select(join_key, "vec_id", vector.alias("copy")), results, "key"
    ).where("copy = original")


def _search_with_recall_audit(
    vectors: SizedTable, width: int, settings: GraphDedupConfig
) -> tuple[DataFrame, float | None]:
    sample = collect_sample(vectors, settings.audit_size, settings.seed, "audit")
    broadcast_sample = vectors.frame.sparkSession.sparkContext.broadcast(sample)
    count_links = partial(
        _count_true_links,
        sample=broadcast_sample,
        width=width,
        min_cosine=settings.min_cosine,
    )
    partial_counts = vectors.frame.mapInArrow(
        count_links, "vec_id long, true_links long"
    )
    ground_truth = checkpoint(
        partial_counts.groupBy("vec_id").agg(F.sum("true_links").alias("true_links"))
    ).frame
    while True:
        links = _search_shards(vectors, width, settings)
        recalls = (
            links.join(ground_truth, "vec_id")
            .groupBy("vec_id")
            .agg(F.expr("sum(n_links) / max(true_links) AS share"))
        )
        recall = recalls.agg(F.avg(F.least("share", F.lit(1.0)))).first()[0]
        is_exhaustive = (
            settings.search_beam >= settings.shard_size
            and settings.margin(width) >= settings.radius / 2
        )
        if recall is None or recall >= settings.min_recall or is_exhaustive:
            return links, recall
        settings = replace(
            settings,
            overlap=max(2 * settings.overlap, 1.0),
            search_beam=2 * settings.search_beam,
        )


def _search_shards(
    vectors: SizedTable, width: int, settings: GraphDedupConfig
) -> DataFrame:
    """Return, per vector and shard, the links counted in that shard and the smallest id in its local component."""
    margin = settings.margin(width)
    shards = stage(
        assign_overlapping_shards(
            vectors.frame, settings.shard_size, margin, settings.radius, settings.seed
        )
    )
    n_tasks = shards.rows / (settings.shard_size * _SHARDS_PER_TASK)
    graphs = (
        repartition_for_compute(shards.frame, n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_graph(shard, width, settings),
            "vec_id long, shard long, neighbours array<long>",
        )
    )
    merged_graph = graphs.groupBy("vec_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours")))).alias(
            "neighbours"
        ),
        F.collect_list("shard").alias("shards"),
    )
    return stage(
        repartition_for_compute(
            shards.frame.join(merged_graph, "vec_id"), n_tasks, "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_links(shard, width, settings),
            "vec_id long, n_links long, root long",
        )
    ).frame


def _build_shard_graph(
    shard: pa.Table, width: int, settings: GraphDedupConfig
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    points = unit_vectors(from_lists(shard["embedding"], width)).astype(np.float32)
    graph = build_graph(
        points, settings.degree, settings.build_beam, settings.alpha, settings.seed
    )
    neighbours = to_list_column(
        shard["vec_id"].to_numpy()[graph[graph != NO_NODE]],
        lengths_to_offsets((graph != NO_NODE).sum(axis=1)),
    )
    return shard.select(["vec_id", "shard"]).append_column("neighbours", neighbours)


def _find_shard_links(
    shard: pa.Table, width: int, settings: GraphDedupConfig
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = rescale_vectors(from_lists(shard["embedding"], width))
    sources, neighbours = _unnest(shard["neighbours"])
    in_shard = np.isin(neighbours, ids)
    edges = sources[in_shard], np.searchsorted(ids, neighbours[in_shard])
    points = unit_vectors(vectors).astype(np.float32)
    relaxed_min_cosine = settings.min_cosine - _ROUNDING_TOLERANCE
    candidates = range_search(
        points,
        edges,
        relaxed_min_cosine,
        settings.degree,
        settings.search_beam,
        settings.seed,
    )

    left, right = np.nonzero(np.triu(candidates, 1))
    norms = np.linalg.norm(vectors, axis=1)
    verified = (
        paired_dot_products(vectors, left, vectors, right)
        / (norms[left] * norms[right])
        >= settings.min_cosine
    )
    left, right = np.append(left[verified], right[verified]), np.append(
        right[verified], left[verified]
    )
    weights = (
        shard["copies"].to_numpy()[right] * ~_shares_earlier_shard(shard)[left, right]
    )
    n_links = np.bincount(left, weights, len(ids)).astype(np.int64)
    return pa.table(
        {
            "vec_id": ids,
            "n_links": n_links,
            "root": ids[_find_component_roots(len(ids), left, right)],
        }
    )


def _shares_earlier_shard(shard: pa.Table) -> np.ndarray:
    rows, shard_ids = _unnest(shard["shards"])
    is_earlier = shard_ids < shard["shard"][0].as_py()
    earlier_shard_ids, columns = np.unique(shard_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(shard), len(earlier_shard_ids)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership @ membership.T > 0


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _unnest(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        lengths_to_segment_ids(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _count_true_links(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, width: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    sample_ids, sample_cells = (
        sample.value[name].to_numpy()[:, None] for name in ("vec_id", "cell")
    )
    sample_vectors = unit_vectors(from_lists(sample.value["embedding"], width))
    counts = np.zeros(len(sample_ids), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
            rows = batch.slice(start, _AUDIT_BATCH_SIZE)
            is_comparable = (sample_cells == rows["cell"].to_numpy()) & (
                sample_ids != rows["vec_id"].to_numpy()
            )
            is_similar = (
                sample_vectors @ unit_vectors(from_lists(rows["embedding"], width)).T
                >= min_cosine
            )
            counts += (is_comparable & is_similar) @ rows["copies"].to_numpy()
    yield pa.record_batch(
        {"vec_id": sample_ids[counts > 0, 0], "true_links": counts[counts > 0]}
    )
