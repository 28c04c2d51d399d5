"""Approximate nearest neighbour search by inner product, using a k-means tree with leaves sharded across the cluster.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. A sample of the queries is answered by
brute force, and the number of leaves to visit is increased until that sample reaches the target recall. Each query is
then routed only to the shards that contain its leaves, and is scored only against those leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starloom.functions.matrices import from_lists
from starloom.llm.arrays import (
    run_start_mask,
    to_list_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from starloom.llm.steps import repartition_for_compute, materialize_with_cleanup
from starloom.llm.vectors.geometry import paired_dot_products
from starloom.llm.vectors.tables import (
    collect_sample,
    is_valid_embedding,
    deduplicate_by_id,
    resize_embedding,
)
from starloom.llm.vectors.tree import KMeansTree, fit_tree
from starloom.session import create_small_df
from starloom.workspace import SizedTable, checkpoint, stage

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, leaf_visits long, calibrated_recall double"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, leaf long, score double"

_Rows = pa.Table | pa.RecordBatch

_MIN_SAMPLED_PER_LEAF = 8
_VISIT_GROWTH_FACTOR = 1.1
_QUERY_BATCH_SIZE = 256
_GROUPS_PER_TASK = 16


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for building and searching the k-means tree index.

    ``sample_size`` caps the training sample and therefore the tree size; larger inputs produce larger leaves.
    ``calibration_size`` caps the number of queries answered by brute force. Each task holds about ``shard_rows``
    vectors and ``shard_queries`` queries at a time.
    """

    branching: int = 16
    leaf_rows: int = 48
    sample_size: int = 2**16
    recall: float = 0.95
    calibration_size: int = 512
    shard_rows: int = 8192
    shard_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index. ``rows`` holds the ``vec_id``, ``embedding`` and ``leaf`` of every valid vector."""

    tree: KMeansTree
    rows: DataFrame
    settings: TreeSearchConfig


def build_index(
    embeddings: DataFrame, settings: TreeSearchConfig = TreeSearchConfig()
) -> VectorIndex:
    """Build an index over ``embeddings`` (``vec_id``, ``embedding``).

    Rows are dropped if the id is null, or the vector is null, zero or has a null, infinite or NaN component. Duplicate
    ids resolve to the greatest row. Short vectors are zero-padded. Other columns are ignored.
    """
    valid_vectors = _stage_valid_vectors(embeddings)
    width = valid_vectors.totals["width"] or 1
    valid_vectors = valid_vectors.select("vec_id", resize_embedding(width))
    sample = _embedding_matrix(
        collect_sample(valid_vectors, settings.sample_size, settings.seed, "tree"),
        width,
    )
    leaf_size = max(
        settings.leaf_rows * len(sample) // max(valid_vectors.rows, 1),
        _MIN_SAMPLED_PER_LEAF,
    )
    tree = fit_tree(
        sample if len(sample) else np.zeros((1, width)),
        settings.branching,
        leaf_size,
        settings.seed,
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(_embedding_matrix(batch, width)))
            )

    schema = StructType(list(valid_vectors.frame.schema)).add("leaf", LongType())
    return VectorIndex(
        tree,
        stage(valid_vectors.frame.mapInArrow(assign_leaves, schema)).frame,
        settings,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, or all vectors if there are fewer.

    ``queries`` are cleaned as in :func:`build_index`, and a query never matches the vector with its own id. Returns
    ``query_id``, ``vec_id``, a 1-based ``rank`` with ties broken by ascending ``vec_id``, and the exact ``score``.
    ``leaf_visits`` and ``calibrated_recall`` report the search breadth and its recall on the calibration sample.
    """
    spark = queries.sparkSession
    width = index.tree.centres.shape[1]
    settings = index.settings

    def compute() -> DataFrame:
        valid_queries = _stage_valid_vectors(queries).select(
            "vec_id", resize_embedding(width)
        )
        # Only the first k + 1 copies of a vector can ever be returned, so skip scoring the rest.
        copy_no = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        index_rows = stage(
            index.rows.withColumn("copy_no", copy_no)
            .where(F.col("copy_no") <= k + 1)
            .drop("copy_no")
        )
        if not (valid_queries.rows and index_rows.rows):
            return create_small_df(spark, [], _RESULT_SCHEMA)
        visits, recall = _calibrate_leaf_visits(
            index.tree, index_rows.frame, valid_queries, k, settings
        )
        neighbours = _top_k_per_query(
            _scan_leaves(
                index.tree, index_rows.frame, valid_queries.frame, visits, k, settings
            ),
            k,
        )
        metrics = F.lit(visits).cast("long").alias("leaf_visits"), F.lit(recall).alias(
            "calibrated_recall"
        )
        return neighbours.select("query_id", "rank", "vec_id", "score", *metrics)

    return materialize_with_cleanup(spark, compute).frame


def _stage_valid_vectors(vectors: DataFrame) -> SizedTable:
    return stage(
        deduplicate_by_id(vectors.where(is_valid_embedding()), "embedding"),
        width=F.max(F.array_size("embedding")),
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _calibrate_leaf_visits(
    tree: KMeansTree,
    index_rows: DataFrame,
    queries: SizedTable,
    k: int,
    settings: TreeSearchConfig,
) -> tuple[int, float]:
    """Return the leaf visit count at which sample recall is two standard errors above the target, and that recall."""
    sample = collect_sample(queries, settings.calibration_size, settings.seed, "recall")
    width = tree.centres.shape[1]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_batch in sample.to_batches(_QUERY_BATCH_SIZE):
                yield _top_candidates(
                    query_batch,
                    batch,
                    _embedding_matrix(query_batch, width)
                    @ _embedding_matrix(batch, width).T,
                    k,
                )

    ground_truth = _top_k_per_query(
        index_rows.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    )
    true_leaves_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    visits_needed = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _embedding_matrix(sample, width)
    ):
        if true_leaves := true_leaves_by_query.get(query_id):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(tree.best_bins_first(query), 1)
            }
            visits_needed.append(np.array([leaf_ranks[leaf] for leaf in true_leaves]))
    visits = 1
    while True:
        recalls = np.array(
            [(needed <= visits).mean() for needed in visits_needed] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            settings.recall, 1
        ):
            return visits, float(recalls.mean())
        visits = math.ceil(visits * _VISIT_GROWTH_FACTOR)


def _scan_leaves(
    tree: KMeansTree,
    index_rows: DataFrame,
    queries: DataFrame,
    visits: int,
    k: int,
    settings: TreeSearchConfig,
) -> DataFrame:
    """Score each query against the leaves it visits and return the top candidates from each shard.

    Rows are range-partitioned into shards in leaf order, which co-locates sibling leaves and splits oversized ones.
    """
    sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in index_rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    layout = list(
        zip(range(len(sizes)), lengths_to_offsets(sizes).tolist(), sizes.tolist())
    )
    shard = F.expr(
        f"(start + pmod(xxhash64(vec_id), size)) div {settings.shard_rows}"
    ).alias("shard")
    rows_with_offsets = index_rows.join(
        F.broadcast(
            create_small_df(
                index_rows.sparkSession, layout, "leaf long, start long, size long"
            )
        ),
        "leaf",
    )

    route = partial(
        _route_queries,
        tree=tree,
        sizes=sizes,
        visits=visits,
        min_rows=k + 1,
        shard_rows=settings.shard_rows,
    )
    schema = StructType(
        [*queries.schema, *StructType.fromDDL("shard long, leaves array<long>")]
    )
    routed = stage(
        repartition_for_compute(queries, 1, "vec_id").mapInArrow(route, schema)
    )
    block_counts = routed.frame.groupBy("shard").agg(
        F.ceil(F.count("*") / settings.shard_queries).alias("n_blocks")
    )
    block_counts = checkpoint(block_counts, n_groups=F.sum("n_blocks"))

    def group_by_shard_block(df: DataFrame, block_expr: str) -> GroupedData:
        blocks = (
            df.join(block_counts.frame, "shard")
            .withColumn("block", F.expr(block_expr))
            .drop("n_blocks")
        )
        return repartition_for_compute(
            blocks, block_counts.totals["n_groups"] / _GROUPS_PER_TASK, "shard", "block"
        ).groupBy("shard", "block")

    return (
        group_by_shard_block(routed.frame, "pmod(xxhash64(vec_id), n_blocks)")
        .cogroup(
            group_by_shard_block(
                rows_with_offsets.select(*index_rows.columns, shard),
                "explode(sequence(0, n_blocks - 1))",
            )
        )
        .applyInArrow(
            lambda query_block, index_shard: _scan_shard(
                query_block, index_shard, tree.centres.shape[1], k
            ),
            _CANDIDATE_SCHEMA,
        )
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    sizes: np.ndarray,
    visits: int,
    min_rows: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every shard containing part of a leaf it visits, along with the list of those leaves."""
    offsets = lengths_to_offsets(sizes)
    leaf_sizes = sizes.tolist()
    first_shards = offsets[:-1] // shard_rows
    n_shards = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
    )

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for leaf in tree.best_bins_first(query):
            leaves.append(leaf)
            n_rows += leaf_sizes[leaf]
            if len(leaves) >= visits and n_rows >= min_rows:
                break
        return leaves

    for batch in batches:
        for query_batch in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
            leaf_lists = [
                select_leaves(query)
                for query in _embedding_matrix(query_batch, tree.centres.shape[1])
            ]
            query_indices, leaves = lengths_to_segment_ids(
                np.array([len(leaves) for leaves in leaf_lists])
            ), np.concatenate(leaf_lists)
            visit_indices = lengths_to_segment_ids(n_shards[leaves])
            shards = ranges(first_shards[leaves], n_shards[leaves])
            order = np.lexsort((shards, query_indices[visit_indices]))
            query_indices, leaves, shards = (
                query_indices[visit_indices[order]],
                leaves[visit_indices[order]],
                shards[order],
            )
            run_starts = np.flatnonzero(run_start_mask(query_indices, shards))
            routed = query_batch.take(query_indices[run_starts]).append_column(
                "shard", pa.array(shards[run_starts])
            )
            yield routed.append_column(
                "leaves", to_list_column(leaves, np.append(run_starts, len(leaves)))
            )


def _scan_shard(
    queries: pa.Table, index_rows: pa.Table, width: int, k: int
) -> pa.Table:
    index_rows = index_rows.sort_by("leaf").combine_chunks()
    vectors = _embedding_matrix(index_rows, width)
    index_leaves = index_rows["leaf"].to_numpy()
    candidates = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_vectors = _embedding_matrix(batch, width)
        scores = np.full((len(batch), len(index_rows)), -np.inf)
        query_indices = lengths_to_segment_ids(
            pc.list_value_length(batch["leaves"]).to_numpy()
        )
        leaves = batch["leaves"].flatten().to_numpy()
        order = np.argsort(leaves)
        run_starts = np.flatnonzero(run_start_mask(leaves[order]))
        for leaf, leaf_queries in zip(
            leaves[order[run_starts]], np.split(query_indices[order], run_starts[1:])
        ):
            leaf_slice = slice(*np.searchsorted(index_leaves, (leaf, leaf + 1)))
            scores[leaf_queries, leaf_slice] = (
                query_vectors[leaf_queries] @ vectors[leaf_slice].T
            )
        candidates.append(_top_candidates(batch, index_rows, scores, k))
    return pa.Table.from_batches(candidates) if candidates else pa.table({})


def _top_candidates(
    queries: pa.RecordBatch, index_rows: _Rows, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows.

    Rows near or above the cutoff are rescored in a fixed order so that ties are exact.
    """
    width = len(queries["embedding"][0])
    query_vectors = _embedding_matrix(queries, width)
    vectors = _embedding_matrix(index_rows, width)
    query_ids = queries["vec_id"].to_numpy()
    ids = index_rows["vec_id"].to_numpy()
    scores[query_ids[:, None] == ids] = -np.inf
    cutoffs = (
        np.partition(scores, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(query_vectors), -np.inf)
    )
    tolerance = (
        1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max(initial=0)
    )
    rows, columns = np.nonzero(
        (scores >= (cutoffs - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = paired_dot_products(query_vectors, rows, vectors, columns)
    order = np.lexsort((ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    rows, columns = rows[top_k], columns[top_k]
    leaves = index_rows["leaf"].to_numpy()[columns]
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "leaf": leaves,
            "score": exact_scores[top_k],
        }
    )


def _embedding_matrix(rows: _Rows, width: int) -> np.ndarray:
    return from_lists(rows["embedding"], width).astype(np.float64)
