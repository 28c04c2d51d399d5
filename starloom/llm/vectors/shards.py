"""Partition vectors by cosine similarity into overlapping shards of bounded size."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starloom.functions.matrices import from_lists
from starloom.functions.randomness import seeded_uniform
from starloom.llm.vectors.geometry import centre_scores, k_means, unit_vectors
from starloom.workspace import checkpoint, stage

# Approximate sample size and maximum number of clusters when running k-means on a cell.
_SAMPLE_ROWS = 8192
_MAX_CENTRES = 256
_CENTRES_PER_SHARD = 3
_ASSIGN_BATCH_SIZE = 2**14

# A cluster that retains at least this fraction of its parent cell is too dense for further clustering to split.
_UNSPLITTABLE_RATIO = 0.9


def assign_overlapping_shards(
    vectors: DataFrame, shard_size: int, margin: float, min_separation: float, seed: int
) -> DataFrame:
    """Replicate each row of ``vectors`` (``cell``, ``vec_id``, ``embedding``, ...) to every ``shard`` it belongs to.

    Shards never span cells. An oversized cell is split by k-means, with centres at least ``min_separation`` apart, and
    a vector is also assigned to each cluster whose boundary is within ``margin`` of it. A dense cluster that remains
    oversized is hash-partitioned into blocks, with one shard per block pair, so any two of its vectors share a shard.
    """
    columns = vectors.drop("cell").columns
    members = vectors.withColumn("before", F.lit(None).cast("long"))
    shards = []
    should_split = (F.col("size") > shard_size) & F.coalesce(
        F.col("size") < _UNSPLITTABLE_RATIO * F.col("before"), F.lit(True)
    )
    while True:
        cell_sizes = members.groupBy("cell", "before").agg(F.count("*").alias("size"))
        cell_sizes = checkpoint(cell_sizes, n_divisible=F.count_if(should_split))
        rows_with_size = members.drop("before").join(cell_sizes.frame, "cell")
        shards.append(
            _assign_block_pair_shards(
                rows_with_size.where(~should_split), shard_size
            ).select("shard", *columns)
        )
        if not cell_sizes.totals["n_divisible"]:
            return reduce(DataFrame.union, shards)
        clustered = _split_cells(
            rows_with_size.where(should_split), shard_size, margin, min_separation, seed
        )
        members = stage(
            clustered.selectExpr(
                "xxhash64(cell, part) AS cell", "size AS before", *columns
            )
        ).frame


def _assign_block_pair_shards(rows_with_size: DataFrame, shard_size: int) -> DataFrame:
    n_blocks = F.when(
        F.col("size") > shard_size, F.ceil(2 * F.col("size") / shard_size)
    ).otherwise(2)
    return (
        rows_with_size.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .where("block != partner")
        .withColumn(
            "shard",
            F.xxhash64(
                "cell", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
    )


def _split_cells(
    rows_with_size: DataFrame,
    shard_size: int,
    margin: float,
    min_separation: float,
    seed: int,
) -> DataFrame:
    sample = rows_with_size.where(
        seeded_uniform(seed, "centres", "cell", "vec_id") * F.col("size") < _SAMPLE_ROWS
    )
    fitted_centres = sample.groupBy("cell").applyInArrow(
        lambda rows: _fit_centres(rows, shard_size, min_separation, seed),
        "fitted long, size long, centres binary",
    )
    n_blocks = F.ceil(F.col("size") / _ASSIGN_BATCH_SIZE)
    centres = checkpoint(fitted_centres).frame.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    blocks = rows_with_size.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))
    cogrouped = blocks.groupBy("cell", "block").cogroup(
        centres.groupBy("fitted", "block")
    )
    schema = StructType(list(blocks.schema)).add("part", LongType())
    return cogrouped.applyInArrow(
        lambda rows, cell_centres: _assign_to_centres(rows, cell_centres, margin),
        schema,
    )


def _unit_embeddings(rows: pa.Table) -> np.ndarray:
    return unit_vectors(from_lists(rows["embedding"], len(rows["embedding"][0])))


def _fit_centres(
    sample: pa.Table, shard_size: int, min_separation: float, seed: int
) -> pa.Table:
    k = min(
        _CENTRES_PER_SHARD * sample["size"][0].as_py() // shard_size + 1, _MAX_CENTRES
    )
    centres = k_means(_unit_embeddings(sample.sort_by("vec_id")), k, seed)
    centres /= np.maximum(
        np.linalg.norm(centres, axis=1, keepdims=True), np.finfo(float).tiny
    )
    is_separated = ~np.tril(_centre_distances(centres) < min_separation, -1).any(axis=1)
    return pa.table(
        {
            "fitted": sample["cell"][:1],
            "size": sample["size"][:1],
            "centres": [centres[is_separated].tobytes()],
        }
    )


def _assign_to_centres(
    rows: pa.Table, cell_centres: pa.Table, margin: float
) -> pa.Table:
    points = _unit_embeddings(rows)
    centres = np.frombuffer(cell_centres["centres"][0].as_py()).reshape(
        -1, points.shape[1]
    )
    scores = centre_scores(points, centres)
    score_gaps = scores.max(axis=1, keepdims=True) - scores
    row_indices, cluster_ids = np.nonzero(
        score_gaps <= margin * _centre_distances(centres)[scores.argmax(axis=1)]
    )
    return rows.take(row_indices).append_column("part", pa.array(cluster_ids))


def _centre_distances(centres: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(centres - centre, axis=1) for centre in centres])
