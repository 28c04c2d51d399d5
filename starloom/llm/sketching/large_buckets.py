"""Exact similarity search for large LSH buckets that still span multiple connected components.

Only shingles that occur in more than one component can link two components. Most members have too few of them to
reach the threshold, so buckets caused by boilerplate are pruned in linear time. The rest of each bucket is partitioned
into tiles of bounded size, where members outside the largest component compute their overlap with the other members.
Each tile emits only the pairs needed to connect its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_batches,
)
from starloom.llm.sketching.hyperminhash import shingle_hashes
from starloom.operators.joins import join_lookups
from starloom.workspace import stage

# Target number of shingles on each side of a tile.
_TILE_SHINGLES = 2**18

Counts = TypeVar("Counts", int, np.ndarray, Column)


def is_similar(intersection_size: Counts, total_size: Counts, percent: int) -> Counts:
    """Return whether two sets have at least ``percent`` Jaccard similarity. ``total_size`` is their summed size."""
    return 100 * intersection_size >= percent * (total_size - intersection_size)


def find_spanning_pairs(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Find enough similar pairs to merge all linkable components in ``members`` (bucket, doc_id, component_id)."""
    member_texts = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shingle_sets = stage(
        _find_shared_shingles(member_texts, width).where(
            100 * F.col("reach") >= percent * F.col("n_shingles")
        )
    ).frame
    candidates = members.select("bucket", "doc_id").join(shingle_sets, "doc_id")
    min_sizes = stage(
        candidates.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    )
    filtered_candidates = join_lookups(candidates, {"bucket": min_sizes}).where(
        is_similar(F.col("reach"), F.col("n_shingles") + F.col("smallest"), percent)
    )
    tiles = _assign_tiles(filtered_candidates).groupBy(
        "bucket", "host_block", "visitor_block"
    )
    return tiles.applyInArrow(
        lambda tile: _find_pairs_in_tile(tile, percent), "one long, other long"
    )


def _find_shared_shingles(crowd: DataFrame, width: int) -> DataFrame:
    """Return each text's ``shingles`` that also occur in another component, with their count as ``reach``."""
    keys = "doc_id", "text_hash", "component_id", "n_shingles"
    schema = ", ".join(f"{name} long" for name in (*keys, "shingle"))
    exploded = stage(
        crowd.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            partial(_shingle_batches, width=width), schema
        )
    )
    shingle_flags = exploded.frame.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("common")
    )
    shared = join_lookups(
        exploded.frame,
        {"shingle": stage(shingle_flags.where("common").select("shingle"))},
        "left_semi",
    )
    return (
        shared.groupBy(*keys)
        .agg(F.collect_set("shingle").alias("shingles"))
        .withColumn("reach", F.size("shingles"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles for a block nested-loop self-join.

    Every member is hashed to one build-side (``host``) block. Members outside the largest component are also hashed
    to one probe-side (``visitor``) block. Rows on each side are replicated across all blocks of the other side.
    """
    component_loads = members.groupBy("bucket", "component_id").agg(
        F.sum("reach").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
        F.ceil(F.sum("load") / _TILE_SHINGLES).alias("host_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / _TILE_SHINGLES).alias(
            "visitor_blocks"
        ),
    )
    members_with_stats = join_lookups(
        members, {"bucket": stage(bucket_stats.where("visitor_blocks > 0"))}
    )
    assignments = members_with_stats.withColumn(
        "role", F.explode(F.lit(["host", "visitor"]))
    )
    assignments = assignments.where("role = 'host' OR component_id != largest")
    for role in ("host", "visitor"):
        blocks_expr = f"if(role = '{role}', array(pmod(xxhash64(doc_id), {role}_blocks)), sequence(0, {role}_blocks - 1))"
        assignments = assignments.withColumn(
            f"{role}_block", F.explode(F.expr(blocks_expr))
        )
    return assignments


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = shingle_hashes(batch["text"], width)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        metadata = batch.select(["doc_id", "text_hash", "component_id"]).append_column(
            "n_shingles", pa.array(sizes)
        )
        yield metadata.take(lengths_to_segment_ids(sizes)).append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _find_pairs_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    doc_ids, sizes, components = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "component_id")
    )
    unique_shingles, shingle_ids = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(tile["reach"].to_numpy())
    pairs = []
    for probe_row in np.flatnonzero(pc.equal(tile["role"], "visitor").to_numpy()):
        probe_mask = np.zeros(len(unique_shingles), np.int32)
        probe_mask[shingle_ids[offsets[probe_row] : offsets[probe_row + 1]]] = 1
        overlaps = np.add.reduceat(
            probe_mask[shingle_ids], offsets[:-1], dtype=np.int64
        )
        matched_rows = np.flatnonzero(
            is_similar(overlaps, sizes + sizes[probe_row], percent)
            & (components != components[probe_row])
        )
        matched_components, first_indices = np.unique(
            components[matched_rows], return_index=True
        )
        pairs += [
            (doc_ids[probe_row], matched_id)
            for matched_id in doc_ids[matched_rows[first_indices]]
        ]
        components = np.where(
            np.isin(components, matched_components), components[probe_row], components
        )
    return pa.table(list(np.array(pairs, np.int64).reshape(-1, 2).T), ["one", "other"])
