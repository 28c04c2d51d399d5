"""Partition a corpus into small shards so that identical text windows are always assigned to the same shard.

A *window* is a fixed number of consecutive symbols. Its *anchor* (minimizer) is the shorter substring inside it with
the smallest hash, so identical windows have the same anchor, and adjacent windows usually do too. Only anchors are
counted across the whole corpus:

- A window whose anchor occurs once cannot repeat, and is not assigned to a shard.
- All windows with a shared anchor go to the shard keyed by one location of that anchor. A duplicated passage is
  therefore shuffled as one *segment* of text rather than as individual windows.
- The windows of a *hot* anchor (flagged as ``crowded``) would make a shard too large. Their segments are deduplicated
  by a partial aggregation, and the rest are repartitioned by longer anchors, and finally by the whole window.

Hashes are used only for partitioning. Window equality is checked on the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    run_start_mask,
    split_segments,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_size,
    ranges,
    slice_batches,
    align_batches_by_key,
)
from starloom.llm.documents import select_texts
from starloom.llm.repeats.symbols import Symbols
from starloom.llm.sieve import split_by_membership
from starloom.llm.steps import repartition_for_compute, materialize_with_cleanup
from starloom.llm.words import sequence_hashes, sliding_minima
from starloom.operators.joins import HotKeys, with_shuffle_join_hint
from starloom.workspace import SizedTable, stage

# The low bits of a position hold the symbol offset within a text.
OFFSET_BITS = 32

_LEVEL_BITS = 2
_TASK_BYTES = 16 * 2**20
_HASH_SLICE_BYTES = 2**17

# Runs of consecutive windows: the text's row index, the first window's offset in that text, and the window count.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes the texts of one or more complete shards and, for each text, the sort key of its first window.
# Returns the windows that have an earlier occurrence.
RepeatFinder = Callable[[pa.Array, np.ndarray], Runs]


@dataclass(frozen=True)
class RoutingConfig:
    """``crowd`` limits the symbols one anchor contributes to a shard, and ``region`` limits the windows per segment.

    A finder receives shards in collections of about ``collection_bytes``. None of these three affects the result.
    """

    symbols: Symbols
    window: int
    region: int
    collection_bytes: int
    crowd: int

    def anchor_lengths(self) -> list[int]:
        return sorted({-(-self.window // 3), -(-self.window * 5 // 6), self.window})

    def sees_all_text(self, anchor: int) -> bool:
        """Return whether ``anchor`` is the shortest length, the only one applied to the whole corpus.

        Most of the shortest anchors are unique. Longer ones come from hot segments, where most text is shared.
        """
        return anchor == self.anchor_lengths()[0]


def first_position(text_col: str) -> Column:
    """Return the position of a text's first symbol. The high bits distinguish texts with the same ``doc_id``."""
    return F.shiftleft(F.hash(text_col).cast("long"), OFFSET_BITS)


def find_repeated_windows(
    docs: DataFrame, routing: RoutingConfig, finder: RepeatFinder
) -> DataFrame:
    """Return the sorted ``runs`` of windows seen earlier, for each ``doc_id`` and text ``position`` that has any."""
    content = F.col("text").cast("binary").alias("content")
    texts = (
        select_texts(docs)
        .dropna()
        .select("doc_id", first_position("text").alias("position"), content)
    )
    routed_segments, hot_runs, n_bytes = [], [], 0
    for level, anchor in enumerate(routing.anchor_lengths(), 1):
        segments = _build_candidate_segments(texts, routing, anchor)
        n_bytes += segments.n_bytes
        routed_segments.append(segments.frame.where("NOT crowded").drop("crowded"))
        if not segments.totals["n_crowded"]:
            break
        hot_segments = segments.frame.where("crowded")
        earliest = hot_segments.groupBy("content", "shard", "windows").agg(
            F.min(F.struct("doc_id", "position")).alias("at")
        )
        texts = stage(earliest.select("at.*", "content", "shard", "windows")).frame
        hot_runs += [
            _pack_runs(hot_segments, level, "gone"),
            _pack_runs(texts, level, "spared"),
        ]
    else:
        routed_segments.append(texts)

    shards = repartition_for_compute(
        reduce(DataFrame.unionByName, routed_segments), n_bytes / _TASK_BYTES, "shard"
    ).sortWithinPartitions("shard")
    find_in_partition = partial(
        _find_in_shards, finder=finder, collection_bytes=routing.collection_bytes
    )
    duplicate_runs = _pack_runs(
        shards.mapInArrow(
            find_in_partition, "doc_id long, position long, windows long"
        ),
        0,
        "gone",
    )
    all_runs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        hot_runs,
        duplicate_runs,
    )
    runs = (
        F.array_except(F.collect_set("gone"), F.collect_set("spared"))
        if hot_runs
        else F.collect_set("gone")
    )
    return all_runs.groupBy("doc_id", "position").agg(
        F.transform(F.sort_array(runs), _unpack_run).alias("runs")
    )


def duplicate_mask(group_ids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Flag each element whose group has a member with a smaller ``order``. Group ids must be small integers."""
    min_order = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_order, group_ids, order)
    return order > min_order[group_ids]


def _pack_runs(runs: DataFrame, level: int, output_col: str) -> DataFrame:
    """Pack each run into one integer, keyed by text position. ``level`` distinguishes equal runs across passes."""
    run_offset = F.col("position").bitwiseAND(2**OFFSET_BITS - 1)
    packed_run = (
        F.shiftleft(run_offset, OFFSET_BITS)
        + F.shiftleft("windows", _LEVEL_BITS)
        + level
    )
    return runs.select(
        "doc_id",
        (F.col("position") - run_offset).alias("position"),
        packed_run.alias(output_col),
    )


def _unpack_run(run: Column) -> Column:
    n_windows = F.shiftright(run.bitwiseAND(2**OFFSET_BITS - 1), _LEVEL_BITS)
    return F.struct(
        F.shiftright(run, OFFSET_BITS).alias("first"), n_windows.alias("windows")
    )


def _build_candidate_segments(
    texts: DataFrame, routing: RoutingConfig, anchor: int
) -> SizedTable:
    """Return the segments of ``texts`` whose windows have a shared anchor of length ``anchor``, with their shards."""
    texts = texts.select("doc_id", "position", "content")
    find_shared_runs = partial(_find_shared_anchor_runs, texts, routing, anchor)
    shared_runs = materialize_with_cleanup(
        texts.sparkSession, find_shared_runs, n_docs=F.approx_count_distinct("doc_id")
    )
    if routing.sees_all_text(anchor):
        texts, _ = split_by_membership(
            texts, shared_runs.frame, "doc_id", shared_runs.totals["n_docs"]
        )
    runs_by_text = (
        shared_runs.frame.repartition("doc_id", "position")
        .groupBy("doc_id", "position")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("first", "windows", "shard", "crowded"))
            ).alias("runs")
        )
    )
    texts_with_runs = texts.join(
        with_shuffle_join_hint(replace(shared_runs, frame=runs_by_text)),
        ["doc_id", "position"],
    )
    schema = "doc_id long, position long, windows long, shard long, crowded boolean, content binary"
    split_texts = partial(_split_into_segments, routing=routing, anchor=anchor)
    return stage(
        texts_with_runs.mapInArrow(split_texts, schema), n_crowded=F.count_if("crowded")
    )


def _find_shared_anchor_runs(
    texts: DataFrame, routing: RoutingConfig, anchor: int
) -> DataFrame:
    schema = "doc_id long, position long, first long, windows long, anchor long, recurs boolean"
    runs = stage(
        texts.mapInArrow(
            partial(_extract_anchor_runs, routing=routing, anchor=anchor), schema
        )
    ).frame
    # Region keys sort by text first, so all anchors of a duplicated passage map to a region of the same text.
    region_key = F.expr(
        f"shiftleft(xxhash64(doc_id, position), 24) ^ (first div {routing.region})"
    )
    is_shared = (F.count("*") > 1) | F.max("recurs")
    is_hot = F.sum(F.col("windows") + routing.window - 1) > routing.crowd
    shared_anchors = stage(
        runs.groupBy("anchor")
        .agg(
            is_shared.alias("shared"),
            is_hot.alias("crowded"),
            F.min(region_key).alias("region"),
        )
        .where("shared")
        .selectExpr("anchor", "if(crowded, anchor, region) AS shard", "crowded")
    )
    hot_anchors = HotKeys(runs, ["anchor"])
    if routing.sees_all_text(anchor):
        runs, _ = split_by_membership(
            runs, shared_anchors.frame, "anchor", shared_anchors.rows
        )
    return hot_anchors.join(runs, shared_anchors, "anchor").drop("anchor", "recurs")


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows in a text that have the same anchor."""
    for batch in slice_batches(batches, "content", _HASH_SLICE_BYTES):
        symbols = routing.symbols(batch["content"])
        hashes = sequence_hashes(symbols.codes(), anchor)
        anchors = sliding_minima(hashes, routing.window - anchor + 1)

        text_starts = symbols.offsets[:-1]
        n_windows = np.diff(symbols.offsets) - routing.window + 1
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[text_starts[n_windows > 0]] = is_boundary[
            (text_starts + n_windows)[n_windows > 0]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        # If a run continues after its anchor leaves the window, it contains another occurrence of that anchor.
        recurrences = np.flatnonzero(
            (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        )

        rows = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
        run_offsets = boundaries[:-1] - text_starts[rows]
        runs = {
            "doc_id": batch["doc_id"].take(rows),
            "position": batch["position"].take(rows),
            "first": run_offsets,
            "windows": np.diff(boundaries),
            "anchor": anchors[boundaries[:-1]].view(np.int64),
            "recurs": np.diff(np.searchsorted(recurrences, boundaries)) > 0,
        }
        yield pa.record_batch(runs).filter(run_offsets < n_windows[rows])


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. Hot segments are kept short so periodic text yields many copies to deduplicate."""
    for batch in slice_batches(batches, "content"):
        symbols = routing.symbols(batch["content"])
        rows = lengths_to_segment_ids(pc.list_value_length(batch["runs"]).to_numpy())
        run_offsets, n_windows, shard_ids, is_hot = (
            field.to_numpy(False) for field in batch["runs"].flatten().flatten()
        )
        cumulative_gaps = run_offsets - lengths_to_offsets(n_windows)[:-1]
        group_starts = np.flatnonzero(
            run_start_mask(rows, shard_ids, is_hot, cumulative_gaps)
        )
        max_windows = np.where(
            is_hot[group_starts], routing.window - anchor + 1, routing.region
        )
        group_ids, segment_offsets, n_windows = split_segments(
            np.add.reduceat(n_windows, group_starts), max_windows
        )
        group_starts = group_starts[group_ids]
        lengths = n_windows + routing.window - 1
        rows = rows[group_starts]
        run_offsets = run_offsets[group_starts] + segment_offsets
        segments = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "position": batch["position"].to_numpy()[rows] + run_offsets,
                "windows": n_windows,
                "shard": shard_ids[group_starts],
                "crowded": is_hot[group_starts],
            }
        )
        for chunk in slices_by_size(lengths):
            positions = ranges(
                symbols.offsets[rows[chunk]] + run_offsets[chunk], lengths[chunk]
            )
            yield segments[chunk].append_column(
                "content", symbols.spell(positions, lengths_to_offsets(lengths[chunk]))
            )


def _find_in_shards(
    batches: Iterator[pa.RecordBatch], finder: RepeatFinder, collection_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, "shard"):
        doc_ids = batch["doc_id"].to_numpy()
        positions = batch["position"].to_numpy()
        sort_order = np.lexsort((positions, doc_ids))
        text_ranks = np.empty(len(batch), np.int64)
        text_ranks[sort_order] = np.cumsum(
            run_start_mask(doc_ids[sort_order], positions[sort_order] >> OFFSET_BITS)
        )
        order = (text_ranks << OFFSET_BITS) + positions % 2**OFFSET_BITS

        boundaries = np.append(
            np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)
        )
        shard_bytes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy(), boundaries[:-1]
        )
        for shard_slice in slices_by_size(shard_bytes, collection_bytes):
            start = boundaries[shard_slice.start]
            end = boundaries[shard_slice.stop]
            rows, run_offsets, n_windows = finder(
                batch["content"][start:end], order[start:end]
            )
            rows = rows + start
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "position": positions[rows] + run_offsets,
                    "windows": n_windows,
                }
            )
