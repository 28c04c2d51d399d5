"""Remove the symbols covered by repeated windows from their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slice_batches,
)
from starloom.llm.documents import row_struct
from starloom.llm.repeats.routing import (
    RepeatFinder,
    RoutingConfig,
    first_position,
    find_repeated_windows,
)
from starloom.llm.sieve import split_by_membership
from starloom.llm.steps import materialize_with_cleanup
from starloom.operators.joins import with_shuffle_join_hint

_REMOVAL_SCHEMA = "n_symbols long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    routing: RoutingConfig,
    finder_factory: Callable[[], RepeatFinder],
    whole_characters: bool = False,
) -> DataFrame:
    """Return each document's ``row`` without its text, its symbol counts, the removed ``spans`` and the ``kept`` text.

    Spans are maximal, zero-based, half-open ranges of symbols. With ``whole_characters``, byte spans are expanded to
    character boundaries. ``finder_factory`` is called after the job's temporary directory has been created.
    """
    runs = materialize_with_cleanup(
        docs.sparkSession,
        lambda: find_repeated_windows(docs, routing, finder_factory()),
    )
    texts = docs.select(
        "doc_id",
        first_position("text").alias("position"),
        F.col("text").cast("binary").alias("content"),
        row_struct().dropFields("text").alias("row"),
    )
    candidates, unmatched = split_by_membership(texts, runs.frame, "doc_id", runs.rows)
    joined = candidates.join(
        with_shuffle_join_hint(runs), ["doc_id", "position"], "left"
    )
    texts_with_runs = joined.unionByName(unmatched, allowMissingColumns=True).select(
        "row", "content", "runs"
    )
    schema = StructType(
        [texts_with_runs.schema["row"], *StructType.fromDDL(_REMOVAL_SCHEMA)]
    )
    return texts_with_runs.mapInArrow(
        partial(
            _remove_repeats_in_batches,
            routing=routing,
            whole_characters=whole_characters,
        ),
        schema,
    )


def _remove_repeats_in_batches(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        symbols = routing.symbols(batch["content"])
        rows = lengths_to_segment_ids(
            pc.list_value_length(batch["runs"]).fill_null(0).to_numpy()
        )
        run_offsets, n_windows = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        starts = symbols.offsets[rows] + run_offsets
        ends = np.maximum.accumulate(starts + n_windows + routing.window - 1)
        if whole_characters:
            starts, ends = symbols.widen(starts, ends)
        is_span_start = np.ones(len(rows), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        gap_starts = np.append(0, ends)
        gap_ends = np.append(starts, symbols.offsets[-1])
        spans = pa.StructArray.from_arrays(
            [bounds - symbols.offsets[rows] for bounds in (starts, ends)],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_symbols": np.diff(symbols.offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": to_list_column(spans, span_offsets),
                "kept": symbols.spell(
                    ranges(gap_starts, gap_ends - gap_starts),
                    symbols.offsets - cumulative_removed,
                ),
            }
        )
