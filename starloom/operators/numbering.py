"""Global row numbers and order statistics, computed without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.settings import HOT_KEY_ROWS
from starloom.workspace import SizedTable, checkpoint

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_HISTOGRAM_BITS = 12


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> SizedTable:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions. The checkpoint
    pins the sampled range boundaries, which could otherwise change on recomputation.
    """
    partitioned, _, offset = _range_partition_with_offsets(df, order_by, F.count("*"))
    return partitioned.select(
        *df.columns,
        (start + offset + F.col("_serial").bitwiseAND(2**_ROW_BITS - 1)).alias(
            output_col
        ),
    )


def with_running_sum(
    df: DataFrame, order_by: Sequence[str | Column], value_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running sum of the integer ``value_col``, using partition offsets as in :func:`with_position`."""
    partitioned, partition_id, offset = _range_partition_with_offsets(
        df, order_by, F.sum(value_col)
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(partition_id).orderBy("_serial")
    )
    return partitioned.frame.select(*df.columns, (offset + local_sum).alias(output_col))


def with_rank_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Rank the rows of each non-null group from 1. Hot keys too large for a window are ranked across multiple tasks."""
    window_rank = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("bigint")
    )
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("_size"))
    hot_keys = checkpoint(
        group_sizes.where(F.col("_size") >= HOT_KEY_ROWS.of(df.sparkSession))
    )
    if not hot_keys.rows:
        return df.withColumn(output_col, window_rank)

    numbered = with_position(
        join_lookups(df, {group_col: hot_keys}, "left_semi"),
        [group_col, *order_by],
        "_position",
    ).frame
    offsets = checkpoint(
        numbered.groupBy(group_col).agg(F.min("_position").alias("_first"))
    )
    hot_rows = join_lookups(numbered, {group_col: offsets}).select(
        *df.columns, F.expr("_position - _first + 1").alias(output_col)
    )
    return (
        join_lookups(df, {group_col: hot_keys}, "left_anti")
        .withColumn(output_col, window_rank)
        .unionByName(hot_rows)
    )


def top_rows(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``, for reports. Each partition emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def nth_smallest(
    df: DataFrame, value_col: Column, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the exact value at the 1-based rank ``rank_fn(row count)``, or None if that rank is 0.

    ``value_col`` must be a non-null ``bigint``. Each pass builds a histogram of at most 4,097 buckets and narrows the
    search to the bucket containing the rank, so the table is scanned a few times but never sorted or shuffled.
    """
    values = df.select(value_col.alias("value"))
    low, high, rank = -(2**63), 2**63 - 1, None
    while low < high:
        bucket = F.shiftright(
            "value", max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        ).alias("bucket")
        histogram = sorted(
            values.where(F.col("value").between(low, high))
            .groupBy(bucket)
            .agg(F.min("value"), F.max("value"), F.count("*"))
            .collect()
        )
        if rank is None:
            rank = rank_fn(sum(size for *_, size in histogram))
        if rank == 0:
            return None
        for _, low, high, size in histogram:
            if rank == size:
                return high
            if rank < size:
                break
            rank -= size
    return low


def first_rows(df: DataFrame, key_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values of the unique ``key_col``, with a 0-based position ``pos``."""
    cutoff = nth_smallest(df, F.col(key_col), lambda n_rows: min(n, n_rows))
    return with_position(
        df.where(F.col(key_col) <= F.lit(cutoff)), [key_col], "pos"
    ).frame


def with_chunks(
    df: DataFrame, order_by: Sequence[str | Column], n_chunks: int
) -> SizedTable:
    """Split the sorted rows into ``n_chunks`` contiguous chunks whose sizes differ by at most one, larger ones first.

    Adds the global position ``pos``, ``chunk``, and ``chunk_pos`` within the chunk, all 0-based.
    """
    numbered = with_position(df, order_by, "pos")
    base_size, n_larger = divmod(numbered.rows, n_chunks)
    chunk_expr = f"if(pos < {n_larger * (base_size + 1)}, pos div {base_size + 1}, (pos - {n_larger}) div {max(base_size, 1)})"
    return numbered.select("*", F.expr(chunk_expr).cast("int").alias("chunk")).select(
        "*",
        F.expr(f"pos - chunk * {base_size}L - least(chunk, {n_larger})").alias(
            "chunk_pos"
        ),
    )


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], agg_expr: Column
) -> tuple[SizedTable, Column, Column]:
    """Return the sorted table with ``_serial``, each row's partition id, and ``agg_expr`` summed over prior partitions."""
    partition_id = F.shiftright("_serial", _ROW_BITS)
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id()),
        last_range=F.max(partition_id),
    )
    last_partition = partitioned.totals["last_range"] or 0
    totals = (
        dict(partitioned.frame.groupBy(partition_id).agg(agg_expr).collect())
        if last_partition
        else {}
    )
    offsets = accumulate((totals.get(i, 0) for i in range(last_partition)), initial=0)
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return partitioned, partition_id, F.get(offset_array, partition_id.cast("int"))
