"""Tests for row positions, ranks, chunks and order statistics across multiple partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.numbering import (
    first_rows,
    nth_smallest,
    with_chunks,
    with_position,
    with_rank_in_group,
    with_running_sum,
)
from starloom.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows


def test_positions_are_contiguous_across_range_partitions(spark, as_if_huge):
    numbered_df = with_position(
        spark.range(1000).repartition(5), [F.desc("id")], "pos", start=2**40
    ).frame
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(value, 2**40 + 999 - value) for value in range(1000)]
    )


def test_rank_in_group_matches_row_number_on_skewed_data(spark, either_size):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 > 0, id % 2, id % 50) AS group", "hash(id) % 4 AS stars"
    )
    order_by = [F.desc("stars"), "id"]
    expected_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy(*order_by))
    )
    assert_same_rows(
        with_rank_in_group(df, "group", order_by, "rank"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("n_rows", [0, 3, 40, 41, 119])
def test_chunks_match_numpy_array_split(spark, n_rows):
    chunks = np.array_split(np.arange(n_rows), 40)
    expected = [
        (pos, pos, chunk_id, offset)
        for chunk_id, chunk in enumerate(chunks)
        for offset, pos in enumerate(chunk.tolist())
    ]
    assert_same_rows(with_chunks(spark.range(n_rows), ["id"], 40).frame, expected)


def test_nth_smallest_handles_extreme_clustered_and_duplicate_values(spark):
    values = [-(2**63), -1, *[5] * 50, *range(2**40, 2**40 + 9000), 2**63 - 1]
    df = create_small_df(spark, [(value,) for value in values], "value bigint")
    for rank in (1, 2, 30, 53, 4321, len(values)):
        assert (
            nth_smallest(df, F.col("value"), lambda _, rank=rank: rank)
            == values[rank - 1]
        )
    assert nth_smallest(df, F.col("value"), lambda _: 0) is None


def test_first_rows_respects_limit(spark):
    df = spark.range(-30, 3000, 3).repartition(4)
    assert_same_rows(
        first_rows(df, "id", 25), [(3 * pos - 30, pos) for pos in range(25)]
    )


def test_running_sum_accumulates_across_range_partitions(spark, either_size):
    result_df = with_running_sum(
        spark.range(1000).repartition(5), ["id"], "id", "total"
    )
    assert_same_rows(
        result_df, [(value, value * (value + 1) // 2) for value in range(1000)]
    )
