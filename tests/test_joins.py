"""Tests that lookup joins match a standard join, broadcast only small tables, and mitigate key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups, salted_join, can_broadcast
from starloom.session import session_settings
from starloom.settings import BROADCAST_BYTES
from starloom.workspace import checkpoint
from tests.comparing import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 7 and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return checkpoint(
        spark.range(400).selectExpr("id AS key", "string(id * id) AS value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookups_matches_standard_join(rows, lookup, either_size, how):
    joined_df = join_lookups(rows, {"key": lookup}, how)
    assert_same_rows(
        joined_df,
        collect_rows(rows.join(lookup.frame, "key", how).select(*joined_df.columns)),
    )


def test_join_lookups_splits_hot_keys_across_partitions(rows, lookup, as_if_huge):
    joined_df = join_lookups(rows, {"key": lookup}, "left")
    by_partition = joined_df.select(
        F.spark_partition_id().alias("task"), "value"
    ).groupBy("task")
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert (
        max(
            row.n
            for row in by_partition.agg(
                F.count("*").alias("n"), F.max("value")
            ).collect()
        )
        < 6000 / 4
    )


def test_salted_join_splits_hot_binary_key_across_partitions(rows, lookup, as_if_huge):
    left_df, right_df = (
        df.withColumn("key", F.expr("binary(string(key))"))
        for df in (rows, lookup.frame)
    )
    joined_df = salted_join(left_df, right_df, "key")
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    rows_with_partition = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.value == "49"}) >= 6


def test_can_broadcast_uses_byte_size_not_row_count(spark):
    def make_table(value_expr: str):
        return checkpoint(spark.range(10).selectExpr("id", f"{value_expr} AS value"))

    with session_settings(spark, {BROADCAST_BYTES.name: "10000"}):
        assert can_broadcast(make_table("'x'"))
        assert not can_broadcast(make_table("repeat('x', 2000)"))
        assert not can_broadcast(make_table("array_repeat(1D, 200)"))
        assert not can_broadcast(
            make_table("array(named_struct('text', repeat('x', 2000)))")
        )
