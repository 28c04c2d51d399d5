"""Approximate statistics for planning a run on a very large table. Only fixed-size sketches are merged."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.operators.numbering import top_rows
from starloom.operators.profiling import TOP_LIST_LENGTH, review_counts_by_side

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

_MERGE_BUCKETS = 512


def approx_matrix_shape(reviews: DataFrame) -> DataFrame:
    """Count the reviews that have both ids and estimate their distinct customers, products and pairs, in one row."""
    keys = {
        "n_users": ["customer_id"],
        "n_items": ["product_id"],
        "n_cells": ["customer_id", "product_id"],
    }
    bucket_sketches = _group_by_merge_bucket(
        reviews.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    ).agg(
        F.count("*").alias("n_reviews"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key_cols), _REGISTER_BITS).alias(name)
            for name, key_cols in keys.items()
        ),
    )
    return bucket_sketches.agg(
        F.expr("coalesce(sum(n_reviews), 0) AS n_reviews"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in keys),
    )


def approx_review_count_quantiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of reviews per customer and per product, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "review_count", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        review_counts_by_side(reviews)
        .groupBy("side")
        .agg(F.count("*").alias("n_ids"), quantiles.alias("review_count"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("side", "n_ids", F.inline(F.arrays_zip("pct", "review_count")))
        .select("side", "pct", "n_ids", "review_count")
    )


def approx_top_products(
    reviews: DataFrame, n: int = TOP_LIST_LENGTH, error: float = 1 / 5000
) -> DataFrame:
    """Estimate the ``n`` most reviewed products, with counts accurate to within ``error`` times the number of reviews.

    Each partition builds a Misra-Gries summary, and the summaries are summed. A counter that reaches zero is not
    evicted until its slot is needed, so even a uniform distribution yields ``n`` products.
    """
    ids = reviews.where("product_id IS NOT NULL").selectExpr(
        "product_id", "1L AS count"
    )
    summaries = ids.mapInArrow(
        partial(_misra_gries, counters=max(n, math.ceil(1 / error))), ids.schema
    )
    counts = summaries.groupBy("product_id").agg(
        F.greatest(F.sum("count"), F.lit(1)).alias("estimated_count")
    )
    return top_rows(counts, [F.desc("estimated_count"), "product_id"], n)


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Merge each batch into the summary, keeping the top ``counters`` counts and subtracting the largest evicted one."""
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        totals = (
            pa.Table.from_batches([*summary, batch])
            .group_by("product_id")
            .aggregate([("count", "sum")])
        )
        totals = totals.sort_by(
            [("count_sum", "descending"), ("product_id", "ascending")]
        )
        counts = pc.subtract(
            totals["count_sum"],
            totals["count_sum"][counters] if len(totals) > counters else 0,
        )
        summary = pa.table([totals["product_id"], counts], schema=batch.schema)[
            :counters
        ].to_batches()
    yield from summary


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group partitions into buckets for a two-stage merge, so that no single task merges every partition's sketch."""
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "lane"
    )
