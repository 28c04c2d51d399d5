"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from starloom.operators import sketches
from starloom.queries import exploring
from tests.comparing import recorded_plans


@pytest.fixture(params=["awkward", "large_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_id_pairs(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/reviews.parquet", columns=["customer_id", "product_id"]
    )
    return list(zip(*table.to_pydict().values()))


def assert_top_list(top_rows: list, exact_counts: Counter) -> None:
    error_bound = exact_counts.total() / 5000
    top_rows = sorted(top_rows, key=lambda row: (-row.estimated_count, row.product_id))
    assert [row.rank for row in top_rows] == [*range(1, 51)]
    assert all(
        abs(row.estimated_count - exact_counts[row.product_id]) <= error_bound
        for row in top_rows
    )
    omitted = exact_counts.keys() - {row.product_id for row in top_rows}
    assert len(omitted) == len(exact_counts) - 50
    assert (
        max(exact_counts[product] for product in omitted)
        <= min(exact_counts[row.product_id] for row in top_rows) + 2 * error_bound
    )


def test_matrix_shape(spark, data_dir):
    pairs = [pair for pair in read_id_pairs(data_dir) if None not in pair]
    n_reviews, *estimates = exploring.approx_matrix_shape(spark, data_dir).first()
    assert n_reviews == len(pairs)
    assert estimates == pytest.approx(
        [len(set(values)) for values in (*zip(*pairs), pairs)], rel=0.05, abs=2
    )


def test_matrix_shape_without_reviews_is_all_zero(spark, empty_shop):
    assert exploring.approx_matrix_shape(spark, empty_shop).collect() == [(0, 0, 0, 0)]


def test_review_count_quantiles(spark, data_dir):
    rows = exploring.approx_review_count_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    ids_by_side = dict(zip(("customer", "product"), zip(*read_id_pairs(data_dir))))
    for row in rows:
        exact_counts = sorted(
            Counter(
                value for value in ids_by_side[row.side] if value is not None
            ).values()
        )
        target_rank, tolerance = row.n_ids * row.pct / 100, row.n_ids / 200 + 1
        acceptable_counts = (
            count
            for rank, count in enumerate(exact_counts, 1)
            if abs(rank - target_rank) <= tolerance
        )
        assert row.n_ids == len(exact_counts) and row.review_count in acceptable_counts


def test_top_products(spark, data_dir):
    exact_counts = Counter(
        product for _, product in read_id_pairs(data_dir) if product is not None
    )
    assert_top_list(
        exploring.approx_top_products(spark, data_dir).collect(), exact_counts
    )


@pytest.mark.parametrize("n_leaders", [3, 200])
def test_top_products_when_cardinality_exceeds_sketch_capacity(spark, n_leaders):
    product_expr = f"string(if(id % 3 = 0, -bigint(pow(pmod(hash(id), 1000) / 1000, 2) * {n_leaders}), id)) AS product_id"
    reviews = spark.range(300_000).selectExpr(product_expr)
    exact_counts = Counter(reviews.toArrow()["product_id"].to_pylist())
    assert_top_list(sketches.approx_top_products(reviews).collect(), exact_counts)


def test_top_products_uses_single_pass_on_uniform_counts(spark):
    with recorded_plans(spark) as plans:
        top_rows = sketches.approx_top_products(
            spark.range(300_000).selectExpr("string(id) AS product_id")
        ).collect()
    assert len(plans) == 1
    assert_top_list(top_rows, Counter(map(str, range(300_000))))
