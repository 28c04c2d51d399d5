"""Long-tail filtering of the rating matrix: drop customers and products with too few reviews to train on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.operators.profiling import review_counts
from starloom.schemas import ITEM, SIDES, USER, Side
from starloom.session import run_for_both_sides, run_concurrently, create_small_df
from starloom.workspace import SizedTable, checkpoint, stage


@dataclass(frozen=True)
class Thresholds:
    """Minimum review counts per customer and per product."""

    min_customer: int
    min_product: int

    def of(self, side: Side) -> int:
        return self.min_customer if side == USER else self.min_product


# Training requires at least 6 reviews per product; evaluation and the catalog require 10.
FOR_TRAINING = Thresholds(min_customer=5, min_product=6)
FOR_CATALOG = Thresholds(min_customer=5, min_product=10)


def filter_long_tail(reviews: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Keep the reviews of popular products by active customers, adding ``customer_reviews`` and ``product_reviews``.

    Both counts come from the unfiltered table and the filter runs once, so a retained id may end up below its threshold.
    """
    eligible_counts = run_for_both_sides(
        reviews.sparkSession,
        lambda side: checkpoint(
            review_counts(reviews, side).where(f"review_count >= {thresholds.of(side)}")
        ),
    )
    return _with_review_counts(reviews, eligible_counts)


def filter_k_core(reviews: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the largest subset of reviews in which every customer and product meets its threshold, with their counts.

    Ids below the threshold are pruned iteratively until none remain. Each iteration subtracts the reviews of the newly
    pruned ids from the other side's counts. The matrix is restaged whenever more than half of its reviews have been
    pruned, so later iterations scan little more than the remaining rows.
    """
    spark = reviews.sparkSession
    cells = stage(matrix_cells(reviews), n_reviews=F.sum("n_reviews"))

    def checkpoint_counts(side: Side, counts: DataFrame) -> SizedTable:
        is_below_threshold = F.col("review_count") < thresholds.of(side)
        return checkpoint(
            counts,
            n_short=F.count_if(is_below_threshold),
            n_reviews=F.sum("review_count"),
        )

    def prune(side: Side) -> SizedTable:
        other = ITEM if side == USER else USER
        if not counts[side].totals["n_short"] and not counts[other].totals["n_short"]:
            return counts[side]
        pruned_ids = counts[other].where(
            F.col("review_count") < thresholds.of(other),
            counts[other].totals["n_short"],
        )
        pruned_cells = join_lookups(cells.frame, {other.id: pruned_ids}, "left_semi")
        decrements = pruned_cells.groupBy(side.id).agg(F.sum("n_reviews").alias("lost"))
        retained = (
            counts[side]
            .frame.where(F.col("review_count") >= thresholds.of(side))
            .join(decrements, side.id, "left")
        )
        return checkpoint_counts(
            side,
            retained.selectExpr(
                side.id, "review_count - coalesce(lost, 0) AS review_count"
            ),
        )

    counts = run_for_both_sides(
        spark,
        lambda side: checkpoint_counts(
            side,
            cells.frame.groupBy(side.id).agg(F.sum("n_reviews").alias("review_count")),
        ),
    )
    while any(counts[side].totals["n_short"] for side in SIDES):
        if 2 * (counts[USER].totals["n_reviews"] or 0) < (
            cells.totals["n_reviews"] or 0
        ):
            remaining_cells = join_lookups(
                cells.frame, {side.id: counts[side] for side in SIDES}, "left_semi"
            )
            cells = stage(remaining_cells, n_reviews=F.sum("n_reviews"))
        counts = run_for_both_sides(spark, prune)
    return _with_review_counts(reviews, counts)


def matrix_cells(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the non-empty cells of the rating matrix: each customer-product pair with its ``n_reviews``."""
    valid_reviews = reviews.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    return valid_reviews.groupBy("customer_id", "product_id", *extra_cols).agg(
        F.count("*").alias("n_reviews")
    )


def matrix_shapes(
    reviews: DataFrame, min_customers: Sequence[int], min_products: Sequence[int]
) -> DataFrame:
    """Compute the exact size and density of the rating matrix for every combination of the given thresholds.

    An id's *tier* is the highest threshold that it meets. The table is filtered once and aggregated per pair of
    tiers; each combination then sums the tiers at or above its thresholds.
    """
    spark = reviews.sparkSession
    thresholds = {USER: min_customers, ITEM: min_products}
    tier_cols = ["customer_tier", "product_tier"]

    def assign_tiers(side: Side) -> SizedTable:
        counts = review_counts(reviews, side).where(
            f"review_count >= {min(thresholds[side])}"
        )
        return checkpoint(
            counts.select(side.id, _tier(thresholds[side]).alias(f"{side.noun}_tier"))
        )

    def count_ids(side: Side) -> list:
        max_tiers = cells.groupBy(side.id).agg(
            *(F.max(name).alias(name) for name in tier_cols)
        )
        return max_tiers.groupBy(*tier_cols).count().collect()

    tiers = run_for_both_sides(spark, assign_tiers)
    cells = stage(
        matrix_cells(
            join_lookups(reviews, {side.id: tiers[side] for side in SIDES}), *tier_cols
        )
    ).frame
    cell_counts, user_counts, item_counts = run_concurrently(
        spark,
        cells.groupBy(*tier_cols)
        .agg(F.count("*").alias("count"), F.sum("n_reviews").alias("n_reviews"))
        .collect,
        lambda: count_ids(USER),
        lambda: count_ids(ITEM),
    )

    def compute_shape(min_customer: int, min_product: int) -> tuple:
        def sum_tiers(rows: list, column: str = "count") -> int:
            return sum(
                row[column]
                for row in rows
                if row[0] >= min_customer and row[1] >= min_product
            )

        n_users = sum_tiers(user_counts)
        n_items = sum_tiers(item_counts)
        n_cells = sum_tiers(cell_counts)
        density = n_cells / (n_users * n_items) if n_cells else None
        return (
            min_customer,
            min_product,
            sum_tiers(cell_counts, "n_reviews"),
            n_users,
            n_items,
            n_cells,
            density,
        )

    return create_small_df(
        spark,
        [
            compute_shape(*combination)
            for combination in product(min_customers, min_products)
        ],
        "min_customer int, min_product int, n_reviews bigint, n_users bigint, n_items bigint, n_cells bigint, "
        "density double",
    )


def _tier(thresholds: Sequence[int]) -> Column:
    return F.array_max(
        F.filter(
            F.lit(list(thresholds)),
            lambda threshold: threshold <= F.col("review_count"),
        )
    )


def _with_review_counts(
    reviews: DataFrame, counts: Mapping[Side, SizedTable]
) -> DataFrame:
    return join_lookups(
        reviews,
        {
            side.id: counts[side].select(
                side.id, F.col("review_count").alias(f"{side.noun}_reviews")
            )
            for side in SIDES
        },
    )
