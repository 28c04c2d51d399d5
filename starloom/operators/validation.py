"""Data quality checks for loaded reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Row-level failure conditions. A null in a checked column fails only the missing-value rules.
ROW_RULES = {
    "missing_customer": "customer_id IS NULL",
    "missing_product": "product_id IS NULL",
    "missing_stars": "star_rating IS NULL",
    "stars_out_of_range": "star_rating NOT BETWEEN 1 AND 5",
    "helpful_over_total": "helpful_votes > total_votes",
    "bad_marketplace": r"marketplace NOT RLIKE r'\A[A-Z]{2}\z'",
}

# Uniqueness rules: a review fails if an earlier one has the same values in these key columns.
DUPLICATE_RULES = {
    "repeated_review_id": ["review_id"],
    "repeated_pair": ["customer_id", "product_id"],
}


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per ``rule``, with its ``failing_rows`` count, the ``first_row_id`` to fail, and ``total_rows``."""
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.expr(f"count_if({condition}) AS failing_rows"),
            F.expr(f"min(row_id) FILTER (WHERE {condition}) AS first_row_id"),
            F.expr("count(1) AS total_rows"),
        )
        for rule, condition in ROW_RULES.items()
    ]
    row_checks = reviews.agg(F.array(*rule_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
    duplicate_checks = (
        _check_duplicates(reviews, rule, key_cols)
        for rule, key_cols in DUPLICATE_RULES.items()
    )
    return reduce(DataFrame.unionByName, duplicate_checks, row_checks)


def _check_duplicates(reviews: DataFrame, rule: str, key_cols: list[str]) -> DataFrame:
    """Count duplicates (every row after the first for a key) and find the earliest one.

    The earliest duplicate is always the second row of some key, so two rows per key are enough. Spark applies that
    limit before the shuffle.
    """
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    occurrence = F.row_number().over(Window.partitionBy(*key_cols).orderBy("row_id"))
    first_two = (
        reviews.where(has_key)
        .select("row_id", occurrence.alias("occurrence"))
        .where("occurrence <= 2")
    )
    key_stats = first_two.selectExpr(
        "count_if(occurrence = 1) AS n_keys",
        "min(row_id) FILTER (WHERE occurrence = 2) AS first_row_id",
    )
    row_counts = reviews.selectExpr(
        f"count_if({has_key}) AS n_keyed", "count(1) AS total_rows"
    )
    return key_stats.unionByName(row_counts, allowMissingColumns=True).selectExpr(
        f"'{rule}' AS rule",
        "max(n_keyed) - max(n_keys) AS failing_rows",
        "max(first_row_id) AS first_row_id",
        "max(total_rows) AS total_rows",
    )
