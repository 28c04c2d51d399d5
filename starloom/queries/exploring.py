"""Exploratory queries on reviews: counts, top-N lists, distributions, estimates and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import numbering, profiling, sketches, validation
from starloom.operators.long_tail import FOR_CATALOG
from starloom.schemas import ITEM, USER
from starloom.sources.tables import read_ratings, read_table

# Row limit for previewing a large table.
PREVIEW_ROWS = 999_999

FIRST_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id, customer_id, product_id, star_rating, product_title
FROM reviews ORDER BY row_id LIMIT 999999"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 999,999 reviews in file order, with their position and the columns used for analysis."""
    reviews = read_ratings(spark, data_dir, "product_title")
    return numbering.first_rows(reviews, "row_id", PREVIEW_ROWS).select(
        "pos", *reviews.columns
    )


REVIEWS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS review_count, count(*) >= 5 AS active
FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def reviews_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's review count and whether it meets the training threshold."""
    counts = profiling.review_counts(read_ratings(spark, data_dir), USER)
    return counts.withColumn(
        "active", F.col("review_count") >= FOR_CATALOG.min_customer
    )


PRODUCT_RATING_STATS_SQL = """
SELECT product_id, count(*) AS review_count, avg(star_rating) AS average_rating, count(*) >= 10 AS popular
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id"""


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count and average rating, and whether it meets the catalog threshold."""
    stats = profiling.rating_stats(read_ratings(spark, data_dir), ITEM)
    return stats.withColumn("popular", F.col("review_count") >= FOR_CATALOG.min_product)


RATING_DISTRIBUTION_SQL = """
SELECT star_rating, count(*) AS review_count, count(*) / sum(count(*)) OVER () AS share
FROM reviews WHERE star_rating IS NOT NULL GROUP BY star_rating"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star rating's review count and its share of all ratings."""
    return profiling.rating_distribution(read_ratings(spark, data_dir))


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id)::INT AS rank, customer_id, count(*) AS review_count
FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY rank <= 50"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by review count."""
    return profiling.most_reviewed(
        profiling.review_counts(read_ratings(spark, data_dir), USER), USER.id
    )


TOP_PRODUCTS_AVG_RATING_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, count(*) AS review_count,
       avg(star_rating) AS average_rating
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 50"""


def top_products_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most reviewed products with their average rating."""
    return profiling.most_reviewed(
        profiling.rating_stats(read_ratings(spark, data_dir), ITEM), ITEM.id
    )


REVIEW_COUNT_HISTOGRAM_SQL = """
WITH counts AS (
    SELECT 'customer' AS side, count(*) AS n FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'product', count(*) FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT side, review_count, count(*) FILTER (n = review_count) AS n_ids,
       count(*) FILTER (n >= review_count) AS n_ids_at_least,
       sum(n) FILTER (n >= review_count) / sum(n) AS review_share_at_least
FROM (SELECT DISTINCT side, n AS review_count FROM counts) JOIN counts USING (side) GROUP BY ALL"""


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of ids at each review count, and how much data a threshold at that count would retain."""
    return profiling.review_count_histogram(read_ratings(spark, data_dir))


PARENT_RATING_ROLLUP_SQL = """
WITH leaders AS (
    SELECT product_parent, product_id AS top_product_id FROM reviews WHERE product_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_parent ORDER BY count(*) DESC, product_id) = 1)
SELECT product_parent, count(DISTINCT product_id) AS n_variants, count(*) AS review_count,
       avg(star_rating) AS average_rating, top_product_id
FROM reviews LEFT JOIN leaders USING (product_parent) WHERE product_parent IS NOT NULL GROUP BY ALL"""


def parent_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product variants to their parent and identify the most reviewed variant."""
    return profiling.rollup_by_parent(read_table(spark, data_dir, "reviews"))


VALIDATE_REVIEWS_SQL = """
WITH judged AS (
    SELECT row_id, customer_id IS NULL AS missing_customer, product_id IS NULL AS missing_product,
           star_rating IS NULL AS missing_stars, star_rating < 1 OR star_rating > 5 AS stars_out_of_range,
           helpful_votes > total_votes AS helpful_over_total,
           NOT regexp_full_match(marketplace, '[A-Z][A-Z]') AS bad_marketplace,
           review_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY review_id) AS repeated_review_id,
           customer_id IS NOT NULL AND product_id IS NOT NULL
               AND row_id > min(row_id) OVER (PARTITION BY customer_id, product_id) AS repeated_pair
    FROM reviews)
SELECT rule, count(*) FILTER (fails) AS failing_rows, min(row_id) FILTER (fails) AS first_row_id, count(*) AS total_rows
FROM judged UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE row_id))) GROUP BY rule"""


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that fail each of eight checks for missing, invalid and duplicate values."""
    return validation.validate_reviews(read_table(spark, data_dir, "reviews"))


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers, products and customer-product pairs in the unfiltered reviews."""
    return sketches.approx_matrix_shape(read_ratings(spark, data_dir))


def approx_review_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reviews per customer and per product, for choosing long-tail thresholds."""
    return sketches.approx_review_count_quantiles(read_ratings(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most reviewed products using a sketch, with counts accurate to within 1/5,000 of all reviews."""
    return sketches.approx_top_products(read_ratings(spark, data_dir))
