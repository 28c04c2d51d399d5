"""Product recommendation queries using the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model.storage import load_model_from_tables
from starloom.operators import recommending
from starloom.operators.cold_start import recommend_for_new_customers
from starloom.operators.dictionaries import find_customer_from_counts
from starloom.operators.histories import counts_and_titles, last_titles, with_titles
from starloom.operators.long_tail import FOR_CATALOG, filter_long_tail
from starloom.queries.evaluating import EXAMPLE_USER
from starloom.queries.shared_sql import (
    ALL_SCORES_SQL,
    LATER_TOWERS_SQL,
    TOWERS_SQL,
    long_tail_filter_sql,
    scored_sql,
    titles_sql,
)
from starloom.session import run_concurrently
from starloom.sources.tables import read_ratings, read_table
from starloom.sources.versions import publish
from starloom.workspace import new_folder_path

RANK_CATALOG_FOR_USER_SQL = f"""
WITH {long_tail_filter_sql(5, 10)}, {titles_sql("kept")},
offers AS (SELECT * FROM titles, customer_index WHERE user_idx = 7), {scored_sql("offers")}
SELECT customer_id, row_number() OVER (ORDER BY prediction DESC NULLS LAST, product_id) AS rank, product_id,
       product_title, prediction
FROM scored"""


def rank_catalog_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the long-tail-filtered catalog, with titles, by descending score for the eighth most active customer."""
    filtered_reviews = filter_long_tail(
        read_ratings(spark, data_dir, "product_title"), FOR_CATALOG
    )
    (counts, titles), model = run_concurrently(
        spark,
        lambda: counts_and_titles(filtered_reviews),
        lambda: load_model_from_tables(spark, data_dir),
    )
    customer_id = find_customer_from_counts(counts, EXAMPLE_USER)
    return recommending.rank_products(
        model, customer_id, titles.where(F.lit(customer_id is not None))
    )


RECOMMEND_FOR_ALL_CUSTOMERS_SQL = f"""
WITH {ALL_SCORES_SQL} SELECT customer_id, rank::INT AS rank, product_id, prediction FROM all_scores WHERE rank <= 10"""


def recommend_for_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 10 products for every known customer."""
    return publish(
        recommending.recommend(load_model_from_tables(spark, data_dir)),
        new_folder_path(spark, "recommendations"),
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 products for every known customer, using a candidate shortlist."""
    return recommending.recommend_approximately(load_model_from_tables(spark, data_dir))


RECOMMEND_FOR_USERS_SQL = f"""
WITH {ALL_SCORES_SQL}, {long_tail_filter_sql(5, 10)}, {titles_sql("kept")},
offers AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY rank)::INT AS rank, product_id,
           product_title, prediction
    FROM all_scores SEMI JOIN target_customers USING (customer_id) JOIN titles USING (product_id))
SELECT * FROM offers WHERE rank <= 10"""


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known target customer's top 10 products that currently pass the long-tail filter, with titles."""
    candidates = last_titles(
        filter_long_tail(read_ratings(spark, data_dir, "product_title"), FOR_CATALOG)
    )
    targets = read_table(spark, data_dir, "target_customers")
    return recommending.recommend_among(
        load_model_from_tables(spark, data_dir), targets, candidates
    ).select("customer_id", "rank", "product_id", "product_title", "prediction")


RECOMMEND_UNREVIEWED_PRODUCTS_SQL = f"""
WITH {ALL_SCORES_SQL},
candidates AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY rank)::INT AS rank, product_id, prediction
    FROM all_scores SEMI JOIN target_customers USING (customer_id) ANTI JOIN reviews USING (customer_id, product_id))
SELECT * FROM candidates WHERE rank <= 10"""


def recommend_unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known target customer's top 10 products, excluding those they have already reviewed."""
    targets = read_table(spark, data_dir, "target_customers")
    return recommending.recommend(
        load_model_from_tables(spark, data_dir),
        targets,
        reviewed=read_ratings(spark, data_dir),
    )


BEST_AND_WORST_FOR_TARGETS_SQL = f"""
WITH {ALL_SCORES_SQL}, {titles_sql("reviews")}
SELECT customer_id, rank, if(rank <= 10, 'best', 'worst') AS verdict, product_id, product_title, prediction
FROM all_scores SEMI JOIN target_customers USING (customer_id) LEFT JOIN titles USING (product_id)
WHERE rank <= 10 OR rank > (SELECT count(*) FROM item_towers) - 10"""


def best_and_worst_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known target customer's top 10 and bottom 10 products, with titles."""
    targets = read_table(spark, data_dir, "target_customers")
    top_and_bottom = recommending.top_and_bottom_products(
        load_model_from_tables(spark, data_dir), targets
    )
    titled_products = with_titles(
        top_and_bottom, read_ratings(spark, data_dir, "product_title")
    )
    return titled_products.select(
        "customer_id", "rank", "verdict", "product_id", "product_title", "prediction"
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {ALL_SCORES_SQL}
SELECT product_id, count(*) FILTER (rank <= 10) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       n_lists / nullif((SELECT count(*) FROM user_towers), 0) AS customer_share
FROM item_towers LEFT JOIN all_scores USING (product_id) GROUP BY product_id"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each catalog product is recommended, to show whether a few products dominate."""
    return recommending.compute_exposure(load_model_from_tables(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""
WITH {TOWERS_SQL},
directed AS (SELECT * FROM item_towers WHERE list_max(tower) > 0),
neighbours AS (
    SELECT a.product_id, b.product_id AS similar_product_id,
           round(list_cosine_similarity(a.tower, b.tower), 9) AS similarity
    FROM directed a JOIN directed b ON a.product_id <> b.product_id)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)::INT AS rank,
       similar_product_id, similarity
FROM neighbours QUALIFY rank <= 10"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbours by cosine similarity, for recommending to unknown customers."""
    return recommending.find_similar_products(load_model_from_tables(spark, data_dir))


RECOMMENDATION_CHURN_SQL = f"""
WITH {ALL_SCORES_SQL}, {LATER_TOWERS_SQL},
saved AS (SELECT customer_id, product_id, rank AS saved_rank FROM all_scores WHERE rank <= 10),
later AS (
    SELECT customer_id, product_id, row_number() OVER (
        PARTITION BY customer_id ORDER BY list_dot_product(u.tower, i.tower) DESC, product_id) AS later_rank
    FROM later_user_towers u, later_item_towers i QUALIFY later_rank <= 10),
listed AS (SELECT * FROM saved FULL JOIN later USING (customer_id, product_id)),
customers AS (SELECT customer_id FROM user_towers UNION SELECT customer_id FROM later_user_towers)
SELECT customer_id, count(saved_rank)::INT AS n_saved, count(later_rank)::INT AS n_later,
       count(saved_rank + later_rank)::INT AS n_shared, (count(*) FILTER (saved_rank = later_rank))::INT AS n_same_rank,
       1 - n_shared / nullif(greatest(n_saved, n_later), 0) AS churn
FROM customers LEFT JOIN listed USING (customer_id) GROUP BY customer_id"""


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each customer's top 10 products would change if the ``later`` model were deployed."""
    return recommending.compute_churn(
        load_model_from_tables(spark, data_dir),
        load_model_from_tables(spark, data_dir, "later"),
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 products to each target customer missing from the saved model, based on their ratings."""
    targets = read_table(spark, data_dir, "target_customers")
    return recommend_for_new_customers(
        load_model_from_tables(spark, data_dir), targets, read_ratings(spark, data_dir)
    )
