"""Training data preparation: long-tail filtering, ID dictionaries, train/test splits and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import long_tail, splitting
from starloom.operators.dictionaries import build_dictionary, encode_ids
from starloom.operators.histories import history_at, last_titles, rank_histories
from starloom.operators.long_tail import FOR_CATALOG, FOR_TRAINING
from starloom.operators.preparing import (
    build_id_dictionaries,
    combine_reviews,
    prepare_evaluation,
    stage_filtered_reviews,
)
from starloom.plans.train import (
    prepare_folder,
    publish_dictionaries,
    publish_dictionary,
)
from starloom.queries.evaluating import EXAMPLE_USER
from starloom.queries.loading import stage_files
from starloom.queries.shared_sql import DELIVERIES_SQL, long_tail_filter_sql, titles_sql
from starloom.schemas import ITEM, SIDES, USER, Side
from starloom.sources.tables import (
    read_deliveries,
    read_ratings,
    read_saved_dictionaries,
)
from starloom.workspace import new_folder_path

_HISTORY_COLUMNS = (
    "row_id",
    "customer_id",
    "user_idx",
    "rank",
    "product_id",
    "item_idx",
    "product_title",
    "star_rating",
)

FILTER_LONG_TAIL_SQL = f"""
WITH {long_tail_filter_sql(5, 10)}
SELECT row_id, customer_id, product_id, star_rating, customer_reviews, product_reviews FROM kept"""


def filter_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose customer has at least 5 reviews and whose product has at least 10, with both counts."""
    return long_tail.filter_long_tail(read_ratings(spark, data_dir), FOR_CATALOG)


DENSE_CORE_FILTER_SQL = """
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, row_id, customer_id, product_id, 5::BIGINT AS customer_reviews, 10::BIGINT AS product_reviews,
           false AS settled
    FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT *, bool_and(by_customer >= 5 AND by_product >= 10) OVER () FROM (
        SELECT pass + 1, row_id, customer_id, product_id, count(*) OVER (PARTITION BY customer_id) AS by_customer,
               count(*) OVER (PARTITION BY product_id) AS by_product
        FROM passes WHERE NOT settled AND customer_reviews >= 5 AND product_reviews >= 10))
SELECT row_id, customer_id, product_id, customer_reviews, product_reviews FROM passes WHERE settled"""


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply k-core filtering until every remaining customer has at least 5 reviews and every product at least 10."""
    return long_tail.filter_k_core(
        read_ratings(spark, data_dir).drop("star_rating"), FOR_CATALOG
    )


MATRIX_SHAPE_BY_THRESHOLD_SQL = f"""
WITH {long_tail_filter_sql(1, 1)}
SELECT min_customer, min_product, count(row_id) AS n_reviews, count(DISTINCT customer_id) AS n_users,
       count(DISTINCT product_id) AS n_items,
       count(DISTINCT (customer_id, product_id)) FILTER (row_id IS NOT NULL) AS n_cells,
       n_cells / nullif(n_users * n_items, 0) AS density
FROM (VALUES (1), (5), (6)) c(min_customer) CROSS JOIN (VALUES (1), (6), (10), (11)) p(min_product)
LEFT JOIN kept ON customer_reviews >= min_customer AND product_reviews >= min_product
GROUP BY min_customer, min_product"""


def matrix_shape_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the rating matrix for 12 combinations of long-tail thresholds."""
    return long_tail.matrix_shapes(
        read_ratings(spark, data_dir),
        min_customers=(1, 5, 6),
        min_products=(1, 6, 10, 11),
    )


CUSTOMER_INDEX_SQL = f"WITH {long_tail_filter_sql(5, 10)} SELECT * FROM customer_index"


def customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the filtered customers by descending review count, publish the CSV dictionary and read it back."""
    return _build_and_publish_dictionary(spark, data_dir, USER)


PRODUCT_INDEX_SQL = f"WITH {long_tail_filter_sql(5, 10)} SELECT * FROM product_index"


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the filtered products by descending review count, publish the CSV dictionary and read it back."""
    return _build_and_publish_dictionary(spark, data_dir, ITEM)


EXTEND_DICTIONARIES_SQL = f"""
WITH {DELIVERIES_SQL},
pool AS (SELECT customer_id, product_id FROM reviews UNION ALL SELECT customer_id, product_id FROM deliveries),
{long_tail_filter_sql(5, 6, "pool")}
SELECT 'user' AS side, customer_id::VARCHAR AS raw_id, user_idx AS idx, false AS is_new FROM saved_customers
UNION ALL SELECT 'item', product_id, item_idx, false FROM saved_products
UNION ALL
SELECT 'user', customer_id::VARCHAR,
       (SELECT coalesce(max(user_idx), -1) FROM saved_customers) + row_number() OVER (ORDER BY user_idx), true
FROM customer_index ANTI JOIN saved_customers USING (customer_id)
UNION ALL
SELECT 'item', product_id,
       (SELECT coalesce(max(item_idx), -1) FROM saved_products) + row_number() OVER (ORDER BY item_idx), true
FROM product_index ANTI JOIN saved_products USING (product_id)"""


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly qualifying IDs to the saved dictionaries, preserving existing embedding indexes."""
    all_reviews = combine_reviews(
        read_ratings(spark, data_dir), read_deliveries(spark, data_dir)
    )
    filtered_reviews = stage_filtered_reviews(
        all_reviews.select("source_id", "customer_id", "product_id"), FOR_TRAINING
    )
    extended = {
        side: table.frame
        for side, table in build_id_dictionaries(
            filtered_reviews, read_saved_dictionaries(spark, data_dir)
        ).items()
    }
    publish_dictionaries(extended, new_folder_path(spark, "dictionaries"))
    users, items = (
        extended[side].select(*side.labels(), side.index(), "is_new") for side in SIDES
    )
    return users.unionByName(items)


LAST_TITLE_PER_PRODUCT_SQL = (
    f"WITH {long_tail_filter_sql(5, 10)}, {titles_sql('kept')} SELECT * FROM titles"
)


def last_title_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog product's display title: the last one among reviews that pass the long-tail filter."""
    return last_titles(
        long_tail.filter_long_tail(
            read_ratings(spark, data_dir, "product_title"), FOR_CATALOG
        )
    )


CUSTOMER_HISTORIES_SQL = f"""
WITH {long_tail_filter_sql(5, 10)}
SELECT row_id, customer_id, user_idx,
       row_number() OVER (PARTITION BY customer_id ORDER BY star_rating DESC NULLS LAST, item_idx, row_id) AS rank,
       product_id, item_idx, product_title, star_rating
FROM kept JOIN customer_index USING (customer_id) JOIN product_index USING (product_id)"""


def customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's filtered reviews by descending rating, with product titles, to evaluate recommendations."""
    filtered_reviews = stage_filtered_reviews(
        read_ratings(spark, data_dir, "product_title"), FOR_CATALOG
    )
    return rank_histories(
        encode_ids(filtered_reviews, build_id_dictionaries(filtered_reviews))
    ).select(*_HISTORY_COLUMNS)


USER_HISTORY_SQL = f"SELECT * FROM ({CUSTOMER_HISTORIES_SQL}) WHERE user_idx = 7"


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the example customer's review history, for comparison with their catalog ranking."""
    filtered_reviews = stage_filtered_reviews(
        read_ratings(spark, data_dir, "product_title"), FOR_CATALOG
    )
    return history_at(filtered_reviews, EXAMPLE_USER).select(*_HISTORY_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review 'train' or 'test' using an exact, deterministic 80/20 split."""
    reviews = read_ratings(spark, data_dir)
    return reviews.withColumn("split", splitting.split_label(reviews, "row_id"))


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training examples for each of 10 epochs and split them into batches of 1,024."""
    filtered_reviews = long_tail.filter_long_tail(
        read_ratings(spark, data_dir), FOR_TRAINING
    )
    examples = filtered_reviews.where("star_rating IS NOT NULL").select("row_id")
    return splitting.epoch_batches(examples, "row_id", epochs=10, batch_size=1024)


def prepare_evaluation_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with product titles, indexes and split labels for model evaluation and inspection."""
    return prepare_evaluation(
        read_ratings(spark, data_dir, "product_title"), FOR_CATALOG
    ).select(
        "row_id",
        "customer_id",
        "product_id",
        "product_title",
        "star_rating",
        "user_idx",
        "item_idx",
        "split",
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw files to indexed train and test examples and write them with both ID dictionaries."""
    return prepare_folder(
        spark, stage_files(spark, data_dir), new_folder_path(spark, "training-data")
    )


def _build_and_publish_dictionary(
    spark: SparkSession, data_dir: str, side: Side
) -> DataFrame:
    filtered_reviews = long_tail.filter_long_tail(
        read_ratings(spark, data_dir), FOR_CATALOG
    )
    return publish_dictionary(
        build_dictionary(filtered_reviews, side).frame,
        side,
        new_folder_path(spark, "dictionaries"),
    )
