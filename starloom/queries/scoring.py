"""Inference with the saved model: vectors, predictions and responses to JSON scoring requests."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.json_bodies import response_scores
from starloom.functions.losses import training_loss
from starloom.model.storage import (
    load_model,
    load_model_from_tables,
    read_metadata,
    save_model,
)
from starloom.operators import requests
from starloom.operators.dictionaries import encode_ids
from starloom.operators.evaluation import probe_scores
from starloom.operators.numbering import with_chunks
from starloom.queries.shared_sql import (
    DELIVERIES_SQL,
    REQUEST_PAIRS_SQL,
    TOWERS_SQL,
    scored_sql,
)
from starloom.schemas import SIDES
from starloom.session import run_for_both_sides, run_concurrently
from starloom.sources.tables import (
    read_deliveries,
    read_ratings,
    read_requests,
    read_saved_dictionaries,
)
from starloom.sources.versions import publish
from starloom.workspace import (
    measure_table,
    new_folder_path,
    repartition_for_parallelism,
)

# Number of requests the holdout set is split into.
HOLDOUT_CHUNKS = 40

LOOKUP_EMBEDDINGS_SQL = """
SELECT row_id, user_idx, item_idx, u.vec AS user_vec, i.vec AS item_vec
FROM reviews JOIN saved_customers USING (customer_id) JOIN user_embeddings u USING (user_idx)
             JOIN saved_products USING (product_id) JOIN item_embeddings i USING (item_idx)"""


def lookup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user and item indexes and raw embeddings for each review with known IDs, as downstream features."""
    features = load_model_from_tables(spark, data_dir).with_embeddings(
        read_ratings(spark, data_dir).drop("star_rating")
    )
    return features.select("row_id", "user_idx", "item_idx", "user_vec", "item_vec")


TOWER_VECTORS_SQL = f"""
WITH {TOWERS_SQL}
SELECT 'user' AS side, user_idx AS idx, customer_id::VARCHAR AS raw_id, tower FROM user_towers
UNION ALL SELECT 'item', item_idx, product_id, tower FROM item_towers"""


def tower_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the tower vectors of all known customers and products. A pair's score is their dot product."""
    model = load_model_from_tables(spark, data_dir)
    output_dir = new_folder_path(spark, "towers")
    published = run_for_both_sides(
        spark,
        lambda side: publish(model.towers(side), f"{output_dir}/{side.noun}_vectors"),
    )
    users, items = (
        published[side].select(*side.labels(), side.index(), "tower") for side in SIDES
    )
    return users.unionByName(items).select("side", "idx", "raw_id", "tower")


PREDICT_PAIRS_SQL = f"""
WITH {scored_sql("reviews")}
SELECT row_id, customer_id, product_id, star_rating, prediction, (prediction - star_rating) ^ 2 / 2 AS loss
FROM scored"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted rating and training loss for every stored review. Both are null if an ID is unknown."""
    reviews = repartition_for_parallelism(read_ratings(spark, data_dir), "row_id")
    return (
        load_model_from_tables(spark, data_dir)
        .score(reviews)
        .withColumn("loss", training_loss())
    )


def dropout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training forward pass on deliveries with known IDs, returning post-dropout tower vectors and scores."""
    deliveries = repartition_for_parallelism(
        read_deliveries(spark, data_dir), "delivery_id"
    )
    scored = load_model_from_tables(spark, data_dir).score_with_dropout(
        deliveries, "delivery_id"
    )
    return scored.select(
        "delivery_id", "clean_score", "user_dropped", "item_dropped", "dropped_score"
    )


SAVE_AND_LOAD_MODEL_SQL = f"""
WITH {TOWERS_SQL}
SELECT *, (SELECT count(*) FROM saved_customers) AS max_users, (SELECT count(*) FROM saved_products) AS max_items,
       (SELECT max(len(bias))::INT FROM dense_layers) AS num_emb, 0.5::DOUBLE AS dropout_p
FROM (
    SELECT 'user' AS side, customer_id::VARCHAR AS raw_id, user_idx AS idx,
           list_dot_product(tower, (SELECT arg_min(tower, item_idx) FROM item_towers)) AS probe_score
    FROM user_towers
    UNION ALL
    SELECT 'item', product_id, item_idx, list_dot_product(tower, (SELECT arg_min(tower, user_idx) FROM user_towers))
    FROM item_towers)"""


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then return the reloaded metadata and a probe score for each ID."""
    model_dir = new_folder_path(spark, "model")
    save_model(load_model_from_tables(spark, data_dir), model_dir)
    metadata_types = {
        "max_users": "bigint",
        "max_items": "bigint",
        "num_emb": "int",
        "dropout_p": "double",
    }
    metadata = asdict(read_metadata(spark, model_dir))
    metadata_columns = {
        name: F.lit(metadata[name]).cast(data_type)
        for name, data_type in metadata_types.items()
    }
    return probe_scores(load_model(spark, model_dir)).withColumns(metadata_columns)


_CHUNKS = f"""{DELIVERIES_SQL},
chunks AS (
    SELECT *, row_number() OVER (ORDER BY delivery_id) - 1 AS pos,
           (ntile(40) OVER (ORDER BY delivery_id) - 1)::INT AS chunk
    FROM deliveries WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)"""

BUILD_REQUESTS_SQL = f"""
WITH {_CHUNKS}
SELECT chunk, count(*) AS n_pairs, list(customer_id ORDER BY pos) AS customer_ids,
       list(product_id ORDER BY pos) AS product_ids
FROM chunks GROUP BY chunk"""


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the holdout pairs into 40 JSON requests of near-equal size, publish the bodies and read them back."""
    bodies = requests.build_requests(
        _read_holdout_pairs(spark, data_dir), ["delivery_id"], HOLDOUT_CHUNKS
    )
    parsed_requests = requests.read_bodies(
        publish(bodies, new_folder_path(spark, "requests"))
    )
    return parsed_requests.selectExpr(
        "chunk", "bigint(n_pairs)", "customer_ids", "product_ids"
    )


SCORE_IN_CHUNKS_SQL = f"""
WITH {_CHUNKS}, {scored_sql("chunks")}
SELECT delivery_id, chunk, pos - min(pos) OVER (PARTITION BY chunk) AS chunk_pos, pos, star_rating, prediction
FROM scored"""


def score_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout pairs in 40 ordered chunks in parallel and publish one table partitioned by chunk."""
    model = load_model_from_tables(spark, data_dir)
    pairs = _read_holdout_pairs(spark, data_dir)
    chunks, _ = run_concurrently(
        spark,
        lambda: with_chunks(pairs, ["delivery_id"], HOLDOUT_CHUNKS),
        model.prepare_scoring,
    )
    scored = model.score(chunks.frame).select(
        "delivery_id", "chunk", "chunk_pos", "pos", "star_rating", "prediction"
    )
    return publish(scored, new_folder_path(spark, "chunk-scores"), "chunk")


PARSE_REQUESTS_SQL = f"""
WITH {REQUEST_PAIRS_SQL}
SELECT request_id, pos, customer_id, product_id, user_idx, item_idx
FROM pairs LEFT JOIN saved_customers USING (customer_id) LEFT JOIN saved_products USING (product_id)"""


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into ID pairs with positions and saved indexes, keeping duplicates and unknown IDs."""
    saved_dictionaries = read_saved_dictionaries(spark, data_dir)
    dictionaries = run_for_both_sides(
        spark, lambda side: measure_table(saved_dictionaries[side])
    )
    return encode_ids(
        requests.request_pairs(read_requests(spark, data_dir)), dictionaries, "left"
    )


SCORE_REQUESTS_SQL = f"""
WITH {REQUEST_PAIRS_SQL}, {scored_sql("pairs")}
SELECT request_id, if(n_pairs IS NULL, 'error', 'ok') AS status, if(n_pairs = 0, [], scores) AS scores
FROM lists
LEFT JOIN (SELECT request_id, list(prediction ORDER BY pos) AS scores FROM scored GROUP BY 1) USING (request_id)"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request, publish its JSON response and read back the predicted ratings."""
    responses = requests.answer_requests(
        read_requests(spark, data_dir), load_model_from_tables(spark, data_dir)
    )
    published = publish(responses, new_folder_path(spark, "responses"))
    return published.select(
        "request_id", "status", response_scores("response").alias("scores")
    )


UNKNOWN_REQUEST_IDS_SQL = f"""
WITH {REQUEST_PAIRS_SQL},
missing AS (
    SELECT 'user' AS side, customer_id::VARCHAR AS raw_id, request_id, sent_at
    FROM pairs ANTI JOIN saved_customers USING (customer_id)
    UNION ALL SELECT 'item', product_id, request_id, sent_at FROM pairs ANTI JOIN saved_products USING (product_id))
SELECT side, raw_id, count(*) AS n_pairs, count(DISTINCT request_id) AS n_requests, min(sent_at)::DATE AS first_day
FROM missing WHERE raw_id IS NOT NULL GROUP BY ALL"""


def unknown_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested customer and product IDs missing from the model, to indicate when retraining is due."""
    return requests.unknown_ids(
        read_requests(spark, data_dir), read_saved_dictionaries(spark, data_dir)
    )


def _read_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_dir).where(
        "customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
