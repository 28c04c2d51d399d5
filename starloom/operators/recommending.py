"""Product recommendations from a model, ordered by descending score with ties broken by ascending product id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.functions.evaluation_order import evaluate_once
from starloom.functions.vectors import dot, scale_vector, vector_literal
from starloom.model.towers import RatingModel
from starloom.operators.joins import join_lookups
from starloom.operators.numbering import with_position
from starloom.schemas import ITEM, USER
from starloom.search.exact import top_matches
from starloom.search.shortlist import approx_top_matches
from starloom.session import run_concurrently
from starloom.workspace import SizedTable, checkpoint

LIST_LENGTH = 10
SIMILARITY_DECIMALS = 9


def recommend(
    model: RatingModel,
    customers: DataFrame | None = None,
    k: int = LIST_LENGTH,
    reviewed: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` products per known customer: ``customer_id``, ``rank``, ``product_id``, ``prediction``.

    ``customers`` restricts the output to those ids. Pairs in ``reviewed`` are excluded without leaving rank gaps.
    """
    queries, catalog = _get_query_and_catalog_vectors(model, customers)
    excluded_pairs = None
    if reviewed is not None:
        pairs = reviewed.select(
            F.col("customer_id").alias("query_id"), "product_id"
        ).distinct()
        excluded_pairs = join_lookups(
            pairs, {"query_id": queries.select("query_id")}, "left_semi"
        )
    return _as_recommendations(
        top_matches(queries.frame, catalog, model.width, k, barred=excluded_pairs)
    )


def recommend_among(
    model: RatingModel, customers: DataFrame, products: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Run :func:`recommend` on the distinct ``products`` only, joining their other columns to the result."""
    candidates = checkpoint(products)
    return join_lookups(
        recommend(model.limited_to(ITEM, candidates.frame), customers, k),
        {"product_id": candidates},
    )


def recommend_approximately(
    model: RatingModel, k: int = LIST_LENGTH, miss_rate: float = 0.03
) -> DataFrame:
    """Approximate :func:`recommend` for all customers. Scores are exact, but recall is about ``1 - miss_rate``."""
    queries, catalog = _get_query_and_catalog_vectors(model, None)
    return _as_recommendations(
        approx_top_matches(queries, catalog, model.width, k, miss_rate)
    )


def top_and_bottom_products(
    model: RatingModel, customers: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each customer's top and bottom ``k`` products, without duplicates and labeled with a ``verdict``."""
    queries, catalog = _get_query_and_catalog_vectors(model, customers)
    negated_queries = queries.frame.withColumn("vector", scale_vector("vector", -1))
    best, worst = run_concurrently(
        model.spark,
        lambda: top_matches(queries.frame, catalog, model.width, k),
        lambda: top_matches(
            negated_queries, catalog, model.width, k, ties_to_last=True
        ),
    )
    worst = worst.withColumns(
        {"rank": F.expr(f"{catalog.rows + 1}L - rank"), "score": 0.0 - F.col("score")}
    )
    combined = _as_recommendations(best.unionByName(worst.where(F.col("rank") > k)))
    return combined.withColumn(
        "verdict", F.when(F.col("rank") <= k, "best").otherwise("worst")
    )


def find_similar_products(model: RatingModel, k: int = LIST_LENGTH) -> DataFrame:
    """Find each product's ``k`` nearest neighbors by cosine similarity of tower vectors.

    Zero vectors are skipped because their cosine similarity is undefined.
    """
    nonzero = (
        model.towers(ITEM)
        .withColumn("length", evaluate_once(F.sqrt(dot("tower", "tower"))))
        .where("length > 0")
    )
    catalog = checkpoint(
        nonzero.select(
            "product_id", scale_vector("tower", 1 / F.col("length")).alias("vector")
        )
    )
    queries = catalog.frame.withColumnRenamed("product_id", "query_id")
    matches = top_matches(
        queries, catalog, model.width, k + 1, decimals=SIMILARITY_DECIMALS
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
    neighbors = (
        matches.where("product_id <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )
    return neighbors.toDF("product_id", "rank", "similar_product_id", "similarity")


def rank_products(
    model: RatingModel, customer_id: int | None, products: DataFrame
) -> DataFrame:
    """Add one customer's ``prediction`` and ``rank`` to each of the distinct ``products``. Unknown ids rank last."""
    customer = find_customers(model, USER.id, [customer_id]).get(customer_id)
    scores = model.towers(ITEM).select(
        "product_id", _customer_score(customer).alias("prediction")
    )
    scored = checkpoint(products.join(scores, "product_id", "left")).frame
    ranked = with_position(
        scored, [F.desc_nulls_last("prediction"), "product_id"], "rank", start=1
    )
    return ranked.frame.select(
        F.lit(customer_id).cast("bigint").alias("customer_id"), "rank", *scored.columns
    )


def compare_customers(
    model: RatingModel, user_idx_a: int, user_idx_b: int
) -> DataFrame:
    """Return two customers' scores for every known product, side by side. Empty if either customer is unknown."""
    customers_by_idx = find_customers(model, USER.idx, [user_idx_a, user_idx_b])
    pair = {
        "a": customers_by_idx.get(user_idx_a),
        "b": customers_by_idx.get(user_idx_b),
    }
    return (
        model.towers(ITEM)
        .where(F.lit(all(pair.values())))
        .select(
            "product_id",
            *(
                F.lit(row and row.customer_id).cast("bigint").alias(f"customer_{name}")
                for name, row in pair.items()
            ),
            *(
                _customer_score(row).alias(f"prediction_{name}")
                for name, row in pair.items()
            ),
        )
    )


def compute_exposure(model: RatingModel, k: int = LIST_LENGTH) -> DataFrame:
    """Compute how often each known product is recommended and ranked first, and the share of customers it reaches."""
    recommendations = recommend(model, k=k)
    counts = recommendations.groupBy("product_id").agg(
        F.count("*").alias("n"), F.expr("count_if(rank = 1) AS top")
    )
    return (
        model.stored_towers(ITEM)
        .frame.join(counts, "product_id", "left")
        .selectExpr(
            "product_id", "coalesce(n, 0) AS n_lists", "coalesce(top, 0) AS n_first"
        )
        .withColumn(
            "customer_share",
            F.try_divide("n_lists", F.lit(model.stored_towers(USER).rows)),
        )
    )


def compute_churn(
    old_model: RatingModel, new_model: RatingModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute recommendation churn per customer known to either model. ``churn`` is 0 if the product sets match."""

    def get_top_k(model: RatingModel, output_col: str) -> DataFrame:
        ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "product_id")))[
            "product_id"
        ]
        recommendations = (
            recommend(model, k=k).groupBy(USER.id).agg(ranked_ids.alias(output_col))
        )
        return (
            model.stored_towers(USER)
            .frame.select(USER.id)
            .join(recommendations, USER.id, "left")
        )

    before, after = run_concurrently(
        old_model.spark,
        lambda: get_top_k(old_model, "saved"),
        lambda: get_top_k(new_model, "later"),
    )
    coalesced_cols = {name: F.coalesce(name, F.array()) for name in ("saved", "later")}
    joined = before.join(after, USER.id, "full").withColumns(coalesced_cols)
    return joined.selectExpr(
        USER.id,
        "size(saved) AS n_saved",
        "size(later) AS n_later",
        "size(array_intersect(saved, later)) AS n_shared",
        "size(filter(saved, (product, at) -> product = get(later, at))) AS n_same_rank",
    ).withColumn(
        "churn", F.expr("1 - try_divide(n_shared, greatest(n_saved, n_later))")
    )


def find_customers(
    model: RatingModel, key_col: str, values: Sequence[int | None]
) -> dict[int, Row]:
    """Collect the id, index and tower vector of a few known customers, keyed by the unique ``key_col``."""
    matched = model.known(USER).where(F.col(key_col).isin(list(values)))
    return {row[key_col]: row for row in model.layers[USER].activate(matched).collect()}


def _customer_score(customer: Row | None) -> Column:
    return (
        dot(vector_literal(customer.tower), "tower")
        if customer
        else F.lit(None).cast("double")
    )


def _get_query_and_catalog_vectors(
    model: RatingModel, customers: DataFrame | None
) -> tuple[SizedTable, SizedTable]:
    towers = (
        model if customers is None else model.limited_to(USER, customers)
    ).prepare_scoring()
    query_id = F.col("customer_id").alias("query_id")
    vector = F.col("tower").alias("vector")
    return towers[USER].select(query_id, vector), towers[ITEM].select(
        "product_id", vector
    )


def _as_recommendations(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "query_id AS customer_id", "rank", "product_id", "score AS prediction"
    )
