"""Cold-start recommendations for customers unknown to the model, based on their ratings and without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import dot, mean_vector, vector_literal
from starloom.model.towers import RatingModel
from starloom.operators.joins import join_lookups
from starloom.operators.least_squares import fit_ridge_by_id
from starloom.operators.recommending import LIST_LENGTH
from starloom.schemas import ITEM, USER
from starloom.search.exact import top_matches
from starloom.workspace import checkpoint

PREDICTION_DECIMALS = 9


def recommend_for_new_customers(
    model: RatingModel, customers: DataFrame, reviews: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` products and ``n_reviews`` for each customer in ``customers`` that is unknown to the model.

    A new customer's tower vector is fitted to their ratings of known products by ridge regression, minimising squared
    error plus squared distance from the mean customer vector. Customers without such ratings get the mean vector.
    """
    towers = model.prepare_scoring()
    mean_tower = vector_literal(mean_vector(towers[USER].frame, "tower", model.width))
    new_customers = checkpoint(
        customers.select(USER.id)
        .dropna()
        .distinct()
        .join(towers[USER].frame, USER.id, "left_anti")
    )
    ratings = reviews.where("star_rating IS NOT NULL").select(
        "row_id", USER.id, ITEM.id, "star_rating"
    )
    examples = join_lookups(
        join_lookups(ratings, {USER.id: new_customers}, "left_semi"),
        {ITEM.id: towers[ITEM]},
    ).select(
        USER.id, "row_id", "tower", F.col("star_rating") - dot(mean_tower, "tower")
    )
    deltas = fit_ridge_by_id(
        examples.toDF("id", "row_key", "features", "target"), model.width, F.lit(1.0)
    )
    fitted_towers = checkpoint(
        new_customers.frame.join(deltas, F.col(USER.id) == F.col("id"), "left").select(
            F.col(USER.id).alias("query_id"),
            F.coalesce(
                F.zip_with(mean_tower, "solution", lambda mean, delta: mean + delta),
                mean_tower,
            ).alias("vector"),
            F.expr("coalesce(n_rows, 0) AS n_reviews"),
        )
    )
    catalog = towers[ITEM].select(ITEM.id, F.col("tower").alias("vector"))
    recommendations = top_matches(
        fitted_towers.frame.drop("n_reviews"),
        catalog,
        model.width,
        k,
        decimals=PREDICTION_DECIMALS,
    )
    return join_lookups(
        recommendations, {"query_id": fitted_towers.select("query_id", "n_reviews")}
    ).selectExpr(
        "query_id AS customer_id",
        "rank",
        "product_id",
        "score AS prediction",
        "n_reviews",
    )
