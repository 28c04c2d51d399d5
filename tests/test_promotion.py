"""Tests for model promotion and cold-start recommendations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from starloom.model.towers import DenseLayer
from starloom.queries.recommending import cold_start_recommendations
from starloom.queries.shared_sql import TOWERS_SQL
from starloom.schemas import USER
from tests.comparing import collect_rows, run_sql


def halve_user_layer(model):
    layer = model.layers[USER]
    return replace(
        model,
        layers={**model.layers, USER: DenseLayer(layer.weight / 2, layer.bias / 2)},
    )


def load_tower_vectors(data_dir: str, side: str, id_col: str) -> dict:
    rows = collect_rows(
        run_sql(
            f"WITH {TOWERS_SQL} SELECT {id_col}, tower FROM {side}_towers", data_dir
        )
    )
    return {key: np.array(tower) for key, tower in rows}


def test_cold_start_recommendations_match_per_customer_ridge_fit(
    spark, awkward, either_size
):
    user_towers = load_tower_vectors(awkward, "user", "customer_id")
    item_towers = load_tower_vectors(awkward, "item", "product_id")
    reviews = collect_rows(
        run_sql("SELECT customer_id, product_id, star_rating FROM reviews", awkward)
    )
    cold_start_customers = {
        customer
        for (customer,) in collect_rows(run_sql("FROM target_customers", awkward))
    } - {None, *user_towers}
    mean_tower = np.mean(list(user_towers.values()), axis=0)
    expected_rows = []
    expected_predictions = []
    for customer in sorted(cold_start_customers):
        customer_reviews = [
            row
            for row in reviews
            if row[0] == customer and row[1] in item_towers and row[2] is not None
        ]
        design_matrix = np.vstack(
            [
                np.eye(len(mean_tower)),
                *(item_towers[product] for _, product, _ in customer_reviews),
            ]
        )
        fitted_tower = np.linalg.lstsq(
            design_matrix, [*mean_tower, *(rating for *_, rating in customer_reviews)]
        )[0]
        top_products = sorted(
            (-round(fitted_tower @ item_tower, 9), product)
            for product, item_tower in item_towers.items()
        )[:10]
        expected_rows += [
            (customer, rank, product, len(customer_reviews))
            for rank, (_, product) in enumerate(top_products, 1)
        ]
        expected_predictions += [-neg_score for neg_score, _ in top_products]

    actual_rows = sorted(cold_start_recommendations(spark, awkward).collect())
    assert [(*row[:3], row.n_reviews) for row in actual_rows] == expected_rows
    assert [row.prediction for row in actual_rows] == pytest.approx(
        expected_predictions, abs=2e-9
    )
    assert (
        min(row.n_reviews for row in actual_rows)
        == 0
        < max(row.n_reviews for row in actual_rows)
    )
