"""Per-example NumPy reference implementation of the model, used to verify Spark's results."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from starloom.model.towers import DenseLayer, RatingModel
from starloom.schemas import ITEM, SIDES, USER
from starloom.session import create_small_df

# Parameters keyed by (side, tensor, index). The index is None for a weight matrix or a bias.
Parameters = dict[tuple[str, str, int | None], np.ndarray]
Example = tuple[int, int, float]


def build_tiny_model(spark: SparkSession) -> RatingModel:
    """Build a model that scores A, B and C as 7, 1 and 7.25 for customer 10, and 4, 0 and 7 for customer 20."""
    return RatingModel(
        dictionaries={
            USER: create_small_df(
                spark, [(10, 0), (20, 1)], "customer_id bigint, user_idx bigint"
            ),
            ITEM: create_small_df(
                spark,
                [("A", 0), ("B", 1), ("C", 2)],
                "product_id string, item_idx bigint",
            ),
        },
        embeddings={
            USER: create_small_df(
                spark,
                [(0, [1, 2]), (1, [-1, 0.5])],
                "user_idx bigint, vec array<float>",
            ),
            ITEM: create_small_df(
                spark,
                [(0, [2, 1]), (1, [0.5, -1]), (2, [1, 3])],
                "item_idx bigint, vec array<float>",
            ),
        },
        layers={
            USER: DenseLayer(np.array([[1, 0.5], [-1, 1]]), np.array([0, 0.5])),
            ITEM: DenseLayer(np.array([[1, 0], [0.5, 1]]), np.array([0.0, 0.0])),
        },
    )


def collect_parameters(model: RatingModel) -> Parameters:
    parameters: Parameters = {}
    for side in SIDES:
        parameters[side.name, "weight", None] = model.layers[side].weight.astype(float)
        parameters[side.name, "bias", None] = model.layers[side].bias.astype(float)
        for row in model.embeddings[side].collect():
            parameters[side.name, "embedding", row[side.idx]] = np.array(row.vec)
    return parameters


def read_known_examples(
    model: RatingModel, data_dir: str, table_name: str, key_col: str
) -> list[Example]:
    """Return the rated reviews whose IDs are known to the model, deduplicated and sorted by ``key_col``."""
    user_index, item_index = (
        {row[side.id]: row[side.idx] for row in model.known(side).collect()}
        for side in SIDES
    )
    reviews = {
        row[key_col]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }
    return [
        (
            user_index[row["customer_id"]],
            item_index[row["product_id"]],
            row["star_rating"],
        )
        for _, row in sorted(reviews.items())
        if row["customer_id"] in user_index
        and row["product_id"] in item_index
        and row["star_rating"] is not None
    ]


def tower(parameters: Parameters, side: str, idx: int) -> np.ndarray:
    weight = parameters[side, "weight", None]
    bias = parameters[side, "bias", None]
    return np.maximum(weight @ parameters[side, "embedding", idx] + bias, 0)


def mse(parameters: Parameters, examples: list[Example]) -> float:
    scores = [
        tower(parameters, "user", user) @ tower(parameters, "item", item)
        for user, item, _ in examples
    ]
    return float(
        np.mean(np.square(np.array(scores) - [rating for *_, rating in examples]))
    )


def summed_gradient(
    parameters: Parameters, examples: list[Example], masks: np.ndarray | None = None
) -> Parameters:
    gradient = {name: np.zeros_like(value) for name, value in parameters.items()}
    for i, (user, item, rating) in enumerate(examples):
        mask = 1 if masks is None else masks[i]
        user_tower = tower(parameters, "user", user)
        item_tower = tower(parameters, "item", item)
        residual = (user_tower * mask) @ item_tower - rating
        for side, idx, side_tower, other_tower in (
            ("user", user, user_tower, item_tower),
            ("item", item, item_tower, user_tower),
        ):
            preactivation_grad = residual * mask * other_tower * (side_tower > 0)
            gradient[side, "embedding", idx] += (
                preactivation_grad @ parameters[side, "weight", None]
            )
            gradient[side, "weight", None] += np.outer(
                preactivation_grad, parameters[side, "embedding", idx]
            )
            gradient[side, "bias", None] += preactivation_grad
    return gradient


def apply_sgd_step(
    parameters: Parameters,
    velocities: Parameters,
    gradient: Parameters,
    batch_size: int,
    lr: float = 0.02,
    wd: float = 0.0,
) -> None:
    """Apply an in-place momentum SGD update to every parameter, including those the batch did not use."""
    for name, value in parameters.items():
        velocities[name] = 0.9 * velocities.get(name, 0) - lr * (
            gradient[name] / batch_size + wd * value
        )
        value += velocities[name]
