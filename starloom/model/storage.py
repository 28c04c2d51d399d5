"""Save and load models.

A model folder contains ``user_embeddings``, ``item_embeddings`` and ``dense_layers`` as Parquet, ``customer_index``
and ``product_index`` as CSV, and ``metadata.json``. The success marker is written last.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.vectors import is_finite_vector
from starloom.model.towers import DenseLayer, RatingModel
from starloom.schemas import MODEL_TABLES, SIDES, TABLE_SCHEMAS, USER, Side
from starloom.session import run_concurrently, create_small_df
from starloom.sources.dictionary_files import read_dictionary, write_dictionary
from starloom.sources.files import is_complete, mark_complete, read_text, write_text
from starloom.sources.tables import read_table
from starloom.sources.versions import VersionStore
from starloom.workspace import write_table


@dataclass(frozen=True)
class ModelMetadata:
    """Dictionary row counts, embedding dimension, training dropout probability and embedding counts per side.

    Embeddings are counted separately because an id may not have one. Older model folders lack these counts.
    """

    max_users: int
    max_items: int
    num_emb: int
    dropout_p: float
    n_embeddings: dict[str, int] | None = None


def load_model_from_tables(
    spark: SparkSession, data_dir: str, name: str = "saved"
) -> RatingModel:
    """Load the 'saved' or 'later' model from its five Parquet tables in ``data_dir``."""
    components = {
        component: read_table(spark, data_dir, table)
        for component, table in MODEL_TABLES[name].items()
    }
    return RatingModel(
        dictionaries={side: components[f"{side.noun}s"] for side in SIDES},
        embeddings={side: components[f"{side.name}_embeddings"] for side in SIDES},
        layers=_read_layers(components["dense_layers"]),
    )


def save_model(model: RatingModel, folder: str) -> None:
    """Write the model to ``folder``, which must not already contain a model."""
    spark = model.spark
    layer_rows = [
        (side.name, list(model.layers[side].weight), model.layers[side].bias)
        for side in SIDES
    ]
    max_users, max_items, *embedding_tables, _ = run_concurrently(
        spark,
        *(
            partial(
                write_dictionary,
                model.dictionaries[side],
                side,
                f"{folder}/{side.noun}_index",
            )
            for side in SIDES
        ),
        *(
            partial(
                write_table, model.embeddings[side], f"{folder}/{side.name}_embeddings"
            )
            for side in SIDES
        ),
        partial(
            create_small_df(spark, layer_rows, TABLE_SCHEMAS["dense_layers"])
            .coalesce(1)
            .write.parquet,
            f"{folder}/dense_layers",
        ),
    )
    n_embeddings = {
        side.name: table.rows for side, table in zip(SIDES, embedding_tables)
    }
    metadata = ModelMetadata(
        max_users, max_items, model.width, model.dropout_p, n_embeddings
    )
    write_text(spark, f"{folder}/metadata.json", json.dumps(asdict(metadata)))
    mark_complete(spark, folder)


def publish_model(model: RatingModel, folder: str, version: int | None = None) -> str:
    """Save the model as a new version in ``folder`` and return its path. Earlier versions are left unchanged."""
    return VersionStore(model.spark, folder).add(partial(save_model, model), version)


def read_metadata(spark: SparkSession, folder: str) -> ModelMetadata:
    return ModelMetadata(**json.loads(read_text(spark, f"{folder}/metadata.json")))


def load_model(spark: SparkSession, folder: str) -> RatingModel:
    """Load the model in ``folder``, or the latest version published there, and validate it against its metadata."""
    if not is_complete(spark, folder):
        _, folder = VersionStore(spark, folder).latest()
    metadata = read_metadata(spark, folder)

    def read_model_table(name: str) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")

    dictionaries = {
        side: read_dictionary(spark, side, f"{folder}/{side.noun}_index")
        for side in SIDES
    }
    embeddings = {side: read_model_table(f"{side.name}_embeddings") for side in SIDES}
    layers, *_ = run_concurrently(
        spark,
        partial(_read_layers, read_model_table("dense_layers"), metadata.num_emb),
        *(
            partial(_validate_dictionary, dictionaries[side], side, metadata)
            for side in SIDES
        ),
        *(
            partial(_validate_embeddings, embeddings[side], side, metadata)
            for side in SIDES
        ),
    )
    return RatingModel(dictionaries, embeddings, layers, metadata.dropout_p)


def _read_layers(table: DataFrame, width: int | None = None) -> dict[Side, DenseLayer]:
    rows = table.take(len(SIDES) + 1)
    if sorted(row.side for row in rows) != sorted(side.name for side in SIDES):
        raise ValueError("A model needs exactly one 'user' and one 'item' dense layer.")
    layers_by_name = {
        row.side: DenseLayer(np.array(row.weight, float), np.array(row.bias, float))
        for row in rows
    }
    widths = {len(layer.bias) for layer in layers_by_name.values()}
    if widths != {width or max(widths)}:
        raise ValueError(
            f"The dense layers have widths {sorted(widths)}, not {width or max(widths)}."
        )
    return {side: layers_by_name[side.name] for side in SIDES}


def _validate_dictionary(
    dictionary: DataFrame, side: Side, metadata: ModelMetadata
) -> None:
    expected = metadata.max_users if side == USER else metadata.max_items
    if (actual := dictionary.count()) != expected:
        raise ValueError(
            f"The {side.noun} dictionary has {actual} rows, but the metadata says {expected}."
        )


def _validate_embeddings(
    embeddings: DataFrame, side: Side, metadata: ModelMetadata
) -> None:
    actual, n_invalid = embeddings.agg(
        F.count("*"), F.count_if(~is_finite_vector("vec", metadata.num_emb))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} {side.name} embeddings are not {metadata.num_emb} finite numbers."
        )
    if metadata.n_embeddings and actual != (
        expected := metadata.n_embeddings[side.name]
    ):
        raise ValueError(
            f"There are {actual} {side.name} embeddings, but the metadata says {expected}."
        )
