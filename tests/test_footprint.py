"""Tests for the disk, shuffle and memory usage of training and search. Optimizations must not change results."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starloom.model.towers import DenseLayer, RatingModel
from starloom.operators.preparing import prepare_training
from starloom.schemas import ITEM, SIDES, USER
from starloom.session import session_settings
from starloom.settings import BROADCAST_BYTES, SHARDS_PER_BUCKET, WAVE_BYTES
from starloom.training.plain_factorization import get_num_blocks
from starloom.workspace import checkpoint, new_folder_path, temporary_tables
from tests.comparing import recorded_shuffles
from tests.plain_model import collect_parameters


@pytest.fixture(scope="module")
def data(spark):
    reviews = spark.range(16_000).selectExpr(
        "id AS row_id",
        "id % 200 AS customer_id",
        "string(pmod(hash(id), 500)) AS product_id",
        "1 + pmod(hash(id, 1), 5) AS star_rating",
    )
    return prepare_training(reviews)


def override_wave_bytes(spark, n_bytes: int):
    return session_settings(
        spark, {WAVE_BYTES.name: str(n_bytes // spark.sparkContext.defaultParallelism)}
    )


def list_scratch_tables(spark) -> list[str]:
    scratch_dir = Path(new_folder_path(spark, "probe").removeprefix("file:")).parent
    return sorted(table_dir.name.split("-")[0] for table_dir in scratch_dir.iterdir())


def without_shuffled_copies(spark):
    return session_settings(spark, {"spark.starloom.readingBytes": "0"})


def test_large_model_scoring_does_not_shuffle_tower_vector_per_pair(spark):
    ids = {
        USER: spark.range(2000).selectExpr("id", "id"),
        ITEM: spark.range(100).selectExpr("string(id)", "id"),
    }
    dictionaries = {side: df.toDF(side.id, side.idx) for side, df in ids.items()}
    vec_expr = "transform(sequence(1, 64), at -> float(pmod(hash({}, at), 99991) / 99991)) AS vec"
    embeddings = {
        side: dictionaries[side].selectExpr(side.idx, vec_expr.format(side.idx))
        for side in SIDES
    }
    model = RatingModel(
        dictionaries,
        embeddings,
        dict.fromkeys(SIDES, DenseLayer(np.eye(64) / 3, np.zeros(64))),
    )
    pairs = spark.range(30_000).selectExpr(
        "id",
        "pmod(hash(id), 2001L) AS customer_id",
        "string(pmod(xxhash64(id), 101)) AS product_id",
    )
    expected = sorted(model.score(pairs).collect())
    no_broadcast_conf = {
        BROADCAST_BYTES.name: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf), recorded_shuffles(
        spark
    ) as shuffles:
        assert sorted(model.score(pairs).collect()) == expected
    assert sum(n_bytes for _, n_bytes in shuffles) < len(expected) * 64 * 8 / 3


def test_factorization_block_count_scales_with_input_size():
    assert [get_num_blocks(10**exponent) for exponent in (0, 4, 6, 7, 9)] == [
        1,
        2,
        8,
        8,
        100,
    ]
