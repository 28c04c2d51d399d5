"""Tests for the forward pass, JSON requests, and model persistence."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starloom.model.storage import (
    load_model,
    load_model_from_tables,
    publish_model,
    save_model,
)
from starloom.model.towers import DenseLayer
from starloom.queries.scoring import dropout_scores
from starloom.queries.shared_sql import DELIVERIES_SQL, TOWERS_SQL
from starloom.schemas import SIDES, TABLE_SCHEMAS, USER
from starloom.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.plain_model import build_tiny_model, collect_parameters

RATING_SCHEMA = "customer_id bigint, product_id string, star_rating int"


@pytest.fixture
def model(spark):
    return build_tiny_model(spark)


def test_scores_are_unclipped_and_null_for_unknown_ids(spark, model):
    expected_scores = {
        (10, "A"): 7,
        (10, "C"): 7.25,
        (20, "B"): 0,
        (99, "A"): None,
        (10, "a"): None,
        (None, None): None,
    }
    pairs = create_small_df(
        spark, list(expected_scores), "customer_id bigint, product_id string"
    )
    assert_same_rows(
        model.score(pairs),
        [(*pair, score and float(score)) for pair, score in expected_scores.items()],
    )


def test_dropout_is_unbiased_independent_and_deterministic(spark, awkward):
    first_run, second_run = (
        dropout_scores(spark, awkward).toArrow().sort_by("delivery_id")
        for _ in range(2)
    )
    towers = run_sql(
        f"""WITH {DELIVERIES_SQL}, {TOWERS_SQL} SELECT delivery_id, u.tower AS user, i.tower AS item
        FROM deliveries JOIN user_towers u USING (customer_id) JOIN item_towers i USING (product_id) ORDER BY 1""",
        awkward,
    )
    assert first_run == second_run and first_run["delivery_id"] == towers["delivery_id"]
    clean = np.array([towers[side.name].to_pylist() for side in SIDES])
    dropped = np.array(
        [first_run[f"{side.name}_dropped"].to_pylist() for side in SIDES]
    )

    np.testing.assert_allclose(
        dropped, np.where(dropped == 0, 0, 2 * clean), atol=1e-12
    )
    np.testing.assert_allclose(first_run["clean_score"], clean.prod(axis=0).sum(axis=1))
    np.testing.assert_allclose(
        first_run["dropped_score"], dropped.prod(axis=0).sum(axis=1)
    )
    for before, after, keep_prob in (
        *zip(clean, dropped, (0.5, 0.5)),
        (clean.prod(axis=0), dropped.prod(axis=0), 0.25),
    ):
        keep_mask = after[before > 0] > 0
        assert abs(keep_mask.mean() - keep_prob) < 2.5 / math.sqrt(len(keep_mask))
    active_user_vectors = dropped[0][clean[0].any(axis=1)]
    assert len(np.unique(active_user_vectors, axis=0)) == len(active_user_vectors)


def test_save_and_load_round_trip(spark, awkward, tmp_path):
    original = load_model_from_tables(spark, awkward)
    save_model(original, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))

    np.testing.assert_equal(collect_parameters(loaded), collect_parameters(original))
    for side in SIDES:
        assert_same_rows(
            loaded.dictionaries[side], collect_rows(original.dictionaries[side])
        )
    metadata = json.loads((tmp_path / "metadata.json").read_text())
    assert metadata.pop("n_embeddings") == {
        side.name: original.embeddings[side].count() for side in SIDES
    }
    assert metadata == {
        "max_users": 100,
        "max_items": 80,
        "num_emb": 64,
        "dropout_p": 0.5,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(original, str(tmp_path))


def test_load_returns_latest_published_model(spark, model, tmp_path):
    first_version_path = publish_model(model, str(tmp_path))
    publish_model(replace(model, dropout_p=0.25), str(tmp_path))
    assert load_model(spark, str(tmp_path)).dropout_p == 0.25
    assert load_model(spark, first_version_path).dropout_p == 0.5


@pytest.mark.parametrize(
    "vector", [[1.0], [1.0, math.nan], [1.0, -math.inf], [1.0, None], None]
)
def test_load_rejects_invalid_embedding(spark, model, tmp_path, vector):
    invalid_df = create_small_df(spark, [(0, vector)], TABLE_SCHEMAS["user_embeddings"])
    save_model(
        replace(model, embeddings={**model.embeddings, USER: invalid_df}), str(tmp_path)
    )
    with pytest.raises(ValueError, match="1 user embeddings"):
        load_model(spark, str(tmp_path))


def test_load_rejects_model_with_missing_embedding_file(spark, model, tmp_path):
    save_model(model, str(tmp_path))
    max(
        (tmp_path / "item_embeddings").glob("part-*"),
        key=lambda file: file.stat().st_size,
    ).unlink()
    with pytest.raises(ValueError, match="item embeddings, but the metadata says 3"):
        load_model(spark, str(tmp_path))


def test_load_rejects_dictionary_row_count_mismatch(spark, model, tmp_path):
    save_model(model, str(tmp_path))
    (tmp_path / "product_index" / "stray.csv").write_text("product_id,item_idx\nD,3\n")
    with pytest.raises(ValueError, match="has 4 rows, but the metadata says 3"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("weight", [np.ones((2, 3)), np.full((2, 2), math.nan)])
def test_dense_layer_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        DenseLayer(weight, np.zeros(2))
