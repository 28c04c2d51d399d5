"""Tests for the long-tail filter, ID dictionaries, train/test splits and batching."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from starloom.operators import long_tail
from starloom.operators.dictionaries import extend_dictionary
from starloom.operators.long_tail import Thresholds, filter_k_core, filter_long_tail
from starloom.queries import preparing
from starloom.queries.shared_sql import long_tail_filter_sql
from starloom.schemas import TABLE_SCHEMAS, USER
from starloom.session import create_small_df
from starloom.workspace import stage
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

TITLED_REVIEW_SCHEMA = (
    "row_id bigint, customer_id bigint, product_id string, product_title string"
)
INDEXED_FROM_CLAUSE = "FROM kept JOIN customer_index USING (customer_id) JOIN product_index USING (product_id)"


def assert_holdout_fraction(split_df) -> None:
    split_counts = Counter(row.split for row in split_df.select("split").collect())
    assert split_counts["test"] == math.ceil(split_counts.total() / 5) and set(
        split_counts
    ) == {"train", "test"}


def test_k_core_prunes_chain_and_shrinks_staged_matrix(spark, monkeypatch):
    staged_matrices = []

    def stage_spy(df, **aggregates):
        staged_matrices.append(stage(df, **aggregates))
        return staged_matrices[-1]

    monkeypatch.setattr(long_tail, "stage", stage_spy)
    core = [(customer, product) for customer in (100, 101) for product in ("X", "Y")]
    chain = [
        (customer, f"P{customer + offset}")
        for customer in range(6)
        for offset in (0, 1)
    ] + [(100, "P6")]
    reviews = create_small_df(
        spark,
        [(row_id, *pair, None) for row_id, pair in enumerate(core + chain)],
        TITLED_REVIEW_SCHEMA,
    )
    filtered_df = filter_k_core(reviews, Thresholds(2, 2)).drop(
        "row_id", "product_title"
    )
    assert_same_rows(filtered_df, [(*pair, 2, 2) for pair in core])
    assert staged_matrices[-1].rows < staged_matrices[0].rows / 2


def test_extending_empty_dictionary_starts_at_index_zero(spark):
    reviews = create_small_df(spark, [(10,), (9,), (11,), (11,)], "customer_id bigint")
    extended = extend_dictionary(
        create_small_df(spark, [], TABLE_SCHEMAS["saved_customers"]), reviews, USER
    )
    assert_same_rows(extended.frame, [(11, 0, True), (9, 1, True), (10, 2, True)])


def test_split_is_uniform_across_ratings_and_file_order(spark, shop):
    split_df = preparing.train_test_split(spark, shop)
    assert_holdout_fraction(split_df)
    assert_matches_sql(
        split_df.drop("split"),
        "SELECT row_id, customer_id, product_id, star_rating FROM reviews",
        shop,
    )
    split_pdf = split_df.toPandas().sort_values("row_id")
    for group_keys in (
        split_pdf.star_rating,
        np.arange(len(split_pdf)) * 10 // len(split_pdf),
    ):
        for _, is_test in (split_pdf.split == "test").groupby(group_keys):
            assert (
                abs(is_test.sum() - len(is_test) / 5) <= 2 * math.sqrt(len(is_test)) + 1
            )


def test_evaluation_data_keeps_unrated_reviews(spark, awkward, either_size):
    result_df = preparing.prepare_evaluation_data(spark, awkward)
    columns = "row_id, customer_id, product_id, product_title, star_rating, user_idx, item_idx"
    assert_matches_sql(
        result_df.drop("split"),
        f"WITH {long_tail_filter_sql(5, 10)} SELECT {columns} {INDEXED_FROM_CLAUSE}",
        awkward,
    )
    assert_holdout_fraction(result_df)


def test_each_epoch_is_reshuffled_and_split_into_full_batches(spark, awkward):
    batches = (
        preparing.epoch_batches(spark, awkward).toPandas().sort_values(["epoch", "pos"])
    )
    examples = run_sql(
        f"WITH {long_tail_filter_sql(5, 6)} SELECT row_id FROM kept WHERE star_rating IS NOT NULL",
        awkward,
    )
    permutations = batches.row_id.to_numpy().reshape(10, -1)
    n_batched = len(batches) // 1024 * 1024

    assert (np.sort(permutations) == np.sort(examples["row_id"])).all()
    assert (batches.pos.to_numpy().reshape(10, -1) == np.arange(len(examples))).all()
    assert np.abs(np.corrcoef(permutations.argsort()) - np.eye(10)).max() < 0.15
    assert batches.batch_id[:n_batched].tolist() == [
        i // 1024 for i in range(n_batched)
    ]
    assert len(batches) > n_batched and batches.batch_id[n_batched:].isna().all()
