"""Tests for versioned outputs, upserts, the review store, and the shared workspace directory."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

import starloom
from starloom.plans.review_store import ReviewStore
from starloom.session import session_settings, run_concurrently, create_small_df
from starloom.sources.files import read_text, write_text
from starloom.sources.tables import read_table
from starloom.sources.versions import UpsertTable, VersionStore, publish, read_published
from starloom.workspace import get_shared_root, stage, temporary_tables
from tests import awkward_shop
from tests.comparing import assert_same_rows, collect_rows


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            ),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3
    publish(spark.range(5), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 5


def test_version_store_only_deletes_versions_it_created(spark, tmp_path):
    previous_store = VersionStore(spark, str(tmp_path))
    current_store = VersionStore(spark, str(tmp_path))
    for store in (previous_store, current_store, current_store):
        store.add(lambda path: write_text(spark, f"{path}/note", ""))
    current_store.discard_own(before=2)
    assert list(current_store.paths()) == [0, 2]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    write_text(spark, str(tmp_path / "note"), "één")
    with pytest.raises(FileExistsError):
        write_text(spark, str(tmp_path / "note"), "two")
    assert read_text(spark, str(tmp_path / "note")) == "één"


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, "key", compact_after=2)
    expected = {}
    assert table.read().isEmpty()
    for step in range(7):
        previous_snapshot = dict(expected)
        changes = {step % 3: step, step + 10: None}
        table.upsert(create_small_df(spark, list(changes.items()), schema), step)
        table.upsert(create_small_df(spark, [(0, -1)], schema), step)
        expected.update(changes)
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(as_of=step - 1), previous_snapshot.items())
    assert len(list(tmp_path.glob("full/*"))) == 2


def test_feed_merge_is_idempotent_and_independent_of_batching(spark, awkward, tmp_path):
    history, feed = (
        read_table(spark, awkward, name) for name in ("reviews", "review_feed")
    )
    bulk_store, incremental_store = (
        ReviewStore(spark, str(tmp_path / name)) for name in ("at once", "piecemeal")
    )
    bulk_store.load_history(history)
    bulk_store.merge(feed)
    for batch_df in (
        feed.where("arrived_at > '2024-01-06'"),
        feed.where("arrived_at <= '2024-01-06'"),
        feed,
    ):
        incremental_store.load_history(history)
        incremental_store.merge(batch_df)

    assert_same_rows(incremental_store.reviews(), collect_rows(bulk_store.reviews()))
    n_null_ids = sum(
        df.where("review_id IS NULL").distinct().count() for df in (history, feed)
    )
    assert incremental_store.set_aside().count() == n_null_ids > 0


def test_update_overwrites_all_columns_even_with_null(spark, tmp_path):
    base_update = {"review_id": "R", "arrived_at": datetime(2024, 1, 1)}
    rows_by_table = {
        "reviews": [
            {"row_id": 99, "review_id": "R", "star_rating": 5, "review_body": "first"}
        ],
        "review_feed": [
            {**base_update, "delivery_id": 2, "star_rating": 1},
            {**base_update, "delivery_id": 1, "review_body": "x"},
        ],
    }
    data_dir = awkward_shop.write(rows_by_table, tmp_path)
    store = ReviewStore(spark, str(tmp_path / "store"))
    store.load_history(read_table(spark, data_dir, "reviews"))
    store.merge(read_table(spark, data_dir, "review_feed"))
    assert store.reviews().select(
        "star_rating", "review_body", "outcome"
    ).collect() == [(1, None, "updated")]


def test_user_session_config_takes_precedence(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.starloom.hotKeyRows": "5"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.starloom.hotKeyRows") == "5"
    assert spark.conf.get("spark.starloom.hotKeyRows", None) is None


def test_temporary_tables_only_deletes_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3)).frame
    with temporary_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: stage(spark.range(5)).frame)
        assert temp_df.count() == 5
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert outer_df.count() == stage(outer_df).frame.count() == 3


def session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=settings)


def test_shared_root_never_falls_back_to_local_dir_on_cluster():
    cluster_session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_root(cluster_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_stub("yarn", {}))
    assert os.path.isdir(get_shared_root(session_stub("local[2]", {})))
