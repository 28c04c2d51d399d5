"""Tests that compaction keeps a stream's lookup table count low without dropping or duplicating rows."""

from __future__ import annotations

from starloom.operators.long_tail import Thresholds
from starloom.session import create_small_df
from starloom.sources.versions import KeyedLog
from starloom.streaming.long_tail import LongTailFilter
from starloom.streaming.running import DELIVERY_SCHEMA
from tests.comparing import assert_same_rows


def run_steps(spark, log: KeyedLog, steps) -> None:
    for step in steps:
        log.merge_before(step)
        log.append(spark.range(step, step + 1, numPartitions=1), step)


def count_tables_read(log: KeyedLog) -> int:
    return len({file.rsplit("/", 1)[0] for file in log.read().inputFiles()})


def test_tiered_compaction_merges_steps_and_deletes_source_tables(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), "id bigint", "id", fan_in=3)
    run_steps(spark, log, range(13))
    assert_same_rows(log.read(), [(step,) for step in range(13)])
    assert count_tables_read(log) == len(list(tmp_path.rglob("_SUCCESS"))) == 3


def test_replay_after_restart_is_idempotent_and_keeps_previous_run_files(
    spark, tmp_path
):
    initial_log, restarted_log = (
        KeyedLog(spark, str(tmp_path), "id bigint", "id", fan_in=2) for _ in range(2)
    )
    run_steps(spark, initial_log, range(3))
    previous_files = list(tmp_path.rglob("*.parquet"))
    run_steps(spark, restarted_log, [2, 3, 4, 4])
    assert_same_rows(restarted_log.read(), [(step,) for step in range(5)])
    assert count_tables_read(restarted_log) == 2 and all(
        file.exists() for file in previous_files
    )


def test_long_tail_filter_emits_buffered_deliveries_from_compacted_tables(
    spark, tmp_path
):
    deliveries = [(0, 1, "a", 5), (1, 2, "a", 4), (2, 1, "a", 3)]
    landing_dir = str(tmp_path / "feed")
    for delivery in deliveries:
        create_small_df(spark, [delivery], DELIVERY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    feed = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )
    tail_filter = LongTailFilter(
        spark,
        str(tmp_path / "gate"),
        Thresholds(min_customer=2, min_product=3),
        merge_steps=3,
    )
    tail_filter.start(
        create_small_df(spark, [], DELIVERY_SCHEMA), feed
    ).awaitTermination()
    assert list(tmp_path.glob("gate/held/*/merged/*/_SUCCESS"))
    assert_same_rows(tail_filter.read(), [deliveries[0], deliveries[2]])
