"""Spark session setup for the CLI, and helpers for running jobs in any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import SIDES, Side

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Table sizes are reported through this queue, which must not overflow in stages with very many tasks.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Training and streaming run the same short steps many times. These settings reduce the per-step overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active contexts using each temporary setting, keyed by session ID and setting name.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Its master, resources and ``spark.checkpoint.dir`` come from the cluster's configuration."""
    return (
        SparkSession.builder.appName("starloom")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` the user has not configured, and unset each when the last context using it exits."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def run_for_both_sides(spark: SparkSession, job: Callable[[Side], T]) -> dict[Side, T]:
    """Run ``job`` concurrently for customers and products."""
    return dict(
        zip(SIDES, run_concurrently(spark, *(partial(job, side) for side in SIDES)))
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
