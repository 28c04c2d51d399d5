"""Intermediate results. They go to the folder named by ``spark.checkpoint.dir``, so they outlive any executor."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starloom.session import session_settings
from starloom.sources.files import OwnedFolder, total_bytes

_ROW_OVERHEAD_BYTES = 32
_SPREAD_BYTES_PER_CORE = 8 * 2**20
_SCRATCH_ROOT = "starloom.scratchRoot"
_root_lock = threading.Lock()


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with size statistics, used to decide whether to broadcast it in a join."""

    frame: DataFrame
    rows: int
    n_bytes: int
    widest_row: int
    totals: Mapping[str, Any]

    def select(self, *columns: str | Column) -> SizedTable:
        """Select or rename columns. ``n_bytes`` is retained as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column, rows: int) -> SizedTable:
        """Filter by ``condition``. ``rows`` is the precomputed number of matching rows."""
        n_bytes = min(self.n_bytes, rows * self.widest_row)
        return replace(
            self,
            frame=self.frame.where(condition),
            rows=rows,
            n_bytes=n_bytes,
            totals={},
        )


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            root = tempfile.mkdtemp(prefix="starloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return new_scratch_folder(spark, prefix).path


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Like :func:`new_folder_path`, but return a handle so the caller can delete the directory when done."""
    return OwnedFolder(spark, _get_scratch_root(spark), prefix)


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_folder_path`, for a table that must outlive the enclosing :func:`temporary_tables` block."""
    return OwnedFolder(spark, f"{get_shared_root(spark)}/starloom", prefix).path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Scope :func:`new_folder_path` to a dedicated scratch directory that is deleted when the block exits."""
    sc = spark.sparkContext
    previous_root = sc.getLocalProperty(_SCRATCH_ROOT)
    scratch_dir = new_scratch_folder(spark, "job")
    sc.setLocalProperty(_SCRATCH_ROOT, scratch_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_ROOT, previous_root)
        scratch_dir.discard()


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup for steps that materialize their output. The files otherwise accumulate on executors."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint(frame: DataFrame, **totals: Column) -> SizedTable:
    """Materialize ``frame`` and truncate its lineage, computing its size and the ``totals`` aggregates in the same pass."""
    get_shared_root(frame.sparkSession)
    observation = Observation()
    return _measured(
        frame.observe(observation, *_size_aggregates(frame, totals)).checkpoint(),
        observation.get,
    )


def stage(frame: DataFrame, **totals: Column) -> SizedTable:
    """Like :func:`checkpoint`, but write Parquet. Intended for review tables, which benefit from column pruning."""
    return write_table(frame, new_folder_path(frame.sparkSession, "staged"), **totals)


def write_table(frame: DataFrame, path: str, **totals: Column) -> SizedTable:
    """Write Parquet to a new directory and collect size statistics in the same pass."""
    observation = Observation()
    frame.observe(observation, *_size_aggregates(frame, totals)).write.parquet(path)
    return _measured(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def measure_table(frame: DataFrame, **totals: Column) -> SizedTable:
    """Compute size statistics for a table that is already materialized."""
    return _measured(
        frame, frame.agg(*_size_aggregates(frame, totals)).first().asDict()
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if its files are too few and too small to use all cores. Call before expensive per-row work."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < cores
        and total_bytes(spark, files) < cores * _SPREAD_BYTES_PER_CORE
    )
    return df.repartition(cores, *keys) if is_small else df


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_SCRATCH_ROOT)
        or f"{get_shared_root(spark)}/starloom"
    )


def _size_aggregates(frame: DataFrame, totals: Mapping[str, Column]) -> list[Column]:
    field_bytes = (
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    row_bytes = " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_bytes])
    return [
        F.expr("count(1) AS rows"),
        F.expr(f"sum({row_bytes}) AS n_bytes"),
        F.expr(f"max({row_bytes}) AS widest_row"),
        *(aggregate.alias(name) for name, aggregate in totals.items()),
    ]


def _measured(frame: DataFrame, values: dict[str, Any]) -> SizedTable:
    return SizedTable(
        frame,
        values.pop("rows"),
        values.pop("n_bytes") or 0,
        values.pop("widest_row") or 0,
        values,
    )


def _byte_size_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"16 + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(kind, ArrayType):
        return f"16 + coalesce(aggregate({expr}, 0L, (total, x) -> total + {_byte_size_sql('x', kind.elementType)}), 0)"
    return "8"
