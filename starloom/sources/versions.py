"""Versioned output directories.

A version is committed once its success marker exists. A rerun therefore replaces a table without deleting anything,
readers never see partial writes, and a retried step can detect that its version is already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.files import SUCCESS_MARKER, OwnedFolder, find, mark_complete
from starloom.workspace import SizedTable, measure_table, write_table


class VersionStore:
    """Manages the versions in ``folder``, each stored in a subdirectory such as ``v000003-1f0c9a77b2e4``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._made: dict[int, OwnedFolder] = {}

    def paths(self, version: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths, oldest first, optionally filtered to a single ``version``."""
        pattern = "v[0-9]*-*" if version is None else f"v{version:06d}-*"
        dir_names = (
            match.split("/")[0]
            for match in find(self.spark, self.folder, f"{pattern}/{SUCCESS_MARKER}")
        )
        return dict(
            sorted(
                (int(name[1:].split("-")[0]), f"{self.folder}/{name}")
                for name in dir_names
            )
        )

    def path(self, version: int) -> str:
        return self.paths(version)[version]

    def latest(self) -> tuple[int, str]:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no complete version.")
        return paths.popitem()

    def add(self, write_fn: Callable[[str], object], version: int | None = None) -> str:
        """Write ``version`` (default: the next one) with ``write_fn`` unless it already exists, and return its path."""
        paths = self.paths(version)
        if version is None:
            version = max(paths, default=-1) + 1
        if version in paths:
            return paths[version]
        self._made[version] = version_dir = OwnedFolder(
            self.spark, self.folder, f"v{version:06d}"
        )
        write_fn(version_dir.path)
        mark_complete(self.spark, version_dir.path)
        return version_dir.path

    def add_table(self, df: DataFrame, version: int, **totals: Column) -> SizedTable:
        """Write ``df`` as ``version`` unless it already exists, and return the stored table with its ``totals``."""
        written: list[SizedTable] = []
        path = self.add(
            lambda path: written.append(write_table(df, path, **totals)), version
        )
        return (
            written[0]
            if written
            else measure_table(
                self.spark.read.schema(df.schema).parquet(path), **totals
            )
        )

    def discard_own(self, before: int, since: int = 0) -> None:
        """Delete the versions in ``[since, before)`` written by this instance. Versions from other runs are retained."""
        for version in [version for version in self._made if since <= version < before]:
            self._made.pop(version).discard()


def publish(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new version of the table in ``folder`` and return a DataFrame that reads that version."""
    spark = df.sparkSession
    path = VersionStore(spark, folder).add(
        lambda path: df.write.parquet(path, partitionBy=list(partition_by) or None)
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a table written by :func:`publish`."""
    return spark.read.parquet(VersionStore(spark, folder).latest()[1])


class AppendTable:
    """An append-only table with one version per step. Appends are idempotent for a given step."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._versions = VersionStore(spark, folder)
        self._schema = schema

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        self._versions.add(rows.write.parquet, step)

    def read(self) -> DataFrame:
        return self._versions.spark.read.schema(self._schema).parquet(
            *self._versions.paths().values()
        )


class KeyedLog:
    """Like :class:`AppendTable`, with tiered compaction for lookups by ``key`` from a long-running stream.

    Every ``fan_in`` steps are compacted into one segment sorted by key, every ``fan_in`` segments into a larger one,
    and so on. After n steps, a lookup opens O(log n) segments and each row has been rewritten O(log n) times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str, fan_in: int = 16
    ):
        if fan_in < 2:
            raise ValueError("A merge takes at least two steps.")
        self._spark = spark
        self._schema = schema
        self._key = key
        self._fan_in = fan_in
        self._steps = VersionStore(spark, folder)
        self._merged = VersionStore(spark, f"{folder}/merged")

    def append(self, rows: DataFrame, step: int) -> None:
        self._steps.add(rows.sortWithinPartitions(self._key).write.parquet, step)

    def read(self, since: int = 0) -> DataFrame:
        """Read all rows from step ``since`` onward. ``since`` must not fall in the middle of a compacted segment."""
        compacted: dict[str, range] = {}
        for end, path in reversed(self._merged.paths().items()):
            if end > since and not any(
                end - 1 in steps for steps in compacted.values()
            ):
                compacted[path] = self._merged_at(end)
        uncompacted = (
            path
            for step, path in self._steps.paths().items()
            if step >= since and not any(step in steps for steps in compacted.values())
        )
        return self._spark.read.schema(self._schema).parquet(*compacted, *uncompacted)

    def merge_before(self, step: int) -> None:
        """Compact earlier steps if compaction is due. Call at the start of each step, with no active readers."""
        if len(merge_range := self._merged_at(step)) > 1:
            self._merged.add(
                lambda path: self.read(since=merge_range.start)
                .orderBy(self._key)
                .write.parquet(path),
                step,
            )
            self._steps.discard_own(before=step, since=merge_range.start)
            self._merged.discard_own(before=step, since=merge_range.start + 1)

    def _merged_at(self, step: int) -> range:
        span = 1
        while step and step % (span * self._fan_in) == 0:
            span *= self._fan_in
        return range(step - span, step)


class UpsertTable:
    """A merge-on-read table with one row per non-null ``key``. Each step writes only its changed rows.

    Reads apply the changes to the latest full snapshot. A new snapshot is written after ``compact_after`` steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        compact_after: int = 20,
    ):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._compact_after = compact_after
        self._columns = StructType.fromDDL(schema).names
        self._copies = VersionStore(spark, f"{folder}/full")
        self._changes = VersionStore(spark, f"{folder}/changes")

    def next_step(self) -> int:
        return max([*self._copies.paths(), *self._changes.paths()], default=-1) + 1

    def replace(self, rows: DataFrame, step: int) -> None:
        self._copies.add(rows.select(*self._columns).write.parquet, step)

    def upsert(self, rows: DataFrame, step: int) -> SizedTable:
        """Write the changed rows for ``step`` unless they are already committed, and return the stored rows."""
        changes = self._changes.add_table(
            rows.select(*self._columns, F.expr(f"{step}L AS _step")), step
        )
        snapshot_step = max(self._copies.paths(), default=-1)
        if step - snapshot_step >= self._compact_after:
            self.replace(self.read(as_of=step), step)
            # Retain the previous snapshot and its changes for active readers and for retries of this step.
            self._copies.discard_own(before=snapshot_step)
            self._changes.discard_own(before=snapshot_step)
        return changes.select(*self._columns)

    def read(self, as_of: float = float("inf")) -> DataFrame:
        """Read the table as it was after step ``as_of``."""
        snapshots = [
            (step, path) for step, path in self._copies.paths().items() if step <= as_of
        ][-1:]
        snapshot_step = snapshots[0][0] if snapshots else -1
        snapshot = self._spark.read.schema(self._schema).parquet(
            *(path for _, path in snapshots)
        )
        change_paths = [
            path
            for step, path in self._changes.paths().items()
            if snapshot_step < step <= as_of
        ]
        if not change_paths:
            return snapshot
        changes = self._spark.read.schema(f"{self._schema}, _step bigint").parquet(
            *change_paths
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(F.desc("_step"))
        )
        latest = (
            changes.withColumn("_age", recency_rank).where("_age = 1")
            if len(change_paths) > 1
            else changes
        )
        unchanged = snapshot.join(changes.select(self._key), self._key, "left_anti")
        return (
            latest.select(*self._columns).unionByName(unchanged)
            if snapshots
            else latest.select(*self._columns)
        )
