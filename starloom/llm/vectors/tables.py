"""Helpers for preparing embedding tables for search."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.randomness import seeded_uniform
from starloom.workspace import SizedTable


def deduplicate_by_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return ``vec_id`` and ``columns`` of the greatest row per id, compared by ``columns``. Null ids are dropped."""
    deduped = (
        vectors.where(F.isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.max(F.struct(*columns)).alias("values"))
    )
    return deduped.select(F.col("vec_id").cast("long"), "values.*")


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null, non-zero and has only finite components."""
    all_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return F.coalesce(
        all_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )


def resize_embedding(width: int) -> Column:
    """Truncate or zero-pad ``embedding`` to ``width`` dimensions."""
    return F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), width)), 1, width
    ).alias("embedding")


def collect_sample(vectors: SizedTable, size: int, seed: int, salt: str) -> pa.Table:
    """Collect a deterministic sample of at most ``size`` rows to the driver as an Arrow table."""
    random_key = seeded_uniform(seed, salt, "vec_id")
    return (
        vectors.frame.where(random_key * vectors.rows < 1.25 * size)
        .orderBy(random_key, "vec_id")
        .limit(size)
        .toArrow()
    )
