"""Many-to-one joins that handle data skew, where one customer or product accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starloom.session import create_small_df
from starloom.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from starloom.workspace import SizedTable

_HOT_KEY_SAMPLE_ROWS = 50
_MAX_SALTED_KEYS = 1000
_MIN_SALTS = 8
_MAX_SALTS_PER_PARTITION = 8
_MAX_PUSHDOWN_KEYS = 200


def can_broadcast(table: SizedTable) -> bool:
    return table.n_bytes <= BROADCAST_BYTES.of(table.frame.sparkSession)


def join_lookups(
    rows: DataFrame,
    lookups: Mapping[str, SizedTable],
    how: str = "inner",
    bulky: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookups``, which maps each join key to a lookup table that is unique on that key.

    Lookups with a small measured size are broadcast. Larger ones use a shuffle join in which hot keys are salted
    across many partitions. The salt is a row hash, so it is deterministic across retries; ``rows`` should contain
    only the required columns, including one that distinguishes otherwise duplicate rows.

    Columns added by one lookup are shuffled by the next join. For ``bulky`` lookups, such as vectors, the one with the
    fewest keys is joined first and in key order, so that its repeated values are adjacent and compress well.
    """
    shuffle_keys = [key for key, lookup in lookups.items() if not can_broadcast(lookup)]
    if bulky:
        shuffle_keys.sort(key=lambda key: lookups[key].rows)
    hot_keys, joined_df = HotKeys(rows, shuffle_keys), rows
    for key in shuffle_keys:
        in_key_order = bulky and key != shuffle_keys[-1]
        joined_df = hot_keys.join(
            joined_df, lookups[key].frame if in_key_order else lookups[key], key, how
        )
    for key, lookup in lookups.items():
        if key not in shuffle_keys:
            joined_df = joined_df.join(F.broadcast(lookup.frame), key, how)
    return joined_df.select(
        *rows.columns, *(name for name in joined_df.columns if name not in rows.columns)
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join materialized ``rows`` to a lookup table of any size, salting hot keys."""
    return HotKeys(rows, [key]).join(rows, lookup, key)


class HotKeys:
    """The skewed key values of ``rows`` in each of ``columns``, estimated from one sample and reused across joins."""

    def __init__(self, rows: DataFrame, columns: list[str]):
        self._rows = rows
        self._salts = _estimate_salt_counts(rows, columns)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame | SizedTable,
        key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``lookup`` to ``rows``, which may have been filtered or gained columns since it was sampled.

        A ``SizedTable`` lookup gets its join hint after salting, because a hint applies only to the nearest join.
        """
        lookup_df = lookup.frame if isinstance(lookup, SizedTable) else lookup
        if salt_counts := self._salts[key]:
            rows, lookup_df = _with_salts(
                rows, lookup_df, key, salt_counts, _row_hash(self._rows)
            )
        if isinstance(lookup, SizedTable):
            lookup_df = with_shuffle_join_hint(replace(lookup, frame=lookup_df))
        return (
            rows.join(lookup_df, [key, "_salt"], how).drop("_salt")
            if salt_counts
            else rows.join(lookup_df, key, how)
        )


def filter_by_keys(df: DataFrame, key: str, keys: SizedTable) -> DataFrame:
    """Filter a large stored table to rows whose ``key`` is in the distinct ``keys``, avoiding a shuffle if possible.

    A small key set is pushed down as a predicate, so Parquet can skip most of a table sorted by that key. Larger sets
    are broadcast, falling back to a shuffle join only above the broadcast threshold.
    """
    if keys.rows <= _MAX_PUSHDOWN_KEYS:
        return df.where(F.col(key).isin([row[key] for row in keys.frame.collect()]))
    return join_lookups(df, {key: keys.select(key)}, "left_semi")


def with_shuffle_join_hint(lookup: SizedTable) -> DataFrame:
    """Add a shuffle hash join hint to avoid a sort, but only if the lookup's size per partition is small."""
    spark = lookup.frame.sparkSession
    fits_in_memory = lookup.n_bytes / SHUFFLE_PARTITIONS.of(
        spark
    ) <= BROADCAST_BYTES.of(spark)
    return lookup.frame.hint("shuffle_hash") if fits_in_memory else lookup.frame


def _estimate_salt_counts(
    rows: DataFrame, columns: list[str]
) -> dict[str, dict[Any, int]]:
    """Return each column's hot keys, with salt counts proportional to their estimated row counts.

    The estimates come from a single sample, which affects the join plan but never the result. Keys beyond the limit
    each account for under 0.1% of the rows and are left to Spark's adaptive skew join.
    """
    if not columns:
        return {}
    hot_key_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_key_threshold)
    grouped_sample = (
        rows.select(*columns)
        .sample(fraction, seed=0)
        .groupingSets([[name] for name in columns], *columns)
    )
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    hot_key_counts = (
        grouped_sample.agg(
            grouping_column.alias("_column"), F.count("*").alias("_rows")
        )
        .where(F.col("_rows") >= hot_key_threshold * fraction)
        .orderBy(F.desc("_rows"))
        .take(_MAX_SALTED_KEYS * len(columns))
    )
    salt_counts: dict[str, dict[Any, int]] = {name: {} for name in columns}
    max_salts = _MAX_SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.of(rows.sparkSession)
    for row in hot_key_counts:
        column = row["_column"]
        estimated_rows = row["_rows"] / fraction
        salt_counts[column][row[column]] = min(
            math.ceil(_MIN_SALTS * estimated_rows / hot_key_threshold), max_salts
        )
    return salt_counts


def _row_hash(rows: DataFrame) -> Column:
    return F.xxhash64(
        *(
            field.name
            for field in rows.schema
            if isinstance(field.dataType, (NumericType, StringType))
        )
    )


def _with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_counts: Mapping[Any, int],
    row_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one of its key's salts, and replicate each lookup row once per salt."""
    schema = f"_hot_key {rows.schema[key].dataType.simpleString()}, _salts bigint"

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hot_keys_df = F.broadcast(
            create_small_df(rows.sparkSession, list(salt_counts.items()), schema)
        )
        joined_df = df.join(
            hot_keys_df, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(row_hash, n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return with_salt(rows, row_salt), with_salt(lookup, exploded_salts)
