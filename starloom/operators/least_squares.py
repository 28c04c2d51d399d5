"""Per-id ridge regression that scales to any number of rows per id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.matrices import from_lists, to_lists
from starloom.operators.joins import join_lookups
from starloom.settings import HOT_KEY_ROWS
from starloom.workspace import checkpoint

_MAX_CHUNK_ROWS = 10_000


def fit_ridge_by_id(df: DataFrame, width: int, penalty: Column) -> DataFrame:
    """For each ``id``, fit the ``solution`` that minimises ``penalty * |w|² + sum((target - w · features)²)``.

    ``df`` has a bigint ``id``, a unique ``row_key``, a ``features`` array of ``width`` doubles and a ``target``.
    ``penalty`` may reference ``n_rows``, which is also returned. Each id's rows are hashed into chunks of bounded size,
    and QR decomposition reduces each chunk to an R factor of at most ``width + 1`` rows with the same normal
    equations. Only the R factors are combined, so the chunking does not affect the result.
    """
    chunk_size = min(HOT_KEY_ROWS.of(df.sparkSession), _MAX_CHUNK_ROWS)
    row_counts = checkpoint(df.groupBy("id").agg(F.count("*").alias("n_rows")))
    chunk_id = F.pmod(F.xxhash64("row_key"), F.ceil(F.col("n_rows") / chunk_size))

    def iter_matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (from_lists(stacked.values, width + 1) for stacked in batch["stacked"])

    def factorize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            r_factors = pa.array(
                np.linalg.qr(matrix, mode="r").ravel()
                for matrix in iter_matrices(batch)
            )
            yield batch.select(["id", "n_rows"]).append_column("triangle", r_factors)

    def solve_ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solutions = np.empty((len(batch), width))
            for i, (matrix, reg_param) in enumerate(
                zip(iter_matrices(batch), batch["penalty"].to_numpy())
            ):
                normal_eqs = matrix[:, :-1].T @ matrix
                solutions[i] = np.linalg.solve(
                    normal_eqs[:, :-1] + reg_param * np.eye(width), normal_eqs[:, -1]
                )
            yield batch.select(["id", "n_rows"]).append_column(
                "solution", to_lists(solutions)
            )

    return (
        join_lookups(df, {"id": row_counts})
        .groupBy("id", "n_rows", chunk_id.alias("piece"))
        .agg(
            F.collect_list(F.array_append("features", F.col("target"))).alias("stacked")
        )
        .mapInArrow(
            factorize_chunks, "id bigint, n_rows bigint, triangle array<double>"
        )
        .groupBy("id", "n_rows")
        .agg(F.collect_list("triangle").alias("stacked"))
        .withColumn("penalty", penalty)
        .mapInArrow(solve_ridge, "id bigint, n_rows bigint, solution array<double>")
    )
