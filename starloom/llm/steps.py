"""Helpers for running an operator as a series of materialized steps and cleaning up intermediate data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.session import session_settings
from starloom.settings import SHUFFLE_PARTITIONS
from starloom.workspace import (
    SizedTable,
    new_folder_path,
    temporary_tables,
    write_table,
)

_STEP_SETTINGS = {
    # Each step writes a table to the shared folder, so its shuffle files can be deleted once it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process texts in small slices, so larger Arrow batches would only use more memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], **totals: Column
) -> SizedTable:
    """Write the result of ``compute`` to the shared folder and delete the intermediate tables it staged."""
    path = new_folder_path(spark, "result")
    with temporary_tables(spark), session_settings(spark, _STEP_SETTINGS):
        return write_table(compute(), path, **totals)


def repartition_for_compute(df: DataFrame, n_tasks: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE does not over-coalesce compute-heavy work."""
    return df.repartition(
        max(math.ceil(n_tasks), SHUFFLE_PARTITIONS.of(df.sparkSession)), *keys
    )
