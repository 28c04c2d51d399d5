"""Readers for the Parquet tables in a data directory, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RATING_COLUMNS, SIDES, TABLE_SCHEMAS, Side
from starloom.workspace import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``row_id``, the customer and product IDs, the rating and any ``extra_columns`` from the reviews table."""
    return read_table(spark, data_dir, "reviews").select(
        "row_id", *RATING_COLUMNS, *extra_columns
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review feed's ratings, deduplicated to one row per ``delivery_id``. Redeliveries are exact duplicates."""
    return (
        read_table(spark, data_dir, "review_feed")
        .select("delivery_id", *RATING_COLUMNS)
        .distinct()
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests, deduplicated by ``request_id``. Retries are exact duplicates."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "scoring_requests"), "request_id"
    ).dropDuplicates(["request_id"])


def read_saved_dictionaries(
    spark: SparkSession, data_dir: str
) -> dict[Side, DataFrame]:
    return {side: read_table(spark, data_dir, f"saved_{side.noun}s") for side in SIDES}
