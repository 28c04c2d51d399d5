"""Streaming ingestion of raw review files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.review_lines import parse_reviews
from starloom.schemas import REVIEW_SCHEMA, REVIEW_FIELDS
from starloom.sources.review_files import stream_lines
from starloom.streaming.running import AVAILABLE_NOW_TRIGGER, Trigger, start


class FileIngest:
    """Appends the parsed reviews from each file to a Parquet table, exactly once. Files must arrive atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def start(
        self,
        landing_dir: str,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        reviews = parse_reviews(
            stream_lines(self._spark, landing_dir, max_files_per_batch)
        )
        writer = reviews.select("file_name", *REVIEW_FIELDS).writeStream.format(
            "parquet"
        )
        return start(
            writer.option("path", f"{self._folder}/reviews"),
            f"{self._folder}/state",
            trigger,
            self._spark,
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"file_name string, {REVIEW_SCHEMA}").parquet(
            f"{self._folder}/reviews"
        )
