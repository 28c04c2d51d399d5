"""Shared helpers for reading streams, deduplicating them and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.schemas import RATING_COLUMNS, TABLE_SCHEMAS
from starloom.session import session_settings
from starloom.settings import BATCH_BYTES
from starloom.workspace import new_folder_path, temporary_tables

Trigger = Mapping[str, Any]

DELIVERY_SCHEMA = (
    "delivery_id bigint, customer_id bigint, product_id string, star_rating int"
)

# Either process all available data and stop, or run indefinitely.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "1 second"}

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files using the declared schema of ``table_name``. Files are read regardless of age."""
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BATCH_BYTES.of(spark)
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(landing_dir)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``key``. No watermark is used, since rows can arrive arbitrarily late.

    Spark shuffles every duplicate to the task that holds its key's state. A retry storm would overload that task, so
    each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def deduplicate_deliveries(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the feed's rating columns and any ``extra_columns``, deduplicated on ``delivery_id``."""
    return deduplicate_stream(
        feed.select("delivery_id", *RATING_COLUMNS, *extra_columns), "delivery_id"
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger, spark: SparkSession
) -> StreamingQuery:
    with session_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id. After a failure, the same batch and id are replayed.

    Each batch is first materialized in the shared directory. This runs its stateful operators exactly once and commits
    their state, no matter how often ``handler`` reads the batch, and even if it skips an already processed batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            staging_dir = new_folder_path(spark, "batch")
            batch_df.write.parquet(staging_dir)
            handler(spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        trigger,
        spark,
    )
