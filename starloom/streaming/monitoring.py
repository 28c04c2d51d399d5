"""Monitoring tables updated from the review feed: product statistics and daily model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.losses import squared_error
from starloom.model.towers import RatingModel
from starloom.operators.profiling import rating_stats
from starloom.schemas import ITEM
from starloom.sources.versions import UpsertTable
from starloom.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_deliveries,
    start_foreach_batch,
)


class ProductStats:
    """Maintains the review count and average rating per product. Each batch upserts only the affected products."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "product_id string, review_count bigint, average_rating double"
        self._folder = folder
        self._table = UpsertTable(spark, f"{folder}/stats", schema, "product_id")

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        updated_stats = rating_stats(deduplicate_deliveries(feed), ITEM)
        return start_foreach_batch(
            updated_stats, self._table.upsert, f"{self._folder}/state", trigger
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DailyError:
    """Tracks model coverage and error by review date. Late-arriving reviews update the date they were written on."""

    _SUMS = "n_scored", "n_unknown", "squared_error"

    def __init__(self, model: RatingModel, folder: str):
        schema = (
            "review_date date, n_scored bigint, n_unknown bigint, squared_error double"
        )
        self._model, self._folder = model, folder
        self._table = UpsertTable(model.spark, f"{folder}/days", schema, "review_date")

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        deliveries = deduplicate_deliveries(
            feed.where("star_rating IS NOT NULL AND review_date IS NOT NULL"),
            "review_date",
        )
        return start_foreach_batch(
            deliveries, self._add, f"{self._folder}/state", trigger
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .withColumn("mse", F.try_divide("squared_error", "n_scored"))
            .drop("squared_error")
        )

    def _add(self, deliveries: DataFrame, step: int) -> None:
        scored_by_day = self._model.score_few(deliveries).groupBy("review_date")
        batch_metrics = scored_by_day.agg(
            F.count("prediction").alias("n_scored"),
            F.expr("count_if(prediction IS NULL) AS n_unknown"),
            F.sum(squared_error()).alias("squared_error"),
            F.lit(True).alias("changed"),
        )
        metrics_by_day = batch_metrics.unionByName(
            self._table.read(as_of=step - 1), allowMissingColumns=True
        ).groupBy("review_date")
        totals = metrics_by_day.agg(
            *(F.sum(name).alias(name) for name in self._SUMS),
            F.bool_or("changed").alias("changed"),
        )
        self._table.upsert(totals.where("changed"), step)
