"""The latest version of every review, maintained by upserts from the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.schemas import REVIEW_SCHEMA, REVIEW_FIELDS
from starloom.session import run_concurrently
from starloom.sources.versions import AppendTable, UpsertTable
from starloom.workspace import checkpoint

# Historical rows have a null arrived_at and use row_id as sequence_no. Feed rows use delivery_id.
_VERSION_SCHEMA = f"{REVIEW_SCHEMA}, arrived_at timestamp_ntz, sequence_no bigint"


class ReviewStore:
    """A table with one row per ``review_id``, whose ``outcome`` records whether the feed inserted or updated it.

    A merge writes only changed reviews. Rows without a ``review_id`` cannot be matched and are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._reviews = UpsertTable(
            spark,
            f"{folder}/reviews",
            f"{_VERSION_SCHEMA}, outcome string",
            "review_id",
        )
        self._set_aside = AppendTable(
            spark, f"{folder}/without_review_id", _VERSION_SCHEMA
        )

    def load_history(self, history: DataFrame) -> None:
        """Initialize the store with the last loaded row of each review. No-op if it is already initialized."""
        if self._reviews.next_step():
            return
        keyed_rows = history.where("review_id IS NOT NULL")
        load_stats = keyed_rows.groupBy("review_id").agg(
            F.count("*").alias("n_loads"), F.max("row_id").alias("last_row_id")
        )
        version_exprs = (
            *REVIEW_FIELDS,
            "cast(NULL AS timestamp_ntz) AS arrived_at",
            "row_id AS sequence_no",
        )
        duplicate_ids, _ = run_concurrently(
            self._spark,
            lambda: checkpoint(load_stats.where("n_loads > 1")),
            lambda: self._set_aside.append(
                history.where("review_id IS NULL").selectExpr(*version_exprs), step=0
            ),
        )
        # As long as there are few duplicates, their ids are broadcast and no review text is shuffled.
        latest = join_lookups(keyed_rows, {"review_id": duplicate_ids}, "left").where(
            "row_id = coalesce(last_row_id, row_id)"
        )
        self._reviews.replace(
            latest.selectExpr(*version_exprs, "'unchanged' AS outcome"), step=0
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed rows that are newer than the stored version. This operation is idempotent."""
        versions = feed.selectExpr(
            *REVIEW_FIELDS, "arrived_at", "delivery_id AS sequence_no"
        )
        matched = self.reviews().join(
            feed.select("review_id").distinct(), "review_id", "left_semi"
        )
        stored = matched.select(
            "review_id", _recency_key().alias("stored_recency"), "outcome"
        )
        changes = (
            _get_latest_versions(versions)
            .join(stored, "review_id", "left")
            .where(
                F.col("stored_recency").isNull()
                | (_recency_key() > F.col("stored_recency"))
            )
            .withColumn(
                "outcome",
                F.expr(
                    "if(outcome IS NULL OR outcome = 'inserted', 'inserted', 'updated')"
                ),
            )
        )
        # Write quarantined rows first, in a separate step, so that no rows are lost if the merge fails partway.
        self._set_aside.append(versions.where("review_id IS NULL").distinct())
        self._reviews.upsert(changes, self._reviews.next_step())

    def reviews(self) -> DataFrame:
        return self._reviews.read()

    def set_aside(self) -> DataFrame:
        return self._set_aside.read().distinct()


def _recency_key() -> Column:
    return F.struct("arrived_at", "sequence_no")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each review.

    Spark keeps one row per review in each partition before the shuffle, so frequently edited reviews cause no skew.
    """
    row_num = F.row_number().over(
        Window.partitionBy("review_id").orderBy(
            F.desc("arrived_at"), F.desc("sequence_no")
        )
    )
    return (
        versions.where("review_id IS NOT NULL")
        .withColumn("age", row_num)
        .where("age = 1")
        .drop("age")
    )
