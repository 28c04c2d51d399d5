"""Long-tail filtering for an unbounded review stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.joins import join_lookups, filter_by_keys
from starloom.operators.long_tail import FOR_CATALOG, Thresholds
from starloom.operators.profiling import review_counts
from starloom.schemas import SIDES, Side
from starloom.session import run_for_both_sides, run_concurrently
from starloom.sources.versions import AppendTable, KeyedLog
from starloom.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    DELIVERY_SCHEMA,
    Trigger,
    deduplicate_deliveries,
    start_foreach_batch,
)
from starloom.workspace import SizedTable, checkpoint, stage


class LongTailFilter:
    """Emits each delivery exactly once, as soon as its customer and product both reach their review count thresholds.

    Pending deliveries are buffered first by customer and then by product, in separate tables. Counts only increase, so
    an id crosses its threshold in a single batch, and only that batch looks up its buffered deliveries. Writes are
    append-only and sorted by id, and small files are compacted every ``merge_steps`` steps. Step 0 stores the
    historical counts, and batch ``n`` is step ``n + 1``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = FOR_CATALOG,
        merge_steps: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._thresholds = thresholds
        self._counts, self._held = {}, {}
        for side in SIDES:
            counts_schema = (
                f"{side.id} {side.id_type}, review_count bigint, step bigint"
            )
            self._counts[side] = KeyedLog(
                spark,
                f"{folder}/{side.noun}_counts",
                counts_schema,
                side.id,
                merge_steps,
            )
            self._held[side] = KeyedLog(
                spark,
                f"{folder}/held/{side.noun}",
                DELIVERY_SCHEMA,
                side.id,
                merge_steps,
            )
        self._passed = AppendTable(spark, f"{folder}/passed", DELIVERY_SCHEMA)

    def start(
        self,
        history: DataFrame,
        feed: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Counts are initialized from ``history`` on the first run only."""
        run_for_both_sides(
            self._spark,
            lambda side: self._add_counts(review_counts(history, side), side, step=0),
        )
        return start_foreach_batch(
            deduplicate_deliveries(feed), self._admit, f"{self._folder}/state", trigger
        )

    def read(self) -> DataFrame:
        """Read the deliveries emitted so far."""
        return self._passed.read()

    def _admit(self, deliveries: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        for table in (*self._counts.values(), *self._held.values()):
            table.merge_before(step)
        newly_eligible = run_for_both_sides(
            self._spark, lambda side: self._count(deliveries, side, step)
        )
        candidates = deliveries.dropna(subset=[side.id for side in SIDES])
        for side in SIDES:
            candidates = self._through_gate(
                candidates, side, newly_eligible[side], step
            )
        self._passed.append(candidates, step)

    def _count(self, deliveries: DataFrame, side: Side, step: int) -> SizedTable:
        """Update the review counts and return the ids that reach their threshold in this batch.

        Ids that are already eligible are no longer counted, so an id never has more count rows than its threshold.
        """
        batch_counts = checkpoint(review_counts(deliveries, side))
        threshold = self._thresholds.of(side)
        prior_counts = filter_by_keys(
            self._counts[side].read().where(F.col("step") < step), side.id, batch_counts
        )
        prior_totals = prior_counts.groupBy(side.id).agg(
            F.sum("review_count").alias("before")
        )
        pending = (
            batch_counts.frame.join(prior_totals, side.id, "left")
            .fillna(0, "before")
            .where(F.col("before") < threshold)
        )
        reaches_threshold = F.col("before") + F.col("review_count") >= threshold
        pending = checkpoint(pending, n_crossing=F.count_if(reaches_threshold))
        self._add_counts(pending.frame, side, step)
        return pending.where(reaches_threshold, pending.totals["n_crossing"])

    def _through_gate(
        self, incoming: DataFrame, side: Side, newly_eligible: SizedTable, step: int
    ) -> DataFrame:
        """Buffer deliveries whose id is below the threshold. Return the rest, plus those released from the buffer."""
        ids = checkpoint(incoming.select(side.id).distinct())
        totals = (
            filter_by_keys(self._counts[side].read(), side.id, ids)
            .groupBy(side.id)
            .sum("review_count")
        )
        eligible = {
            side.id: checkpoint(
                totals.where(F.col("sum(review_count)") >= self._thresholds.of(side))
            )
        }
        released = filter_by_keys(self._held[side].read(), side.id, newly_eligible)
        _, accepted = run_concurrently(
            self._spark,
            lambda: self._held[side].append(
                join_lookups(incoming, eligible, "left_anti"), step
            ),
            lambda: stage(
                join_lookups(incoming, eligible, "left_semi").unionByName(released)
            ).frame,
        )
        return accepted

    def _add_counts(self, counts: DataFrame, side: Side, step: int) -> None:
        self._counts[side].append(
            counts.selectExpr(side.id, "review_count", f"{step}L AS step"), step
        )
