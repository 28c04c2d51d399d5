"""Training data preparation: long-tail filtering, id encoding and train/test splitting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dictionaries import (
    build_dictionary,
    encode_ids,
    extend_dictionary,
)
from starloom.operators.long_tail import FOR_TRAINING, Thresholds, filter_long_tail
from starloom.operators.splitting import split_label
from starloom.schemas import RATING_COLUMNS, Side
from starloom.session import run_for_both_sides, run_concurrently
from starloom.workspace import SizedTable, stage


@dataclass(frozen=True)
class TrainingData:
    """The reviews that passed the long-tail filter, their id dictionaries, and the rated subset as ``examples``."""

    kept: DataFrame
    dictionaries: Mapping[Side, DataFrame]
    n_ids: Mapping[Side, int]
    examples: DataFrame


def stage_filtered_reviews(reviews: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Apply the long-tail filter and stage the result so that downstream steps do not recompute it."""
    return stage(filter_long_tail(reviews, thresholds).select(*reviews.columns)).frame


def build_id_dictionaries(
    reviews: DataFrame, existing: Mapping[Side, DataFrame] | None = None
) -> dict[Side, SizedTable]:
    """Build customer and product id dictionaries from filtered reviews, extending the ``existing`` ones if given."""
    if existing is None:
        return run_for_both_sides(
            reviews.sparkSession, lambda side: build_dictionary(reviews, side)
        )
    return run_for_both_sides(
        reviews.sparkSession,
        lambda side: extend_dictionary(existing[side], reviews, side),
    )


def prepare_training(
    reviews: DataFrame,
    key_col: str = "row_id",
    thresholds: Thresholds = FOR_TRAINING,
    test_share: float = 0.2,
    seed: int = 0,
    existing: Mapping[Side, DataFrame] | None = None,
) -> TrainingData:
    """Filter, encode and split reviews that are uniquely identified by ``key_col``.

    The dictionaries cover both splits, so every test id has an embedding. Each example has its review's columns plus
    ``example_id``, ``user_idx``, ``item_idx``, ``rating`` and ``split``.
    """
    filtered = stage_filtered_reviews(reviews, thresholds)
    rated = filtered.where("star_rating IS NOT NULL")
    dictionaries, split = run_concurrently(
        filtered.sparkSession,
        lambda: build_id_dictionaries(filtered, existing),
        lambda: split_label(rated, key_col, test_share, seed),
    )
    example_cols = {
        "example_id": F.col(key_col),
        "rating": F.col("star_rating").cast("double"),
        "split": split,
    }
    return TrainingData(
        kept=filtered,
        dictionaries={
            side: table.frame.select(side.id, side.idx)
            for side, table in dictionaries.items()
        },
        n_ids={side: table.rows for side, table in dictionaries.items()},
        examples=encode_ids(rated, dictionaries).withColumns(example_cols),
    )


def prepare_evaluation(
    reviews: DataFrame, thresholds: Thresholds, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return all reviews that pass the long-tail filter, rated or not, with ``user_idx``, ``item_idx`` and ``split``."""
    filtered = stage_filtered_reviews(reviews, thresholds)
    dictionaries, split = run_concurrently(
        filtered.sparkSession,
        lambda: build_id_dictionaries(filtered),
        lambda: split_label(filtered, "row_id", test_share, seed),
    )
    return encode_ids(filtered, dictionaries).withColumn("split", split)


def combine_reviews(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union stored reviews with already deduplicated deliveries, adding ``source``, ``source_id`` and key ``pool_id``."""
    history_rows = history.selectExpr(
        "'reviews' AS source", "row_id AS source_id", *RATING_COLUMNS
    )
    feed_rows = deliveries.selectExpr(
        "'feed' AS source", "delivery_id AS source_id", *RATING_COLUMNS
    )
    return history_rows.unionByName(feed_rows).withColumn(
        "pool_id", F.xxhash64("source", "source_id")
    )
