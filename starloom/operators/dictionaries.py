"""Dictionaries that map raw ids to dense row indexes in the embedding tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.operators.numbering import top_rows, with_position
from starloom.operators.profiling import review_counts
from starloom.schemas import USER, Side
from starloom.workspace import SizedTable, checkpoint


def build_dictionary(reviews: DataFrame, side: Side) -> SizedTable:
    """Index the ids in ``reviews`` from 0 by descending review count, breaking ties by ascending id."""
    return _index_by_count(review_counts(reviews, side), side, start=0)


def extend_dictionary(
    existing_df: DataFrame, reviews: DataFrame, side: Side
) -> SizedTable:
    """Append ids missing from ``existing_df``, flagged ``is_new``. Existing ids keep their indexes, even if unused."""
    max_index = existing_df.agg(F.max(side.idx)).first()[0]
    new_id_counts = review_counts(reviews, side).join(existing_df, side.id, "left_anti")
    new_df = _index_by_count(
        new_id_counts, side, start=0 if max_index is None else max_index + 1
    ).frame
    return checkpoint(
        existing_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.withColumn("is_new", F.lit(True))
        )
    )


def encode_ids(
    df: DataFrame, dictionaries: Mapping[Side, SizedTable], how: str = "inner"
) -> DataFrame:
    """Add ``user_idx`` and ``item_idx``. With ``how='left'``, rows with unknown ids are kept with a null index."""
    return join_lookups(
        df,
        {
            side.id: table.select(side.id, side.idx)
            for side, table in dictionaries.items()
        },
        how,
    )


def find_customer_by_index(reviews: DataFrame, user_idx: int) -> int | None:
    """Return the customer id that :func:`build_dictionary` would map to a small index, without indexing all ids."""
    return find_customer_from_counts(review_counts(reviews, USER), user_idx)


def find_customer_from_counts(counts: DataFrame, user_idx: int) -> int | None:
    """Like :func:`find_customer_by_index`, but use a precomputed ``review_count`` per customer."""
    top_customers = top_rows(counts, [F.desc("review_count"), USER.id], user_idx + 1)
    row = top_customers.where(F.col("rank") == user_idx + 1).first()
    return row and row[USER.id]


def _index_by_count(counts: DataFrame, side: Side, start: int) -> SizedTable:
    return with_position(
        counts, [F.desc("review_count"), side.id], side.idx, start
    ).select(side.id, side.idx)
