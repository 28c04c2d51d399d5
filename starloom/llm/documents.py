"""Shared projection and filtering helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.workspace import stage


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a 64-bit integer and ``text`` as a string."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_sanitized_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return select_texts(docs).withColumn(
        "text", F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    )


def exclude_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``doc_ids`` on ``doc_id``, preserving all columns."""
    excluded_ids = stage(doc_ids.select("doc_id").distinct())
    return join_lookups(
        docs.select("doc_id", row_struct()), {"doc_id": excluded_ids}, "left_anti"
    ).select("row.*")


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")
