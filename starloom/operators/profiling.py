"""Review counts, averages and top-N lists. Duplicates are counted; null ids and ratings are excluded as group keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.numbering import top_rows
from starloom.schemas import ITEM, SIDES, USER, Side

TOP_LIST_LENGTH = 50


def review_counts(reviews: DataFrame, side: Side) -> DataFrame:
    """Return the ``review_count`` for each id."""
    return (
        reviews.where(F.col(side.id).isNotNull())
        .groupBy(side.id)
        .agg(F.count("*").alias("review_count"))
    )


def review_counts_by_side(reviews: DataFrame) -> DataFrame:
    """Return one row per customer and per product, with only ``side`` and ``review_count``."""
    customers, products = (
        review_counts(reviews, side).select(
            F.lit(side.noun).alias("side"), "review_count"
        )
        for side in SIDES
    )
    return customers.unionByName(products)


def rating_stats(reviews: DataFrame, side: Side) -> DataFrame:
    """Return each id's ``review_count`` and the ``average_rating`` of its rated reviews. Supports streaming input."""
    return (
        reviews.where(F.col(side.id).isNotNull())
        .groupBy(side.id)
        .agg(
            F.count("*").alias("review_count"),
            F.avg("star_rating").alias("average_rating"),
        )
    )


def most_reviewed(
    counts: DataFrame, key_col: str, n: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Rank the ``n`` rows with the highest ``review_count``, breaking ties by ascending ``key_col``."""
    return top_rows(counts, [F.desc("review_count"), key_col], n)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return each star rating's ``review_count`` and its ``share`` of all rated reviews."""
    counts = (
        reviews.where("star_rating IS NOT NULL")
        .groupBy("star_rating")
        .agg(F.count("*").alias("review_count"))
    )
    return counts.withColumn(
        "share", F.col("review_count") / counts.agg(F.sum("review_count")).scalar()
    )


def exploration_report(reviews: DataFrame, n: int = TOP_LIST_LENGTH) -> DataFrame:
    """Report the most active customers, most reviewed products and rating distribution as sections of one table."""
    # An unpartitioned window is safe here: there is only one row per star rating.
    by_frequency = Window.orderBy(F.desc("review_count"), "star_rating")
    sections = {
        ("customer", USER.id): most_reviewed(review_counts(reviews, USER), USER.id, n),
        ("product", ITEM.id): most_reviewed(rating_stats(reviews, ITEM), ITEM.id, n),
        ("stars", "star_rating"): rating_distribution(reviews).withColumn(
            "rank", F.row_number().over(by_frequency)
        ),
    }
    customers, products, ratings = (
        df.withColumns(
            {"section": F.lit(section), "subject": F.col(subject_col).cast("string")}
        )
        for (section, subject_col), df in sections.items()
    )
    report = customers.unionByName(products, allowMissingColumns=True).unionByName(
        ratings, allowMissingColumns=True
    )
    return report.select(
        "section", "rank", "subject", "review_count", "average_rating", "share"
    )


def review_count_histogram(reviews: DataFrame) -> DataFrame:
    """Count the ids at each review count, and the ids and share of reviews a threshold at that count would retain.

    The windows process one row per distinct count, and ``n`` reviews yield fewer than ``sqrt(2n)`` distinct counts.
    """
    histogram = (
        review_counts_by_side(reviews)
        .groupBy("side", "review_count")
        .agg(F.count("*").alias("n_ids"))
    )
    side_window = Window.partitionBy("side")
    cumulative_window = side_window.orderBy(F.desc("review_count"))
    n_reviews = F.sum(F.col("review_count") * F.col("n_ids"))
    return histogram.select(
        "*",
        F.sum("n_ids").over(cumulative_window).alias("n_ids_at_least"),
        (n_reviews.over(cumulative_window) / n_reviews.over(side_window)).alias(
            "review_share_at_least"
        ),
    )


def rollup_by_parent(reviews: DataFrame) -> DataFrame:
    """Return each parent product's variant count, review count, average rating and most reviewed variant."""
    variants = (
        reviews.where("product_parent IS NOT NULL")
        .groupBy("product_parent", "product_id")
        .agg(
            F.count("*").alias("n"),
            F.count("star_rating").alias("n_rated"),
            F.sum("star_rating").alias("stars"),
        )
    )
    sort_key = F.when(
        F.col("product_id").isNotNull(), F.struct(-F.col("n"), "product_id")
    )
    return variants.groupBy("product_parent").agg(
        F.count("product_id").alias("n_variants"),
        F.sum("n").alias("review_count"),
        F.try_divide(F.sum("stars"), F.sum("n_rated")).alias("average_rating"),
        F.min(sort_key)["product_id"].alias("top_product_id"),
    )
