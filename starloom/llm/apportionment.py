"""Sainte-Laguë apportionment for many independent groups, implemented with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import with_rank_in_group
from starloom.workspace import checkpoint


def sainte_lague(parties: DataFrame) -> DataFrame:
    """Allocate each house's seats by the highest quotients ``votes / 1``, ``votes / 3``, ``votes / 5`` and so on.

    ``parties`` has one row per non-null (``house``, ``party``) key, with positive ``votes`` and the house's total
    ``house_seats``. Returns ``house``, ``party``, ``votes`` and ``seats``. Ties go to the smaller ``party`` value.

    The method is equivalent to dividing each party's votes by a common divisor and rounding, which changes the total
    by at most half a seat per party. This bounds the divisor, so only the few quotients per party within those bounds
    are generated and ranked, regardless of the number of seats.
    """
    # Checkpoint first: with a single house, Spark would otherwise constant-fold the join key and plan a cross join.
    parties = checkpoint(parties).frame
    house_totals = parties.groupBy("house").agg(
        F.sum("votes").alias("all_votes"), F.count("*").alias("n_parties")
    )
    margin = F.col("n_parties") / 2 + 1
    seat_bounds = checkpoint(
        parties.join(house_totals, "house").withColumns(
            {
                "sure": _rounded_share(F.col("house_seats") - margin),
                "most": _rounded_share(F.col("house_seats") + margin),
            }
        )
    ).frame
    quotients = seat_bounds.withColumn(
        "seat", F.explode(F.sequence("sure", "most"))
    ).select(
        "house",
        "party",
        "votes",
        "sure",
        (F.col("votes") / (2 * F.col("seat") + 1)).alias("quotient"),
    )
    remaining_seats = seat_bounds.groupBy("house").agg(
        (F.max("house_seats") - F.sum("sure")).alias("contested")
    )
    return (
        with_rank_in_group(quotients, "house", [F.desc("quotient"), "party"], "rank")
        .join(remaining_seats, "house")
        .groupBy("house", "party", "votes")
        .agg(
            (F.max("sure") + F.count_if(F.col("rank") <= F.col("contested"))).alias(
                "seats"
            )
        )
    )


def _rounded_share(seats: Column) -> Column:
    return F.floor(
        F.greatest(seats, F.lit(0)) * F.col("votes") / F.col("all_votes") + 0.5
    )
