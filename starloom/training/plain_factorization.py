"""Matrix factorization with alternating least squares (ALS), used as a baseline for the neural model."""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import unrolled_dot
from starloom.operators.joins import join_lookups
from starloom.operators.least_squares import fit_ridge_by_id
from starloom.schemas import ITEM, SIDES, USER, Side
from starloom.session import run_for_both_sides, create_small_df
from starloom.workspace import SizedTable, checkpoint, stage

_MAX_ALS_ID = 2**31 - 1

# ALS exchanges a message between every user block and item block, so each pair should contain enough ratings.
_ROWS_PER_BLOCK_PAIR = 2500

# Each iteration shuffles a vector to every block that uses it, so past this count, fill blocks before adding more.
_TARGET_BLOCKS = 8
_MAX_ROWS_PER_BLOCK = 10_000_000


def factorize_and_predict(
    examples: DataFrame,
    width: int = 64,
    iterations: int = 5,
    regularization: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Fit one factor vector per id on the 'train' split, and add the dot product to every row as ``prediction``.

    Rows with an id not seen in training fall back to the mean training rating.
    """
    spark = examples.sparkSession
    train = stage(
        examples.where("split = 'train'").select(
            "example_id", "user_idx", "item_idx", "rating"
        ),
        mean=F.avg("rating"),
        **{side.idx: F.max(side.idx) for side in SIDES},
    )
    if not train.rows:
        return examples.withColumn("prediction", F.lit(0.0))

    n_blocks = get_num_blocks(train.rows)
    salters = run_for_both_sides(
        spark, lambda side: _HotKeySalter(train, side, train.rows // n_blocks)
    )
    als = ALS(
        rank=width,
        maxIter=iterations,
        regParam=regularization,
        seed=seed,
        userCol=USER.idx,
        itemCol=ITEM.idx,
    )
    model = als.setNumBlocks(n_blocks).fit(
        salters[ITEM].split(salters[USER].split(train.frame))
    )

    factors = {USER: model.userFactors, ITEM: model.itemFactors}
    vectors = run_for_both_sides(
        spark, lambda side: checkpoint(_as_vectors(factors[side], side))
    )
    for side, other_side in ((ITEM, USER), (USER, ITEM)):
        vectors[side] = salters[side].refit(
            vectors[side], other_side, vectors[other_side], width, regularization
        )
    with_vectors = join_lookups(
        examples, {side.idx: vectors[side] for side in SIDES}, "left"
    )
    prediction = F.coalesce(
        unrolled_dot("user_vector", "item_vector", width), F.lit(train.totals["mean"])
    )
    return with_vectors.select(*examples.columns, prediction.alias("prediction"))


def get_num_blocks(n_ratings: int) -> int:
    """Return the number of ALS blocks to use for each side."""
    preferred_blocks = min(math.sqrt(n_ratings / _ROWS_PER_BLOCK_PAIR), _TARGET_BLOCKS)
    return math.ceil(max(preferred_blocks, n_ratings / _MAX_ROWS_PER_BLOCK))


def _as_vectors(factors: DataFrame, side: Side) -> DataFrame:
    return factors.selectExpr(
        f"bigint(id) AS {side.idx}",
        f"CAST(features AS array<double>) AS {side.name}_vector",
    )


class _HotKeySalter:
    """Salts hot keys across synthetic ids during training, because ALS processes all ratings for an id in one task.

    ``max_ratings`` is at least the average row count per block, so there are at most two synthetic ids per block.
    """

    def __init__(self, train: SizedTable, side: Side, max_ratings: int):
        self.side = side
        self.spark = train.frame.sparkSession
        self.ratings = train.frame
        self.first = next_idx = train.totals[side.idx] + 1
        self.ranges = []
        for idx, count in sorted(
            train.frame.groupBy(side.idx)
            .count()
            .where(F.col("count") > max_ratings)
            .collect()
        ):
            self.ranges.append((idx, next_idx, -(-count // max_ratings)))
            next_idx += self.ranges[-1][-1]
        if next_idx > _MAX_ALS_ID:
            raise ValueError(f"ALS takes at most {_MAX_ALS_ID} {side.noun}s.")

    def split(self, ratings: DataFrame) -> DataFrame:
        if not self.ranges:
            return ratings
        salted_idx = F.expr(
            f"coalesce(start + nullif(pmod(xxhash64(example_id), size), 0), {self.side.idx})"
        )
        with_ranges = ratings.join(self._table(), self.side.idx, "left")
        return with_ranges.withColumn(self.side.idx, salted_idx).select(
            *ratings.columns
        )

    def refit(
        self,
        vectors: SizedTable,
        other_side: Side,
        other_vectors: SizedTable,
        width: int,
        regularization: float,
    ) -> SizedTable:
        """Refit each hot key's vector by least squares over all its ratings, as ALS does for unsalted keys."""
        if not self.ranges:
            return vectors
        idx_col, hot_ids = self.side.idx, self._table()
        hot_ratings = join_lookups(
            self.ratings.join(hot_ids, idx_col, "left_semi"),
            {other_side.idx: other_vectors},
        )
        examples = hot_ratings.select(
            idx_col, "example_id", f"{other_side.name}_vector", "rating"
        )
        refitted = fit_ridge_by_id(
            examples.toDF("id", "row_key", "features", "target"),
            width,
            regularization * F.col("n_rows"),
        )
        unsalted = vectors.frame.where(F.col(idx_col) < self.first).join(
            hot_ids, idx_col, "left_anti"
        )
        return checkpoint(unsalted.union(refitted.select("id", "solution")))

    def _table(self) -> DataFrame:
        return F.broadcast(
            create_small_df(
                self.spark,
                self.ranges,
                f"{self.side.idx} bigint, start bigint, size bigint",
            )
        )
