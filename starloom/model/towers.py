"""The two-tower rating model. Each side looks up an id's embedding and passes it through a dense layer with ReLU.

The output is the id's *tower* vector, and the predicted rating of a user-item pair is the dot product of its two tower
vectors. An id is *known* if it is in the dictionary and its index has an embedding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from starloom.functions.matrices import from_lists, to_lists
from starloom.functions.vectors import dropout, unrolled_dot
from starloom.operators.joins import join_lookups, can_broadcast, filter_by_keys
from starloom.schemas import SIDES, USER, Side
from starloom.session import run_for_both_sides
from starloom.workspace import SizedTable, checkpoint, new_persistent_path, write_table

DEFAULT_DROPOUT = 0.5


@dataclass(frozen=True, eq=False)
class DenseLayer:
    """A dense layer with ``weight`` indexed [output][input]. Its size depends only on model width, not on the data."""

    weight: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        if self.weight.shape != self.bias.shape * 2:
            raise ValueError(
                f"Weights of shape {self.weight.shape} do not fit {len(self.bias)} biases."
            )
        if not (np.isfinite(self.weight).all() and np.isfinite(self.bias).all()):
            raise ValueError("A dense layer holds a number that is not finite.")

    def activate(self, embeddings: DataFrame) -> DataFrame:
        """Apply the layer and ReLU in double precision, replacing the ``vec`` column with ``tower``."""
        weight = self.weight.astype(np.float64)
        bias = self.bias.astype(np.float64)

        def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = from_lists(batch["vec"], len(bias)).astype(np.float64)
                # Multiply per row so equal embeddings give bit-identical outputs. A single matrix product would not.
                outputs = np.matmul(weight, inputs[:, :, None])[:, :, 0] + bias
                yield batch.drop_columns("vec").append_column(
                    "tower", to_lists(np.maximum(outputs, 0))
                )

        schema = StructType(
            [
                *embeddings.drop("vec").schema,
                StructField("tower", ArrayType(DoubleType())),
            ]
        )
        return embeddings.mapInArrow(forward, schema)


@dataclass(frozen=True, eq=False)
class RatingModel:
    """A model with a dictionary (id, index), an embedding table (index, ``vec``) and a dense layer for each side."""

    dictionaries: Mapping[Side, DataFrame]
    embeddings: Mapping[Side, DataFrame]
    layers: Mapping[Side, DenseLayer]
    dropout_p: float = DEFAULT_DROPOUT
    _stored_towers: dict[Side, SizedTable] = field(
        default_factory=dict, init=False, repr=False
    )
    _sorted_towers: dict[Side, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def spark(self) -> SparkSession:
        return self.dictionaries[USER].sparkSession

    @property
    def width(self) -> int:
        return len(self.layers[USER].bias)

    def limited_to(self, side: Side, ids: DataFrame) -> RatingModel:
        """Return a copy of the model with one side's dictionary filtered to ``ids``."""
        dictionary = self.dictionaries[side].join(
            ids.select(side.id).distinct(), side.id
        )
        return replace(self, dictionaries={**self.dictionaries, side: dictionary})

    def known(self, side: Side) -> DataFrame:
        """Return the known ids with their index and embedding."""
        return (
            self.dictionaries[side]
            .join(self.embeddings[side], side.idx)
            .select(side.id, side.idx, "vec")
        )

    def towers(self, side: Side) -> DataFrame:
        """Return the known ids with their index and ``tower`` vector."""
        return self.layers[side].activate(self.known(side))

    def stored_towers(self, side: Side) -> SizedTable:
        """Return :meth:`towers`, checkpointed on first use and reused by later jobs on this model."""
        if side not in self._stored_towers:
            self._stored_towers[side] = checkpoint(self.towers(side))
        return self._stored_towers[side]

    def prepare_scoring(self) -> dict[Side, SizedTable]:
        """Eagerly checkpoint the tower vectors of both sides."""
        return run_for_both_sides(self.spark, self.stored_towers)

    def score(self, pairs: DataFrame, keep_unknown: bool = True) -> DataFrame:
        """Add an unclipped ``prediction`` for each pair, which is null if either id is unknown."""
        joined_df = self._with_towers(
            pairs, self.prepare_scoring(), "left" if keep_unknown else "inner"
        )
        return joined_df.select(*pairs.columns, self._dot("tower").alias("prediction"))

    def score_few(self, pairs: DataFrame) -> DataFrame:
        """Score far fewer pairs than the model has ids, such as a streaming micro-batch.

        Equivalent to :meth:`score`, but large tower tables are filtered to the required ids before the join.
        """
        towers = run_for_both_sides(
            self.spark, lambda side: self._towers_for(pairs, side)
        )
        return self._with_towers(pairs, towers, "left").select(
            *pairs.columns, self._dot("tower").alias("prediction")
        )

    def score_with_dropout(
        self, pairs: DataFrame, key: str, seed: int = 0
    ) -> DataFrame:
        """Run the training-mode forward pass on the known pairs, with separate dropout masks per ``key`` value.

        Adds the regular score as ``clean_score``, both tower vectors after dropout, and their dot product as
        ``dropped_score``.
        """
        dropout_cols = (
            dropout(
                f"{name}_tower", self.dropout_p, seed, f"{name} dropout", key
            ).alias(f"{name}_dropped")
            for name in (side.name for side in SIDES)
        )
        return (
            self._with_towers(pairs, self.prepare_scoring(), "inner")
            .select(
                *pairs.columns, self._dot("tower").alias("clean_score"), *dropout_cols
            )
            .withColumn("dropped_score", self._dot("dropped"))
        )

    def with_embeddings(self, pairs: DataFrame) -> DataFrame:
        """Return the known pairs with both indexes and both raw embeddings, ``user_vec`` and ``item_vec``."""
        lookups = run_for_both_sides(
            self.spark,
            lambda side: checkpoint(
                self.known(side).withColumnRenamed("vec", f"{side.name}_vec")
            ),
        )
        return join_lookups(pairs, {side.id: lookups[side] for side in SIDES})

    def with_indexes(self, pairs: DataFrame) -> DataFrame:
        """Return the known pairs with their user and item indexes."""
        lookups = run_for_both_sides(
            self.spark, lambda side: checkpoint(self.known(side).drop("vec"))
        )
        return join_lookups(pairs, {side.id: lookups[side] for side in SIDES})

    def _dot(self, suffix: str) -> Column:
        return unrolled_dot(f"user_{suffix}", f"item_{suffix}", self.width)

    def _towers_for(self, pairs: DataFrame, side: Side) -> SizedTable:
        if can_broadcast(towers := self.stored_towers(side)):
            return towers
        if side not in self._sorted_towers:
            folder = new_persistent_path(self.spark, "towers")
            self._sorted_towers[side] = write_table(
                towers.frame.orderBy(side.id), folder
            ).frame
        ids = checkpoint(pairs.select(side.id).dropna().distinct())
        return checkpoint(filter_by_keys(self._sorted_towers[side], side.id, ids))

    def _with_towers(
        self, pairs: DataFrame, towers: Mapping[Side, SizedTable], how: str
    ) -> DataFrame:
        lookups = {
            side.id: towers[side].select(
                side.id, F.col("tower").alias(f"{side.name}_tower")
            )
            for side in SIDES
        }
        return join_lookups(pairs, lookups, how, bulky=True)
