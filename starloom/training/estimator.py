"""A ``pyspark.ml`` estimator wrapper for the model, for use with Spark's evaluators and model selection."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from starloom.model.storage import load_model, save_model
from starloom.model.towers import RatingModel
from starloom.operators.long_tail import Thresholds
from starloom.operators.preparing import prepare_training
from starloom.schemas import RATING_COLUMNS
from starloom.training.fitting import fit
from starloom.training.hyperparameters import DEFAULT_MODEL, Hyperparameters

# Maps each Spark ML param to its Hyperparameters field.
_PARAM_TO_FIELD = {
    "numEmbeddings": "num_embeddings",
    "stepSize": "lr",
    "momentum": "momentum",
    "weightDecay": "wd",
    "maxIter": "epochs",
    "dropout": "dropout_p",
    "batchSize": "batch_size",
    "seed": "seed",
}


class TwoTowerRecommender(
    Estimator,
    HasMaxIter,
    HasSeed,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains on all rated rows. Requires ``row_id``, ``customer_id``, ``product_id`` and ``star_rating`` columns."""

    numEmbeddings = Param(
        Params._dummy(), "numEmbeddings", "length of an embedding", TypeConverters.toInt
    )
    momentum = Param(
        Params._dummy(),
        "momentum",
        "share of the velocity kept per step",
        TypeConverters.toFloat,
    )
    weightDecay = Param(
        Params._dummy(),
        "weightDecay",
        "pull of all parameters towards 0",
        TypeConverters.toFloat,
    )
    dropout = Param(
        Params._dummy(),
        "dropout",
        "chance that a tower element is dropped",
        TypeConverters.toFloat,
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "examples per step", TypeConverters.toInt
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            **{
                param: getattr(DEFAULT_MODEL, field)
                for param, field in _PARAM_TO_FIELD.items()
            }
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TwoTowerModel:
        hyperparams = Hyperparameters(
            **{
                field: self.getOrDefault(param)
                for param, field in _PARAM_TO_FIELD.items()
            }
        )
        data = prepare_training(
            dataset.select("row_id", *RATING_COLUMNS),
            thresholds=Thresholds(1, 1),
            test_share=0,
        )
        return TwoTowerModel(fit(data.examples, data.dictionaries, hyperparams).model)


class TwoTowerModel(Model, MLReadable, MLWritable):
    """Adds a ``prediction`` column. Rows with unknown ids are dropped because evaluators do not accept nulls.

    Use ``rating_model.score`` to keep them.
    """

    def __init__(self, rating_model: RatingModel):
        super().__init__()
        self.rating_model = rating_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.rating_model.score(dataset, keep_unknown=False)

    def write(self) -> MLWriter:
        return _Writer(self.rating_model)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: RatingModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        save_model(self._model, path)


class _Reader(MLReader):
    def load(self, path: str) -> TwoTowerModel:
        return TwoTowerModel(load_model(self.sparkSession, path))
