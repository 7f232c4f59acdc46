"""Base classes and helpers for custom ML pipeline stages."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.models.blocks import as_matrix
from curbcast.session import register_module_by_value

register_module_by_value(__name__)


def declare_param(
    name: str, description: str, type_converter: Callable = TypeConverters.identity
) -> Param:
    """Declare a parameter in a stage's class body."""
    return Param(Params._dummy(), name, description, type_converter)


class SavableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage configured by keyword arguments and persisted as JSON. Fitted values are also stored as params."""

    defaults: dict[str, Any] = {}

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)


class MatrixRegressionModel(SavableStage, Model, HasFeaturesCol, HasPredictionCol):
    """A regression model that predicts from an array column, one Arrow batch at a time."""

    @abstractmethod
    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to predictions.

        The function is serialized and sent to the executors, so it must not capture `self`.
        """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()

        def predict_batch(inputs: pa.Array) -> pa.Array:
            return pa.array(
                predict(as_matrix(inputs)) if len(inputs) else [], pa.float64()
            )

        prediction = F.arrow_udf(predict_batch, "double")(self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), prediction)
