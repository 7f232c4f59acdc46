"""Z-score standardization using the population standard deviation.

MLlib's `StandardScaler` uses the sample standard deviation and zeroes out features that are constant in training.
This implementation centres such features without scaling them.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.models.stage import SavableStage, declare_param


class StandardizerModel(SavableStage, Model, HasInputCols, HasOutputCol):
    """Standardizes each input column as `(value - mean) / std` and assembles the results into an array column."""

    means = declare_param(
        "means", "the training mean of each input", TypeConverters.toListFloat
    )
    deviations = declare_param(
        "deviations", "the divisor of each input", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        )
        z_scores = ((F.col(name) - mean) / std for name, mean, std in column_stats)
        return dataset.withColumn(self.getOutputCol(), F.array(*z_scores))


class Standardizer(SavableStage, Estimator, HasInputCols, HasOutputCol):
    """Computes each column's mean and population standard deviation in one pass. Constant columns use a scale of 1."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        def aggregate_stats(name: str) -> Column:
            value = F.col(name).cast("double")
            fallback = F.array(F.min(value), F.lit(1.0))
            return F.when(F.min(value) == F.max(value), fallback).otherwise(
                F.array(F.avg(value), F.stddev_pop(value))
            )

        means, stddevs = zip(
            *dataset.agg(*map(aggregate_stats, self.getInputCols())).first()
        )
        if None in means:
            raise ValueError("There are no usable training rows to standardize by.")
        return StandardizerModel(
            inputCols=self.getInputCols(),
            outputCol=self.getOutputCol(),
            means=means,
            deviations=stddevs,
        )
