"""Distributed training of a small feed-forward regression network on the full dataset.

In each epoch, every partition starts from the global weights and runs Adam (Kingma and Ba, 2015) on its own rows.
Weights and optimiser moments are then averaged, weighted by row count (McMahan et al., 2017). Each epoch is one
Spark job, and communication cost scales with the model size rather than the data size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.sql import DataFrame

from curbcast.functions.keys import SEED
from curbcast.models.blocks import TrainingBlocks, training_blocks
from curbcast.models.network import LocalTraining, Network
from curbcast.models.stage import MatrixRegressionModel, SavableStage, declare_param

log = logging.getLogger(__name__)


class NeuralRegressionModel(MatrixRegressionModel):
    """A fitted ReLU network and its training history."""

    layers = declare_param(
        "layers",
        "units per layer, from the inputs to the single output",
        TypeConverters.toListInt,
    )
    weights = declare_param(
        "weights", "all weights and biases, layer by layer", TypeConverters.toListFloat
    )
    curve = declare_param(
        "curve",
        "per pass, the training MSE and the held-out r2",
        TypeConverters.toListListFloat,
    )

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(
            Network(self.getOrDefault(self.layers)).predict,
            np.array(self.getOrDefault(self.weights)),
        )

    def training_curve(self) -> list[tuple[int, float, float, bool]]:
        """Return each epoch's 1-based number, training MSE, validation r2 and whether the model uses its weights."""
        curve = self.getOrDefault(self.curve)
        best_epoch = 1 + int(np.argmax([r2 for _, r2 in curve]))
        return [
            (epoch, mse, r2, epoch == best_epoch)
            for epoch, (mse, r2) in enumerate(curve, start=1)
        ]


class NeuralRegressor(
    SavableStage,
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasRegParam,
    HasTol,
    HasSeed,
):
    """Fits a `NeuralRegressionModel` to an array column using squared loss, keeping the best epoch's weights.

    Training stops after `maxIter` epochs, or early when more than `patience` consecutive epochs fail to improve the
    best validation r2 by `tol`. Each partition should be a random sample of the rows.

    Updates use standard Adam. With many partitions, block momentum (`carryOver`) can speed up convergence
    (Chen and Huo, 2016).
    """

    hiddenLayers = declare_param(
        "hiddenLayers", "units per hidden layer", TypeConverters.toListInt
    )
    batchSize = declare_param("batchSize", "the rows per update", TypeConverters.toInt)
    carryOver = declare_param(
        "carryOver",
        "the share of a pass's move that is made once more",
        TypeConverters.toFloat,
    )
    holdout = declare_param(
        "holdout",
        "the share of the rows that only decides when to stop",
        TypeConverters.toFloat,
    )
    patience = declare_param(
        "patience", "how many stale passes in a row are tolerated", TypeConverters.toInt
    )

    defaults = {
        "hiddenLayers": [64, 32],
        "batchSize": 32,
        "carryOver": 0.0,
        "holdout": 0.1,
        "patience": 10,
        "maxIter": 200,
        "stepSize": 1e-3,
        "regParam": 1e-4,
        "tol": 1e-4,
        "seed": SEED,
    }

    def _fit(self, dataset: DataFrame) -> NeuralRegressionModel:
        with training_blocks(
            dataset, self.getFeaturesCol(), self.getLabelCol()
        ) as blocks:
            trainer = self._prepare(blocks)
            curve, best_r2, best_weights, stalled_epochs = [], -math.inf, None, 0
            for weights, mse, r2 in _run_epochs(
                blocks, trainer, self.getOrDefault(self.carryOver)
            ):
                curve.append([mse, r2])
                stalled_epochs = (
                    stalled_epochs + 1 if r2 < best_r2 + self.getTol() else 0
                )
                if r2 > best_r2:
                    best_r2, best_weights = r2, weights
                if (
                    stalled_epochs > self.getOrDefault(self.patience)
                    or len(curve) >= self.getMaxIter()
                ):
                    break
        log.info(
            "The neural network used %d passes; its best held-out r2 is %.4f",
            len(curve),
            best_r2,
        )
        return NeuralRegressionModel(
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
            layers=trainer.network.sizes,
            weights=trainer.in_label_units(best_weights),
            curve=curve,
        )

    def _prepare(self, blocks: TrainingBlocks) -> LocalTraining:
        stats = blocks.overview()
        return LocalTraining(
            network=Network([stats.inputs, *self.getOrDefault(self.hiddenLayers), 1]),
            label_mean=stats.label_mean,
            label_scale=math.sqrt(stats.label_variance) or 1.0,
            holdout=self.getOrDefault(self.holdout),
            batch_size=self.getOrDefault(self.batchSize),
            step_size=self.getStepSize(),
            penalty=self.getRegParam(),
            seed=self.getSeed(),
        )


def _run_epochs(
    blocks: TrainingBlocks, trainer: LocalTraining, block_momentum: float
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield the averaged weights, training MSE and validation r2 for each epoch, indefinitely.

    Each training job first evaluates the previous epoch's weights, which halves the number of Spark jobs.
    """
    state = trainer.initial_state()
    prev_avg_weights = None
    prev_mse = None
    for epoch in count():
        sums = blocks.total(partial(trainer.run_pass, state, epoch))
        val_count, val_sum, val_sum_squares, val_sse, train_count, train_sse = sums[:6]
        if not train_count:
            raise ValueError(
                "There are too few rows to hold some out and train on the rest."
            )
        prev_state, state = state, sums[6:] / train_count
        avg_weights = trainer.weights_of(state).copy()
        if epoch:
            ss_total = val_sum_squares - val_sum**2 / val_count
            yield trainer.weights_of(prev_state), prev_mse, 1 - val_sse / (
                ss_total if ss_total > 1e-9 else val_count
            )
            trainer.weights_of(state)[:] += block_momentum * (
                avg_weights - prev_avg_weights
            )
        prev_avg_weights = avg_weights
        prev_mse = train_sse / train_count * trainer.label_scale**2
