"""Distributed support vector regression with an RBF kernel, trained on the full dataset.

An exact solver needs the full kernel matrix. This implementation instead predicts a weighted sum of kernels centred
on a fixed number of landmark rows (the Nystroem method; Williams and Seeger, 2001). The weights minimise the standard
objective, half the squared norm plus C times the total epsilon-insensitive loss, using iteratively reweighted least
squares (IRLS). Each iteration is one pass over the data in which the executors aggregate small normal equations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.keys import SEED, deterministic_uniform
from curbcast.models.blocks import Block, TrainingBlocks, as_matrix, training_blocks
from curbcast.models.stage import MatrixRegressionModel, SavableStage, declare_param
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Number of full passes used to select landmarks, and number of candidates sampled per landmark in each pass.
_LANDMARK_PASSES, _CANDIDATES_PER_LANDMARK = 4, 8

# For IRLS weights, a residual's distance to a corner of the loss (+/- epsilon) is clamped to at least this fraction
# of the mean loss, subject to an absolute minimum.
_CORNER_SHARE, _NARROWEST_CORNER = 0.03, 1e-3

# Over-relaxation factor for each IRLS step. Any value below 2 still reduces the objective; this halves the iterations.
_OVER_RELAXATION = 1.9

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as near-singular.
_EIGENVALUE_CUTOFF = 1e-8

# Kernels are computed in chunks of this many rows to fit in the CPU cache.
_ROWS_PER_CHUNK = 384

# Lower bound on kernel exponents. Smaller kernels are negligible and can underflow to slow subnormal floats, for
# example around a hub zone.
_MIN_EXPONENT = -200.0


class KernelSVRModel(MatrixRegressionModel):
    """Predicts a weighted sum of RBF kernels centred on the landmarks, plus an intercept."""

    gamma = declare_param(
        "gamma", "the kernel is exp(-gamma * squared distance)", TypeConverters.toFloat
    )
    landmarks = declare_param(
        "landmarks", "the centre of each kernel", TypeConverters.toListListFloat
    )
    weights = declare_param(
        "weights",
        "one weight per landmark, then the intercept",
        TypeConverters.toListFloat,
    )
    objectives = declare_param(
        "objectives",
        "the objective at the start of each iteration",
        TypeConverters.toListFloat,
    )

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        landmarks, weights = (
            np.array(self.getOrDefault(param))
            for param in (self.landmarks, self.weights)
        )
        gamma = self.getOrDefault(self.gamma)
        return lambda inputs: np.hstack(
            [
                basis @ weights
                for _, basis in _iter_basis_chunks(inputs, landmarks, gamma)
            ]
        )


class KernelSVR(
    SavableStage,
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasTol,
    HasSeed,
):
    """Fits a `KernelSVRModel` to an array column, stopping when the objective's relative decrease is within `tol`."""

    cost = declare_param(
        "cost", "C, the weight of the loss against the penalty", TypeConverters.toFloat
    )
    epsilon = declare_param(
        "epsilon", "errors up to this size cost nothing", TypeConverters.toFloat
    )
    gamma = declare_param(
        "gamma",
        "kernel width; if unset, 1 / (inputs * variance of all values)",
        TypeConverters.toFloat,
    )
    numLandmarks = declare_param(
        "numLandmarks", "how many training rows carry a kernel", TypeConverters.toInt
    )

    defaults = {
        "cost": 1.0,
        "epsilon": 0.1,
        "numLandmarks": 256,
        "maxIter": 40,
        "tol": 1e-3,
        "seed": SEED,
    }

    def _fit(self, dataset: DataFrame) -> KernelSVRModel:
        features_col = self.getFeaturesCol()
        with training_blocks(dataset, features_col, self.getLabelCol()) as blocks:
            stats = blocks.overview()
            default_gamma = 1 / (stats.inputs * stats.input_variance or 1.0)
            gamma = (
                self.getOrDefault(self.gamma)
                if self.isSet(self.gamma)
                else default_gamma
            )
            landmarks = self._find_landmarks(
                dataset.select(features_col), stats.inputs, gamma
            )
            weights, objectives = self._minimize(blocks, landmarks, gamma)
        return KernelSVRModel(
            featuresCol=features_col,
            predictionCol=self.getPredictionCol(),
            gamma=gamma,
            landmarks=landmarks.tolist(),
            weights=weights,
            objectives=objectives,
        )

    def _find_landmarks(
        self, df: DataFrame, num_features: int, gamma: float
    ) -> np.ndarray:
        """Select landmarks over several passes, sampling candidates in proportion to their current kernel residual.

        This gives coverage to rare, outlying rows, such as those of a single hub among thousands of zones.
        """
        features_col = self.getFeaturesCol()
        num_landmarks = self.getOrDefault(self.numLandmarks)
        landmarks = np.zeros((0, num_features))
        rng = np.random.default_rng(self.getSeed())
        for step in range(1, _LANDMARK_PASSES + 1):
            num_new = num_landmarks * step // _LANDMARK_PASSES - len(landmarks)
            exp_draw = -F.log1p(
                -deterministic_uniform([features_col], self.getSeed() + step)
            )
            scored = df.select(
                features_col,
                F.try_divide(
                    _kernel_residual(features_col, landmarks, gamma), exp_draw
                ).alias("claim"),
            )
            top_rows = (
                scored.orderBy(F.desc("claim"), features_col)
                .limit(num_new * _CANDIDATES_PER_LANDMARK)
                .collect()
            )
            candidates = np.array(
                [row[features_col] for row in top_rows], np.float64
            ).reshape(-1, num_features)
            landmarks = np.vstack(
                [
                    landmarks,
                    _sample_landmarks(candidates, landmarks, num_new, gamma, rng),
                ]
            )
        return landmarks

    def _minimize(
        self, blocks: TrainingBlocks, landmarks: np.ndarray, gamma: float
    ) -> tuple[np.ndarray, list[float]]:
        cost = self.getOrDefault(self.cost)
        epsilon = self.getOrDefault(self.epsilon)
        whitening = _whitening_matrix(landmarks, gamma)
        num_weights, num_components = whitening.shape
        penalty_mask = np.append(np.ones(num_components - 1), 0.0)
        coefficients = np.zeros(num_components)
        corner_width = _NARROWEST_CORNER
        objectives = []
        for iteration in range(self.getMaxIter()):
            summarize = partial(
                _normal_equations,
                landmarks,
                gamma,
                whitening @ coefficients,
                epsilon,
                corner_width,
            )
            (num_rows, loss), rhs, gram = np.split(
                blocks.total(summarize), [2, 2 + num_weights]
            )
            objectives.append(0.5 * penalty_mask @ coefficients**2 + cost * loss)
            hessian = (
                np.diag(penalty_mask)
                + cost
                * whitening.T
                @ gram.reshape(num_weights, num_weights)
                @ whitening
            )
            solution = np.linalg.solve(hessian, cost * whitening.T @ rhs)
            if (
                iteration
                and objectives[-2] - objectives[-1] <= self.getTol() * objectives[-1]
            ):
                break
            coefficients += (_OVER_RELAXATION if iteration else 1) * (
                solution - coefficients
            )
            corner_width = max(_CORNER_SHARE * loss / num_rows, _NARROWEST_CORNER)
        return whitening @ solution, objectives


def kernel_basis(inputs: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel between each row and each landmark, followed by a column of ones for the intercept."""
    basis = np.zeros((len(inputs), len(landmarks) + 1))
    exponents = basis[:, :-1]
    np.matmul(inputs, 2 * gamma * landmarks.T, out=exponents)
    exponents -= gamma * np.square(inputs).sum(axis=1, keepdims=True)
    exponents -= gamma * np.square(landmarks).sum(axis=1)
    return np.exp(basis, out=basis)


def _iter_basis_chunks(
    inputs: np.ndarray, landmarks: np.ndarray, gamma: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and `kernel_basis` of each chunk, computing the exponents with a single matrix product.

    The output buffer is reused, so each chunk overwrites the previous one.
    """
    left = np.column_stack(
        [inputs, np.square(inputs).sum(axis=1), np.ones(len(inputs))]
    )
    right = gamma * np.vstack(
        [2 * landmarks.T, -np.ones(len(landmarks)), -np.square(landmarks).sum(axis=1)]
    )
    right = np.pad(right, ((0, 0), (0, 1)))
    buffer = np.empty((_ROWS_PER_CHUNK, len(landmarks) + 1))
    for start in range(0, len(inputs), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        basis = buffer[: len(inputs) - start]
        np.maximum(
            np.matmul(left[row_slice], right, out=basis), _MIN_EXPONENT, out=basis
        )
        yield row_slice, np.exp(basis, out=basis)


def _project_onto_landmarks(
    inputs: np.ndarray, landmarks: np.ndarray, gamma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's coordinates in the span of the landmark kernels, and its squared projection residual."""
    factors = (
        kernel_basis(inputs, landmarks, gamma) @ _whitening_matrix(landmarks, gamma)
    )[:, :-1].T
    return factors, np.maximum(1 - np.square(factors).sum(axis=0), 0.0)


def _kernel_residual(features_col: str, landmarks: np.ndarray, gamma: float) -> Column:
    def compute_residuals(inputs: pa.Array) -> pa.Array:
        return pa.array(
            (
                _project_onto_landmarks(as_matrix(inputs), landmarks, gamma)[1]
                if len(inputs)
                else []
            ),
            pa.float64(),
        )

    return F.arrow_udf(compute_residuals, "double")(features_col)


def _sample_landmarks(
    candidates: np.ndarray,
    existing_landmarks: np.ndarray,
    num_samples: int,
    gamma: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample landmarks in proportion to their kernel residual (randomly pivoted Cholesky; Chen et al., 2022)."""
    (factors, residuals), pivots = (
        _project_onto_landmarks(candidates, existing_landmarks, gamma),
        [],
    )
    while len(pivots) < num_samples and residuals.max() > _EIGENVALUE_CUTOFF:
        pivot = rng.choice(len(candidates), p=residuals / residuals.sum())
        pivot_column = (
            kernel_basis(candidates, candidates[[pivot]], gamma)[:, 0]
            - factors[:, pivot] @ factors
        )
        factors = np.vstack([factors, pivot_column / np.sqrt(residuals[pivot])])
        residuals = np.maximum(residuals - factors[-1] ** 2, 0.0)
        pivots.append(pivot)
    return candidates[pivots]


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix mapping whitened coordinates, where the penalty is a sum of squares, to kernel weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_basis(landmarks, landmarks, gamma)[:, :-1]
    )
    above_cutoff = eigenvalues > _EIGENVALUE_CUTOFF * eigenvalues.max(initial=0.0)
    whitening = np.pad(
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
    )
    whitening[-1, -1] = 1.0
    return whitening


def _normal_equations(
    landmarks: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    epsilon: float,
    corner_width: float,
    _: int,
    partition: Iterator[Block],
) -> np.ndarray:
    """Return a partition's row count, loss and IRLS normal equations at `weights` as one flat vector.

    The loss of a residual r is (|r - epsilon| + |r + epsilon|) / 2 - epsilon. Each absolute value is replaced by a
    quadratic upper bound that is tight at the current residual.
    """
    num_rows = 0
    loss = 0.0
    rhs = np.zeros(len(weights))
    gram = np.zeros((len(weights), len(weights)))
    chunks = (
        (basis, y[row_slice])
        for x, y in partition
        for row_slice, basis in _iter_basis_chunks(x, landmarks, gamma)
    )
    for basis, labels in chunks:
        residuals = labels - basis @ weights
        upper, lower = (
            0.5 / np.maximum(np.abs(residuals - corner), corner_width)
            for corner in (epsilon, -epsilon)
        )
        num_rows += len(labels)
        loss += np.maximum(np.abs(residuals) - epsilon, 0.0).sum()
        rhs += (upper * (labels - epsilon) + lower * (labels + epsilon)) @ basis
        basis *= np.sqrt(upper + lower)[:, None]
        gram += basis.T @ basis
    return np.concatenate([[num_rows, loss], rhs, gram.ravel()])
