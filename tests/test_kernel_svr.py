"""Tests for per-task kernel computation in support vector regression (SVR)."""

import tracemalloc

import numpy as np
import pytest

from curbcast.models.kernel_svr import KernelSVRModel, _normal_equations, kernel_basis


def test_batch_prediction_does_not_materialize_full_kernel_matrix():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(10_001, 3))
    landmarks = rng.normal(size=(256, 3))
    weights = rng.normal(size=257)
    predict = KernelSVRModel(
        gamma=0.3, landmarks=landmarks.tolist(), weights=weights
    ).predictor()
    basis = kernel_basis(inputs, landmarks, 0.3)
    tracemalloc.start()
    predictions = predict(inputs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions == pytest.approx(basis @ weights, abs=1e-12)
    assert peak_bytes < basis.nbytes / 5


def test_distant_landmarks_cause_no_underflow():
    inputs = np.linspace(0, 40, 1_000)[:, None]
    labels = np.full(1_000, 1.0)
    landmarks = inputs[::100]
    with np.errstate(under="raise"):
        actual = _normal_equations(
            landmarks, 1.0, np.zeros(11), 0.0, 0.1, 0, iter([(inputs, labels)])
        )
    basis = kernel_basis(inputs, landmarks, 1.0)
    assert actual == pytest.approx(
        np.hstack([1_000, 1_000, labels @ basis, (basis.T @ basis).ravel()]), abs=1e-9
    )
