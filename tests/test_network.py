"""Tests for an Adam training pass over a single partition."""

from unittest.mock import patch

import numpy as np
import pytest

from curbcast.models.network import LocalTraining, Network


def test_training_pass_matches_reference_adam_without_unpacking_weights_per_batch():
    network = Network([3, 5, 1])
    training = LocalTraining(
        network,
        0.0,
        1.0,
        holdout=0.1,
        batch_size=4,
        step_size=0.01,
        penalty=0.1,
        seed=1,
    )
    inputs = np.random.default_rng(0).normal(size=(82, 3))
    labels = inputs.prod(axis=1)
    state = training.initial_state()
    weights = training.weights_of(state).copy()
    first_moment = 0.0
    second_moment = 0.0
    for step, start in enumerate(range(0, len(labels), 4), start=1):
        _, gradient = network.gradient(
            weights, inputs[start : start + 4], labels[start : start + 4], 0.1
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    with patch.object(
        Network, "layers", autospec=True, side_effect=Network.layers
    ) as layers_spy:
        training._train(state, inputs, labels)
    assert state == pytest.approx(
        np.hstack([21, weights, first_moment, second_moment]), abs=1e-12
    )
    assert layers_spy.call_count <= 3
