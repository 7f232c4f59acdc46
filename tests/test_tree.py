"""Tests for the histogram aggregation used to train a single tree on one block of rows."""

from unittest.mock import Mock

import numpy as np

from curbcast.models.tree import FeatureLayout, Tree, reindex_zones


def test_node_sums_with_reindexed_zones_match_prediction_routing():
    rng = np.random.default_rng(1)
    layout = FeatureLayout(zones=60_000, indicators=False, numbers=2, levels=16)
    num_rows = 70_000
    zones = rng.integers(0, 300, num_rows, np.uint16) * 199
    bins = rng.integers(0, 16, (2, num_rows), np.uint8)
    row_stats = 1 + 1j * np.where(
        bins[0] < 4, 0, 50 + zones % 7 + bins[1] + rng.integers(0, 3, num_rows)
    )
    (block_zones, codes), weights, tree = (
        reindex_zones(zones, bins),
        rng.integers(0, 3, num_rows),
        Tree.root(layout),
    )
    for _ in range(6):
        feature_mask = np.ones((tree.open_nodes, 3), bool)
        expected = np.zeros(len(tree.nodes), complex)
        for batch_indices, node_ids in tree.route(
            np.vstack([zones, bins]), np.arange(num_rows)
        ):
            np.add.at(
                expected, node_ids, row_stats[batch_indices] * weights[batch_indices]
            )
        histograms = tree.sums(
            layout, feature_mask, codes, row_stats, weights, block_zones
        )
        assert histograms.nodes.tolist() == expected[-tree.open_nodes :].tolist()
        tree = tree.split(layout, feature_mask, histograms)
    assert (
        set(tree.nodes["input"]) == {0, 1, 2}
        and histograms.nodes.real.sum() < weights.sum()
    )


def test_larger_sibling_histograms_are_derived_by_subtraction():
    rng = np.random.default_rng(2)
    layout = FeatureLayout(zones=40, indicators=False, numbers=2, levels=16)
    num_rows = 5_000
    codes = np.vstack(
        [rng.integers(0, 40, num_rows), rng.integers(0, 16, (2, num_rows))]
    )
    row_stats = 1 + 1j * np.where(
        codes[1] < 4, 0, 50 + codes[0] % 7 + codes[2] + rng.integers(0, 8, num_rows) / 4
    )
    weights = np.ones(num_rows, int)
    tree = Tree.root(layout)
    histograms = tree.sums(layout, np.ones((1, 3), bool), codes, row_stats, weights)
    for _ in range(5):
        tree = tree.split(layout, np.ones((tree.open_nodes, 3), bool), histograms)
        feature_mask = np.ones((tree.open_nodes, 3), bool)
        is_smaller_sibling = tree.smaller_halves()
        expected = tree.sums(layout, feature_mask, codes, row_stats, weights)
        feature_mask[~is_smaller_sibling, 1:] = False
        partial_histograms = tree.sums(layout, feature_mask, codes, row_stats, weights)
        histograms = tree.with_larger_halves(partial_histograms, histograms)
        assert partial_histograms.levels.real.sum() <= expected.levels.real.sum() / 2
        assert all(
            np.array_equal(expected_array, vars(histograms)[name])
            for name, expected_array in vars(expected).items()
        )


def test_rows_are_aggregated_only_for_features_selected_by_their_node(monkeypatch):
    layout = FeatureLayout(zones=3, indicators=False, numbers=2, levels=2)
    codes = np.array([[0, 1, 2], [0, 1, 1], [1, 1, 0]])
    row_stats = 1 + 1j * np.array([2.0, 7.0, 4.0])
    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    histograms = Tree.root(layout).sums(
        layout, np.array([[False, False, True]]), codes, row_stats, np.array([1, 1, 2])
    )
    assert np.add.at.call_count == 1
    assert (
        histograms.nodes.tolist(),
        histograms.levels.tolist(),
        histograms.zone_sums.size,
    ) == ([4 + 17j], [[2 + 8j, 2 + 9j]], 0)
