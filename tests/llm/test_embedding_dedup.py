"""Test cover trees and near-duplicate vector detection against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from curbcast.llm.cover_tree import (
    build_tree,
    cosine_to_euclidean,
    find_linked_node_pairs,
)
from curbcast.llm.embedding_dedup import near_duplicate_vectors
from curbcast.session import create_local_dataframe
from tests.llm.support import reference_connected_components, add_conflicting_columns
from tests.support import assert_same_rows

VECTORS_DDL = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed, num_vectors, dim):
    """Generate unit vectors around a few cluster centres, at distances from near zero to well above the threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, dim))[
        rng.integers(0, 6, num_vectors)
    ]
    points = centres + rng.choice(
        [1e-9, 0.02, 0.25, 0.3, 2.0], (num_vectors, 1)
    ) * rng.normal(size=(num_vectors, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_tree(unit_vectors, first_id=0):
    return build_tree(
        first_id + np.arange(len(unit_vectors)),
        np.ones(len(unit_vectors), np.int64),
        unit_vectors,
    )


def test_children_partition_parent_and_satisfy_covering_and_separation():
    tree = make_tree(make_clustered_vectors(1, 400, 3))
    for node in np.flatnonzero(tree.radii > 1e-4):
        children = tree.children(np.array([node]))
        level_radius = 2.0 ** math.ceil(math.log2(tree.radii[node]))
        centres = tree.units[tree.starts[children]]
        assert [*tree.starts[children], tree.ends[node]] == [
            tree.starts[node],
            *tree.ends[children],
        ]
        assert (
            tree.radii[children].max()
            <= level_radius / 2
            < cosine_to_euclidean(centres @ centres.T - 2 * np.eye(len(centres))).min()
        )


@pytest.mark.parametrize("length", [2, 5, 64])
def test_traversal_emits_each_similar_pair_once_grouped_by_node(length):
    left = make_tree(make_clustered_vectors(1, 500, length))
    right = make_tree(make_clustered_vectors(2, 300, length), 500)
    node_pairs = [
        pair
        for batch in find_linked_node_pairs(left, right, 0.93)
        for pair in zip(*batch)
    ]
    ranges = (
        (range(left.starts[a], left.ends[a]), range(right.starts[b], right.ends[b]))
        for a, b in node_pairs
    )
    pair_counts = Counter(
        pair
        for left_range, right_range in ranges
        for pair in product(left_range, right_range)
    )
    assert pair_counts == Counter(
        map(tuple, np.argwhere(left.units @ right.units.T >= 0.93).tolist())
    )
    assert len(node_pairs) < len(pair_counts) / 2


@pytest.mark.parametrize("length", [3, 32])
def test_degrees_and_components_match_brute_force_across_cells(spark, length):
    unit_vectors = np.concatenate(
        [
            make_clustered_vectors(3, 600, length),
            np.repeat(make_clustered_vectors(4, 2, length), 150, axis=0),
        ]
    )
    labels = np.arange(len(unit_vectors)) % 3 // 2
    rows = [
        (vec_id, (vector * (1 + vec_id % 4)).tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(unit_vectors)
    ]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert_same_rows(
        near_duplicate_vectors(
            create_local_dataframe(spark, rows, VECTORS_DDL), cell_values=60 * length
        ),
        expected,
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    similar_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1.1e-300], 1),
        (31, [1e-300, 1.1e-300], 1),
        (None, [1.0, 1.2], 1),
    ]
    vectors_df = add_conflicting_columns(
        create_local_dataframe(spark, unmatched_rows + similar_rows, VECTORS_DDL),
        "unit",
        "point",
        "kept",
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in similar_rows
    ]
    assert_same_rows(near_duplicate_vectors(vectors_df), expected)
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()
