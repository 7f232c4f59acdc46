"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs meeting a similarity threshold.

Distances are Euclidean, so a cosine similarity of c corresponds to a distance of sqrt(2 - 2c).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from curbcast.llm.kernels import expand_run_lengths
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Exceeds the rounding error of any distance. Bounds apply only outside this margin; borderline pairs compare cosines.
DISTANCE_TOLERANCE = 1e-5

_NODE_BATCH_SIZE = 256


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Array-backed cover tree with points stored in tree order.

    Node n covers the points in `starts[n]:ends[n]`. The first is its centre, and all lie within `radii[n]` of it.
    Its children are the `child_counts[n]` nodes starting at `first_children[n]`. A leaf (one point) is its own child.
    """

    ids: np.ndarray
    weights: np.ndarray
    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of all the given nodes."""
        parents, offsets = expand_run_lengths(self.child_counts[nodes])
        return self.first_children[nodes][parents] + offsets

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


def tree_from_bytes(data: bytes) -> CoverTree:
    """Deserialize a tree written by `CoverTree.to_bytes`."""
    return CoverTree(**np.load(io.BytesIO(data)))


def build_tree(
    ids: np.ndarray, weights: np.ndarray, unit_vectors: np.ndarray
) -> CoverTree:
    """Build a cover tree, halving the covering radius at each level. Levels that produce no split are skipped."""
    order = np.arange(len(ids))
    nodes = [(0, len(ids), 2.0)]
    node_metadata = []
    while len(node_metadata) < len(nodes):
        start, end, cover_radius = nodes[len(node_metadata)]
        if end - start == 1:
            node_metadata.append((0.0, len(node_metadata), 1))
            continue
        points = unit_vectors[order[start:end]]
        radius = cosine_to_euclidean((points @ points[0]).min())
        cover_radius /= 2
        while cover_radius >= max(radius, DISTANCE_TOLERANCE):
            cover_radius /= 2
        balls = (
            _greedy_cover(points, cover_radius)
            if cover_radius >= DISTANCE_TOLERANCE
            else list(np.arange(len(points))[:, None])
        )
        order[start:end] = order[start + np.concatenate(balls)]
        node_metadata.append((radius, len(nodes), len(balls)))
        for ball in balls:
            nodes.append((start, start + len(ball), cover_radius))
            start += len(ball)
    starts, ends, _ = map(np.array, zip(*nodes))
    return CoverTree(
        ids[order],
        weights[order],
        unit_vectors[order],
        starts,
        ends,
        *map(np.array, zip(*node_metadata)),
    )


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) node pairs in which every point pair meets `min_cosine`.

    A node pair is pruned when the covering radii show that all its points are too far apart, and accepted whole when
    they show that all are close enough. Only the remaining pairs are expanded. Each matching point pair belongs to
    exactly one yielded node pair, and a point always matches itself.
    """
    max_distance = cosine_to_euclidean(min_cosine)
    root = np.zeros(1, np.intp)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosines = (
            left.units[left.starts[left_nodes]]
            @ right.units[right.starts[right_nodes]].T
        )
        search_radii = (
            max_distance
            + left.radii[left_nodes]
            + right.radii[right_nodes].max()
            + DISTANCE_TOLERANCE
        )
        rows, columns = np.nonzero(cosines >= 1 - search_radii[:, None] ** 2 / 2)
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns]

        distances = cosine_to_euclidean(cosines)
        margins = left.radii[left_nodes] + right.radii[right_nodes] + DISTANCE_TOLERANCE
        is_leaf_pair = (left.first_children[left_nodes] == left_nodes) & (
            right.first_children[right_nodes] == right_nodes
        )
        is_same_point = (
            left.ids[left.starts[left_nodes]] == right.ids[right.starts[right_nodes]]
        )
        is_match = np.where(
            is_leaf_pair,
            (cosines >= min_cosine) | is_same_point,
            distances + margins <= max_distance,
        )
        if is_match.any():
            yield left_nodes[is_match], right_nodes[is_match]

        needs_expansion = (
            ~is_leaf_pair & ~is_match & (distances - margins <= max_distance)
        )
        nodes, first_indices = np.unique(left_nodes[needs_expansion], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(right_nodes[needs_expansion], first_indices[1:])
        ):
            left_children, right_children = left.children(node), right.children(
                candidates
            )
            stack += [
                (left_children[i : i + _NODE_BATCH_SIZE], right_children)
                for i in range(0, len(left_children), _NODE_BATCH_SIZE)
            ]


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily cover points with balls. Each lists its centre first, and centres are more than `radius` apart."""
    balls = []
    is_uncovered = np.ones(len(points), bool)
    for centre in range(len(points)):
        if is_uncovered[centre]:
            in_ball = is_uncovered[centre:] & (
                points[centre:] @ points[centre] >= 1 - radius * radius / 2
            )
            in_ball[0] = True
            balls.append(centre + np.flatnonzero(in_ball))
            is_uncovered[balls[-1]] = False
    return balls
