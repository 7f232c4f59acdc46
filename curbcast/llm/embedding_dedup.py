"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The upper tree levels are DataFrames: each label's points are partitioned around centres until every cell fits in a
task, and candidate cell pairs are refined level by level and pruned by their covering radii. A local cover tree is then
built per cell, and each remaining cell pair is traversed once. Exact duplicates collapse into one weighted point, and
matching nodes are counted in bulk, so the pairs within a large duplicate cluster are never enumerated.

Pruning is weak for vectors spread uniformly over many dimensions. As with any exact search, the cost is then quadratic
in the number of distinct vectors per label, but the work remains distributed across tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.components import merge_trees, with_component_id
from curbcast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    cosine_to_euclidean,
    find_linked_node_pairs,
    tree_from_bytes,
)
from curbcast.llm.expressions import bind
from curbcast.llm.frames import stored
from curbcast.llm.kernels import lengths_to_offsets
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of child cells per split.
_FAN_OUT = 16


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, cell_values: int = 1 << 18
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding, label).

    Two rows match if they have the same label and dimension and their double-precision cosine similarity is at least
    `min_cosine`. `n_links` counts a row's direct matches, including its exact duplicates. `component_id` is the
    smallest id in its connected component, and `kept` is true if that is the row's own id. A row has no matches if its
    label is null, or its vector is null, empty or zero or has a null or non-finite element. Rows with a null id are
    matched normally. `cell_values` caps the number of vector elements per cell and does not affect the result.
    """
    is_valid = F.col("label").isNotNull() & F.col("unit").isNotNull()
    unit_vectors = vectors.select(
        "vec_id",
        "label",
        F.explode(F.array(_l2_normalize(F.col("embedding")))).alias("unit"),
    )
    hashed_vectors = stored(
        unit_vectors.withColumn("point", F.when(is_valid, F.xxhash64("label", "unit"))),
        "unit-vectors",
    )
    by_point = hashed_vectors.filter(is_valid).groupBy(
        "point", F.xxhash64("label", F.size("unit")).alias("cell")
    )
    points = by_point.agg(
        F.count("*").alias("weight"),
        F.first("unit").alias("unit"),
        F.lit(2.0).alias("offset"),
    )
    points, pairs = _partition_into_cells(
        stored(points, "points"), float(cosine_to_euclidean(min_cosine)), cell_values
    )

    trees = stored(
        points.groupBy("cell").applyInArrow(_build_cell_tree, "cell long, tree binary"),
        "cover-trees",
    )
    for side in ("left", "right"):
        pairs = pairs.join(trees.toDF(side, f"{side}_tree"), side)
    matches = pairs.mapInArrow(
        lambda batches: _traverse_tree_pairs(batches, min_cosine),
        "point long, reached long, root long",
    )
    matches = stored(matches, "vector-links")

    match_counts = stored(
        matches.groupBy("point").agg(F.sum("reached").alias("reached")), "link-counts"
    )
    components = with_component_id(
        hashed_vectors.select("vec_id", "point"),
        matches.select("point", "root"),
        "vec_id",
        "point",
    )
    return components.join(match_counts, "point", "left").selectExpr(
        "vec_id",
        "coalesce(reached - 1, 0) as n_links",
        "component_id",
        "vec_id <=> component_id as kept",
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _norm(F.zip_with(left, right, lambda x, y: x - y))


def _l2_normalize(embedding: Column) -> Column:
    """Return the unit vector, or null for a zero or invalid vector. Max-abs scaling first prevents overflow."""

    def divide(vector: Column, divisor: Column) -> Column:
        return bind(divisor, lambda bound: F.transform(vector, lambda x: x / bound))

    def normalize(vector: Column) -> Column:
        max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
        is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & (max_abs > 0)
        return F.when(
            is_valid,
            bind(divide(vector, max_abs), lambda scaled: divide(scaled, _norm(scaled))),
        )

    return bind(embedding.cast("array<double>"), normalize)


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_values: int
) -> tuple[DataFrame, DataFrame]:
    """Split cells until none is oversized. Return the points and the candidate (left, right) cell pairs."""
    cells = _compute_cell_stats(points.withColumn("parent", F.col("cell"))).withColumn(
        "lopsided", F.lit(False)
    )
    pairs = cells.selectExpr("cell as left", "cell as right")
    for level in count():
        large_cells = cells.filter(
            (F.col("n_values") > cell_values) & (F.col("n_points") > 1)
        )
        if large_cells.isEmpty():
            return points, pairs
        n_splits = F.least(F.ceil(3 * F.col("n_values") / cell_values), F.lit(_FAN_OUT))
        points = stored(
            _split_large_cells(
                points,
                large_cells.select("cell", "lopsided", n_splits.alias("parts")),
                level,
            ),
            "points",
        )
        cells = _compute_cell_stats(points)
        child_cells = cells.select("parent", F.struct("cell", "centre", "radius"))
        for side in ("left", "right"):
            pairs = pairs.join(child_cells.toDF(side, f"{side}_part"), side)
        left = F.col("left_part")
        right = F.col("right_part")
        is_canonical = (F.col("left") != F.col("right")) | (
            left["cell"] <= right["cell"]
        )
        in_range = (
            _euclidean_distance(left["centre"], right["centre"])
            <= left["radius"] + right["radius"] + max_distance + DISTANCE_TOLERANCE
        )
        pairs = stored(
            pairs.filter(is_canonical & in_range)
            .select(left["cell"], right["cell"])
            .toDF("left", "right"),
            "cell-pairs",
        )


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    """Compute each cell's size, centre, covering radius and skew flag (over 75% of its parent's points)."""
    cells = points.groupBy("parent", "cell").agg(
        F.count("*").alias("n_points"),
        F.sum(F.size("unit")).alias("n_values"),
        F.min_by("unit", "offset").alias("centre"),
        (F.max("offset") + F.min("offset")).alias("radius"),
    )
    is_skewed = F.col("n_points") > 0.75 * F.sum("n_points").over(
        Window.partitionBy("parent")
    )
    return stored(cells.withColumn("lopsided", is_skewed), "cells")


def _split_large_cells(
    points: DataFrame, large_cells: DataFrame, level: int
) -> DataFrame:
    """Sample centres in each large cell and assign each point to the nearest one, storing the distance in `offset`.

    Skewed cells, where distance failed to split the parent, assign points to centres by hash instead.
    """
    sample_hash = F.xxhash64("point", F.lit(level))
    buckets = points.join(large_cells, "cell").groupBy(
        "cell", "lopsided", F.pmod(sample_hash, F.col("parts")).alias("slot")
    )
    sampled = buckets.agg(
        F.min_by(F.struct(sample_hash.alias("name"), "unit"), sample_hash).alias(
            "centre"
        )
    )
    centres = stored(
        sampled.groupBy("cell", "lopsided").agg(
            F.collect_list("centre").alias("centres")
        ),
        "centres",
    )

    def score_centre(centre: Column) -> Column:
        def build_candidate(distance: Column) -> Column:
            rank = F.when(F.col("lopsided"), 0.0).otherwise(distance).alias("rank")
            tiebreaker = F.xxhash64("point", centre["name"]).alias("lot")
            return F.struct(
                rank, tiebreaker, centre["name"].alias("cell"), distance.alias("offset")
            )

        return bind(_euclidean_distance(F.col("unit"), centre["unit"]), build_candidate)

    assigned = points.join(centres, "cell", "left").withColumn(
        "best", F.array_min(F.transform("centres", score_centre))
    )
    updated_columns = (
        F.coalesce(f"best.{name}", name).alias(name) for name in ("cell", "offset")
    )
    return assigned.select(
        "point", "weight", "unit", F.col("cell").alias("parent"), *updated_columns
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("offset", "ascending"), ("point", "ascending")])
    unit_vectors = (
        cell["unit"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    tree = build_tree(cell["point"].to_numpy(), cell["weight"].to_numpy(), unit_vectors)
    return pa.table({"cell": cell["cell"][:1], "tree": [tree.to_bytes()]})


def _traverse_tree_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            left = tree_from_bytes(batch["left_tree"][row].as_py())
            is_self_pair = batch["left"][row] == batch["right"][row]
            yield _summarize_links(
                left,
                (
                    left
                    if is_self_pair
                    else tree_from_bytes(batch["right_tree"][row].as_py())
                ),
                min_cosine,
            )


def _summarize_links(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> pa.RecordBatch:
    """Return each matched point with its count of matching rows in the other tree and its local component root."""
    ids, right_offset = (
        (left.ids, 0)
        if left is right
        else (np.concatenate((left.ids, right.ids)), len(left.ids))
    )
    left_cum_weights = lengths_to_offsets(left.weights)
    right_cum_weights = lengths_to_offsets(right.weights)
    # Both are difference arrays, so updating a node's whole range only touches its two endpoints.
    count_deltas, adjacency_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))

    def update_ranges(
        starts: np.ndarray, ends: np.ndarray, row_counts: np.ndarray
    ) -> None:
        np.add.at(count_deltas, starts, row_counts)
        np.subtract.at(count_deltas, ends, row_counts)
        np.add.at(adjacency_deltas, starts, 1)
        np.subtract.at(adjacency_deltas, ends - 1, 1)

    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        left_starts = left.starts[left_nodes]
        left_ends = left.ends[left_nodes]
        right_starts = right.starts[right_nodes]
        right_ends = right.ends[right_nodes]
        update_ranges(
            left_starts,
            left_ends,
            right_cum_weights[right_ends] - right_cum_weights[right_starts],
        )
        if left is not right:
            update_ranges(
                right_offset + right_starts,
                right_offset + right_ends,
                left_cum_weights[left_ends] - left_cum_weights[left_starts],
            )
        merge_trees(roots, left_starts, right_offset + right_starts)
    connected_to_next = np.flatnonzero(np.cumsum(adjacency_deltas))
    merge_trees(roots, connected_to_next, connected_to_next + 1)
    counts = np.cumsum(count_deltas)[:-1]
    return pa.record_batch(
        {
            "point": ids[counts > 0],
            "reached": counts[counts > 0],
            "root": ids[roots[counts > 0]],
        }
    )
