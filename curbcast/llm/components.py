"""Connected components over a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.frames import stored
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

_BATCHES_PER_CHUNK = 100


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. Every node points to the smallest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of an edge list, where root is the smallest node in its component.

    Each task first reduces its local edges to star graphs. Each iteration then hooks every node to its smallest
    neighbour and halves the tree depth, so even long chains converge in few iterations.
    """
    while True:
        star_edges = stored(
            edges.mapInArrow(_reduce_to_stars, "child long, parent long"), "edges"
        )
        endpoints = star_edges.selectExpr(
            "stack(2, child, parent, parent, null) as (node, parent)"
        )
        has_converged = (F.min("parent") == F.max("parent")) & (
            F.count("parent") == F.count("*")
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), has_converged.alias("settled")
        )
        hooks = stored(nodes.filter(F.col("root").isNotNull()), "hooks")
        min_parents = hooks.select("node", "root")
        if hooks.filter(~F.col("settled")).isEmpty():
            return min_parents
        joined = star_edges.join(
            min_parents.toDF("parent", "above"), "parent", "left"
        ).join(min_parents.toDF("child", "hook"), "child")
        edges = joined.selectExpr(
            "if(parent = hook, child, hook) as child",
            "coalesce(above, parent) as parent",
        )


def with_root(
    df: DataFrame, components: DataFrame, node_column: str, root_column: str
) -> DataFrame:
    """Add the root of `node_column` as `root_column`. A node missing from `components` is its own root."""
    return df.join(
        components.toDF(node_column, root_column), node_column, "left"
    ).withColumn(root_column, F.coalesce(root_column, node_column))


def with_component_id(
    df: DataFrame, edges: DataFrame, id_column: str, node_column: str
) -> DataFrame:
    """Add `component_id`, the smallest `id_column` value among the rows in the same connected component.

    Multiple rows may share a node. A row with a null node forms its own component.
    """
    with_roots = stored(
        with_root(df, connected_components(edges), node_column, "root"), "members"
    )
    component_ids = (
        with_roots.filter(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(id_column).alias("component_id"))
    )
    labelled = with_roots.join(stored(component_ids, "first-members"), "root", "left")
    return labelled.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    ).drop("root")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        merge_trees(roots, *np.split(node_indices, 2))
        is_child = nodes[roots] != nodes
        yield pa.record_batch(
            {"child": nodes[is_child], "parent": nodes[roots[is_child]]}
        )
