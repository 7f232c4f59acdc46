"""Distributed regression trees, random forests and gradient boosting for thousands of zones, trained on all rows.

MLlib allocates a histogram bin for every zone in every node and partition, and with one-hot encoding an entry in every
row too, so its cost is O(rows * zones). Here rows are shuffled once into blocks partitioned by zone. One job per depth
builds each block's node histograms, for only the zones present, and merges them per tree. Split rules match MLlib's.
"""

from __future__ import annotations

import base64
import io
import math
import operator
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import TypeConverters
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbcast.models.blocks import FAN_IN
from curbcast.models.encoding import FEATURES, ZONE_INDEX, Encoding
from curbcast.models.stage import MatrixRegressionModel, declare_param
from curbcast.models.tree import FeatureLayout, NodeHistograms, Tree, reindex_zones
from curbcast.schema import COUNT_COL
from curbcast.session import register_module_by_value
from curbcast.workspace import get_shared_root

register_module_by_value(__name__)

# MLlib tree regressor params that are either supported here or have no effect on the model.
SUPPORTED_PARAMS = frozenset(
    {"maxDepth", "maxBins", "seed", "numTrees", "maxIter", "stepSize", "cacheNodeIds"}
)

# Forests parallelize over trees as well as rows, so they can use larger blocks and shuffle fewer histograms.
_BLOCK_ROWS = 300_000
_FOREST_BLOCK_ROWS = 1_000_000

# Trees split per task, and the maximum number of trees whose block histograms a task may hold in memory.
_TREES_PER_TASK, _MOST_TREES_PER_READ = 8, 20

# Approximate cost of reading a block, relative to building its histograms for one tree.
_READ_COST = 6

# Approximate number of node histograms merged per `treeReduce` step when growing a single tree.
_NODE_BATCH_SIZE = 1_024

# Boosting caches its residuals on the executors. Checkpoint them at this interval to truncate the lineage; otherwise
# every task would carry all earlier trees.
_TREES_PER_CHECKPOINT = 10

# Quantize labels to multiples of this step so sums are exact and independent of task completion order.
_LABEL_QUANTIZATION_STEP = 2.0**-20

# Truncate values to this many significant bits when computing bin edges, to bound the number of distinct values.
_LEADING_BITS = 11

# Fraction of bins allocated by distinct value rather than row frequency, to resolve the rare counts of busy zones.
_SHARE_BY_VALUE = 0.25

# Zone indices, bin indices of shape (numeric inputs, rows), and labels. Every job rereads all blocks, so each array
# uses the smallest lossless dtype.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class ZoneTreesModel(MatrixRegressionModel):
    """Tree ensemble that predicts a weighted sum of regression tree outputs from a feature vector column."""

    shape = declare_param("shape", "the layout of the feature vector")
    bounds = declare_param(
        "bounds",
        "per numeric input, the upper bounds of its levels",
        TypeConverters.toListListFloat,
    )
    trees = declare_param(
        "trees", "each tree's arrays, compressed", TypeConverters.toListString
    )
    weights = declare_param(
        "weights", "one weight per tree", TypeConverters.toListFloat
    )
    averaged = declare_param(
        "averaged",
        "whether the sum is divided by the number of trees",
        TypeConverters.toBoolean,
    )
    copied = declare_param(
        "copied",
        "the columns that the vector is a plain copy of, if any",
        TypeConverters.toListString,
    )

    defaults = {"copied": []}

    @property
    def numFeatures(self) -> int:
        """Length of the feature vector."""
        return self._shape().slots

    @property
    def depth(self) -> int:
        """Depth of the deepest tree."""
        return max(tree.depth for tree in self._trees())

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total reduction in squared error. Trees in a forest are weighted equally."""
        gains = (
            np.bincount(tree.nodes["slot"], tree.nodes["gain"], self.numFeatures)
            for tree in self._trees()
        )
        total = sum(
            gain / (gain.sum() or 1.0) if self.getOrDefault(self.averaged) else gain
            for gain in gains
        )
        return DenseVector(total / (total.sum() or 1.0))

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        bin_edges = [np.array(edges) for edges in self.getOrDefault(self.bounds)]
        weighted_trees = list(zip(self.getOrDefault(self.weights), self._trees()))
        divisor = len(weighted_trees) if self.getOrDefault(self.averaged) else 1
        return (
            lambda inputs: _predict_ensemble(
                weighted_trees, _bin_inputs(inputs, bin_edges)
            )
            / divisor
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()
        shape = self._shape()
        source_cols = self.getOrDefault(self.copied)
        vector = _vector(
            self.getFeaturesCol(),
            source_cols if set(source_cols) <= set(dataset.columns) else [],
        )

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                predict(_to_input_matrix(shape, vectors)) if len(vectors) else [],
                pa.float64(),
            )

        prediction = F.arrow_udf(predict_batch, "double")(vector)
        return dataset.withColumn(self.getPredictionCol(), prediction)

    def _shape(self) -> FeatureLayout:
        return FeatureLayout(**self.getOrDefault(self.shape))

    def _trees(self) -> list[Tree]:
        return [
            _deserialize_tree(serialized)
            for serialized in self.getOrDefault(self.trees)
        ]


class ZoneTreeTrainer:
    """Fits tree models on persisted rows with a fixed feature layout. Rows are binned lazily and reused by all fits."""

    def __init__(
        self,
        encoded_df: DataFrame,
        encoding: Encoding,
        zones: int,
        inputs: Sequence[str],
    ) -> None:
        self._copied = [ZONE_INDEX, *inputs] if encoding is Encoding.TREE else []
        self._encoded, self._vector = encoded_df, _vector(FEATURES, self._copied)
        self._shape = partial(
            FeatureLayout, zones, encoding is Encoding.LINEAR, len(inputs)
        )
        self._bounds = {}
        self._blocks = {}
        self._coding = threading.Lock()

    def fit(self, regressor: Estimator) -> ZoneTreesModel:
        """Fit the decision tree, random forest or gradient-boosted trees configured by an MLlib `regressor`."""
        shape = self._shape(regressor.getMaxBins())
        is_forest = isinstance(regressor, RandomForestRegressor)
        bin_edges, blocks = self._coded(
            shape, _FOREST_BLOCK_ROWS if is_forest else _BLOCK_ROWS
        )
        num_trees = regressor.getNumTrees() if is_forest else 1
        grower = _TreeGrower(
            shape, regressor.getMaxDepth(), num_trees, regressor.getSeed()
        )
        if isinstance(regressor, GBTRegressor):
            weights = [1.0] + [regressor.getStepSize()] * (regressor.getMaxIter() - 1)
            trees = _fit_boosted_trees(grower, blocks, weights)
        else:
            weights, trees = [1.0] * num_trees, grower.grow(blocks)
        return ZoneTreesModel(
            featuresCol=FEATURES,
            predictionCol=regressor.getPredictionCol(),
            shape=asdict(shape),
            bounds=[edges.tolist() for edges in bin_edges],
            trees=[_serialize_tree(tree) for tree in trees],
            weights=weights,
            averaged=is_forest,
            copied=self._copied,
        )

    def _coded(
        self, shape: FeatureLayout, rows_per_block: int
    ) -> tuple[list[np.ndarray], RDD]:
        train_df = self._encoded.select(
            self._vector.alias("vector"), F.col(COUNT_COL).cast("double").alias("label")
        )
        with self._coding:
            if shape not in self._bounds:
                self._bounds[shape] = _compute_bin_edges(train_df, shape)
            bin_edges, row_count = self._bounds[shape]
            num_blocks = math.ceil(row_count / rows_per_block)
            if (shape, num_blocks) not in self._blocks:
                self._blocks[shape, num_blocks] = _build_zone_blocks(
                    train_df, shape, bin_edges, num_blocks
                )
            return bin_edges, self._blocks[shape, num_blocks]


@dataclass(frozen=True)
class _TreeGrower:
    """Grows trees in parallel. If `trees` > 1, each bootstraps the rows and samples a third of the features per node."""

    shape: FeatureLayout
    depth: int
    trees: int
    seed: int

    def grow(self, blocks: RDD) -> list[Tree]:
        if self.trees == 1:
            return [_grow_single_tree(self.shape, self.depth, blocks)]
        trees = dict.fromkeys(range(self.trees), Tree.root(self.shape))
        for _ in range(self.depth):
            if active_trees := {
                tree_id: tree for tree_id, tree in trees.items() if tree.open_nodes
            }:
                trees.update(self._deepen(blocks, active_trees))
        return list(trees.values())

    def _deepen(self, blocks: RDD, trees: dict[int, Tree]) -> list[tuple[int, Tree]]:
        def compute_histograms(
            block: Block, tree_ids: Sequence[int]
        ) -> Iterator[tuple[int, NodeHistograms]]:
            zones, bins, labels = block
            (distinct_zones, codes), label_stats = reindex_zones(
                zones, bins
            ), _label_values(labels)
            for tree_id in tree_ids:
                input_mask = self._drawn(tree_id, trees[tree_id]) > 0
                sample_weights = self._copies(tree_id, zones)
                yield tree_id, trees[tree_id].sums(
                    self.shape,
                    input_mask,
                    codes,
                    label_stats,
                    sample_weights,
                    distinct_zones,
                )

        def split_tree(
            keyed_histograms: tuple[int, NodeHistograms],
        ) -> tuple[int, Tree]:
            tree_id, histograms = keyed_histograms
            return tree_id, trees[tree_id].split(
                self.shape, self._allowed(tree_id, trees[tree_id]), histograms
            )

        num_groups = _tasks_per_block(
            len(trees), blocks.getNumPartitions(), blocks.context.defaultParallelism
        )
        tasks = blocks.cartesian(
            blocks.context.parallelize(
                [list(trees)[i::num_groups] for i in range(num_groups)], num_groups
            )
        )
        histograms_rdd = tasks.flatMap(lambda task: compute_histograms(*task))
        return (
            histograms_rdd.reduceByKey(
                operator.add, math.ceil(len(trees) / _TREES_PER_TASK), int
            )
            .map(split_tree)
            .collect()
        )

    def _copies(self, tree_id: int, zones: np.ndarray) -> np.ndarray:
        """Return a tree's Poisson(1) bootstrap weights for a block's rows, or all ones if every draw is 0."""
        num_rows = len(zones)
        cdf = np.cumsum(
            [0, *(math.exp(-1) / math.factorial(count) for count in range(12))]
        )
        inverse_cdf = np.arange(12, dtype=np.uint8).repeat(
            np.diff(np.rint(cdf * 2**16)).astype(int)
        )
        draws = self._random(tree_id, 0, int(zones[0])).bit_generator.random_raw(
            math.ceil(num_rows / 4)
        )
        sample_weights = inverse_cdf.take(
            draws.astype("<u8", copy=False).view("<u2")[:num_rows], mode="wrap"
        )
        return sample_weights if sample_weights.any() else sample_weights + 1

    def _drawn(self, tree_id: int, tree: Tree) -> np.ndarray:
        """Sample each open node's feature count for the zone and each numeric input. Deterministic across tasks."""
        sizes = [self.shape.zone_slots] + [1] * self.shape.numbers
        subset_size = math.ceil(self.shape.slots / 3)
        return self._random(tree_id, 1, tree.depth).multivariate_hypergeometric(
            sizes, subset_size, tree.open_nodes
        )

    def _allowed(self, tree_id: int, tree: Tree) -> np.ndarray:
        """Return each open node's candidate feature mask, matching the counts sampled by `_drawn`."""
        feature_counts = self._drawn(tree_id, tree)
        rng = self._random(tree_id, 2, tree.depth)
        zone_mask = np.arange(self.shape.zone_slots) < feature_counts[:, :1]
        return np.hstack([rng.permuted(zone_mask, axis=1), feature_counts[:, 1:] > 0])

    def _random(self, *keys: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *keys])


def _grow_single_tree(shape: FeatureLayout, max_depth: int, blocks: RDD) -> Tree:
    """Grow one tree on all rows and features, deriving each larger sibling's bins by histogram subtraction."""
    tree = Tree.root(shape)
    full_histograms = None
    num_blocks = blocks.getNumPartitions()
    while tree.open_nodes and tree.depth < max_depth:
        input_mask = np.ones((tree.open_nodes, 1 + shape.numbers), bool)
        if full_histograms:
            input_mask[~tree.smaller_halves(), 1:] = False
        fan_in = min(FAN_IN, max(3, _NODE_BATCH_SIZE // tree.open_nodes))
        reduce_depth = max(1, math.ceil(math.log(num_blocks, fan_in)))
        histograms = blocks.map(
            partial(_compute_block_histograms, shape, tree, input_mask)
        ).treeReduce(operator.add, reduce_depth)
        full_histograms = (
            tree.with_larger_halves(histograms, full_histograms)
            if full_histograms
            else histograms
        )
        tree = tree.split(
            shape, np.ones((tree.open_nodes, shape.slots), bool), full_histograms
        )
    return tree


def _compute_block_histograms(
    shape: FeatureLayout, tree: Tree, uses: np.ndarray, block: Block
) -> NodeHistograms:
    zones, bins, labels = block
    distinct_zones, codes = reindex_zones(zones, bins)
    return tree.sums(
        shape,
        uses,
        codes,
        _label_values(labels),
        np.ones(len(labels), np.uint8),
        distinct_zones,
    )


def _label_values(labels: np.ndarray) -> np.ndarray:
    label_stats = np.ones(len(labels), complex)
    label_stats.imag = (
        labels
        if labels.dtype.kind == "u"
        else np.rint(labels / _LABEL_QUANTIZATION_STEP) * _LABEL_QUANTIZATION_STEP
    )
    return label_stats


def _tasks_per_block(num_trees: int, num_blocks: int, num_cores: int) -> int:
    """Choose how many tasks share a block's trees. Each rereads the block, which pays off only with idle cores."""

    def estimate_duration(num_tasks: int) -> int:
        return math.ceil(num_blocks * num_tasks / num_cores) * (
            _READ_COST + math.ceil(num_trees / num_tasks)
        )

    return min(
        range(
            math.ceil(num_trees / _MOST_TREES_PER_READ),
            math.ceil(num_trees / _TREES_PER_TASK) + 1,
        ),
        key=estimate_duration,
    )


def _fit_boosted_trees(
    grower: _TreeGrower, blocks: RDD, weights: Sequence[float]
) -> list[Tree]:
    """Fit the first tree to the labels and the rest to the negative gradient of squared loss (twice the residual)."""
    trees, cached_rdds = grower.grow(blocks), []
    try:
        for iteration, weight in enumerate(weights[:-1], start=1):
            blocks = blocks.map(
                partial(_update_pseudo_residuals, weight, trees[-1], iteration == 1)
            ).persist(StorageLevel.MEMORY_AND_DISK)
            cached_rdds.append(blocks)
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees += grower.grow(blocks)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _update_pseudo_residuals(
    weight: float, tree: Tree, is_first: bool, block: Block
) -> Block:
    """Return the block with its pseudo-residuals (2 * residual) after `tree`. If `is_first`, the input holds labels."""
    zones, bins, targets = block
    predictions = weight * tree.predict(np.vstack([zones, bins]))
    return (
        zones,
        bins,
        2 * (targets - predictions) if is_first else targets - 2 * predictions,
    )


def _predict_ensemble(
    weighted_trees: Sequence[tuple[float, Tree]], codes: np.ndarray
) -> np.ndarray:
    return sum(weight * tree.predict(codes) for weight, tree in weighted_trees)


def _compute_bin_edges(
    df: DataFrame, shape: FeatureLayout
) -> tuple[list[np.ndarray], int]:
    """Return each numeric input's bin edges, computed from value counts over all rows, and the total row count."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if matrices := [
            _to_input_matrix(shape, batch["vector"])[:, 1:] for batch in batches
        ]:
            for input_idx, column in enumerate(np.vstack(matrices).T):
                mantissas, exponents = np.frexp(column)
                truncated = np.ldexp(
                    np.trunc(mantissas * 2**_LEADING_BITS), exponents - _LEADING_BITS
                )
                values, counts = np.unique(truncated, return_counts=True)
                yield pa.record_batch(
                    {
                        "number": np.full(len(values), input_idx),
                        "value": values,
                        "rows": counts,
                    }
                )

    partial_counts_df = df.mapInArrow(
        count_values, "number long, value double, rows long"
    )
    totals = (
        partial_counts_df.groupBy("number", "value")
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("value")
    )
    input_indices, all_values, all_counts = (
        column.to_numpy() for column in totals.columns
    )
    bin_edges = []
    for input_idx in range(shape.numbers):
        values, counts = (
            all_values[input_indices == input_idx],
            all_counts[input_indices == input_idx],
        )
        edge_indices = np.arange(len(values) - 1)
        if len(values) > shape.levels:
            cdf = np.cumsum(
                (1 - _SHARE_BY_VALUE) * counts / counts.sum()
                + _SHARE_BY_VALUE / len(values)
            )
            edge_indices = np.unique(
                np.searchsorted(cdf[:-2], np.arange(1, shape.levels) / shape.levels)
            )
        bin_edges.append(values[edge_indices] / 2 + values[edge_indices + 1] / 2)
    return bin_edges, int(all_counts[input_indices == 0].sum())


def _build_zone_blocks(
    df: DataFrame,
    shape: FeatureLayout,
    bin_edges: Sequence[np.ndarray],
    num_blocks: int,
) -> RDD:
    """Bin the rows, partition them by zone into `num_blocks` blocks, and checkpoint the result.

    Zones are indexed by size, so round-robin assignment keeps the blocks balanced.
    """
    code_dtype = np.min_scalar_type(max(shape.zones, shape.levels, num_blocks))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            batches, start=TaskContext.get().partitionId() << 32
        ):
            codes, labels = (
                _bin_inputs(
                    _to_input_matrix(shape, batch["vector"]), bin_edges
                ).T.astype(code_dtype),
                batch["label"].to_numpy(),
            )
            order = np.argsort(codes[:, 0] % num_blocks, kind="stable")
            block_ids, starts = np.unique(
                codes[order, 0] % num_blocks, return_index=True
            )
            fragments = zip(block_ids.tolist(), np.split(order, starts[1:]))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block_id,
                        "place": batch_id,
                        "codes": codes[row_indices].tobytes(),
                        "labels": labels[row_indices].tobytes(),
                    }
                    for block_id, row_indices in fragments
                ]
            )

    def assemble_block(partition: Iterable[Row]) -> Iterator[Block]:
        if fragments := sorted(partition, key=lambda fragment: fragment.place):
            labels = np.frombuffer(b"".join(fragment.labels for fragment in fragments))
            codes = (
                np.frombuffer(
                    b"".join(fragment.codes for fragment in fragments), code_dtype
                )
                .reshape(len(labels), -1)
                .T
            )
            bins = np.ascontiguousarray(codes[1:], np.min_scalar_type(shape.levels - 1))
            yield codes[0].copy(), bins, _downcast_labels(labels)

    get_shared_root(df.sparkSession)
    fragments_df = df.mapInArrow(
        partition_batches, "block long, place long, codes binary, labels binary"
    )
    blocks = fragments_df.repartitionById(
        num_blocks, F.col("block").cast("int")
    ).rdd.mapPartitions(assemble_block)
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks.unpersist()


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    fits_uint32 = (
        0 <= labels.min() and labels.max() < 2**32 and (labels == np.rint(labels)).all()
    )
    return (
        labels.astype(np.min_scalar_type(int(labels.max()))) if fits_uint32 else labels
    )


def _vector(vector_col: str, source_cols: Sequence[str]) -> Column:
    """Return the features as a struct, built from `source_cols` if given, as they convert to Arrow much faster."""
    return (
        F.struct(*(F.col(column).cast("double") for column in source_cols))
        if source_cols
        else _vector_entries(vector_col)
    )


def _vector_entries(vector_col: str) -> Column:
    """Return a vector's indices and values. Dense vectors get empty indices, as null arrays convert to Arrow slowly."""
    fields = F.unwrap_udt(vector_col)
    indices = F.coalesce(fields["indices"], F.array().cast("array<int>"))
    return F.struct(indices.alias("slots"), fields["values"].alias("values"))


def _to_input_matrix(shape: FeatureLayout, vectors: pa.StructArray) -> np.ndarray:
    """Convert vectors or plain columns to a matrix of the zone index followed by the numeric inputs.

    With one-hot encoding, rows with no indicator set get the zone index `shape.zones`.
    """
    if pa.types.is_floating(vectors.type[0].type):
        return np.array([column.to_numpy() for column in vectors.flatten()]).T
    index_lists, value_lists = vectors.flatten()
    values = value_lists.flatten().to_numpy()
    lengths = value_lists.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    cols = np.arange(len(values)) - np.repeat(lengths.cumsum() - lengths, lengths)
    cols[np.repeat(index_lists.value_lengths().to_numpy() > 0, lengths)] = (
        index_lists.flatten().to_numpy()
    )
    matrix = np.zeros((len(vectors), 1 + shape.numbers))
    if shape.indicators:
        matrix[:, 0], is_nonzero = shape.zones, values != 0
        rows = rows[is_nonzero]
        cols = cols[is_nonzero]
        values = values[is_nonzero]
        values = np.where(cols < shape.zones, cols, values)
        cols = np.maximum(cols - shape.zones + 1, 0)
    matrix[rows, cols] = values
    return matrix


def _bin_inputs(inputs: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [inputs[:, 0], *map(np.searchsorted, bin_edges, inputs.T[1:])], np.int32
    )


def _serialize_tree(tree: Tree) -> str:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, *astuple(tree))
    return base64.b64encode(buffer.getvalue()).decode()


def _deserialize_tree(serialized: str) -> Tree:
    nodes, direction_bits, depth, open_nodes = np.load(
        io.BytesIO(base64.b64decode(serialized))
    ).values()
    return Tree(nodes, direction_bits, int(depth), int(open_nodes))
