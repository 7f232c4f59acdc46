"""Distributed aggregation over cached training data, for iterative models that MLlib does not provide.

Rows stay on the executors, packed into matrices. Each pass reduces every partition to one vector whose length
depends only on the model, and the vectors are summed by tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.session import register_module_by_value
from curbcast.workspace import cached

register_module_by_value(__name__)

# Maximum number of partial sums merged at one node of the aggregation tree.
FAN_IN = 32

_PARTIAL_SUMS_SCHEMA = "part long, vector binary"

# A feature matrix and its label vector.
Block = tuple[np.ndarray, np.ndarray]


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """View a non-empty Arrow column of equal-length arrays as a matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


@dataclass(frozen=True)
class TrainingStats:
    """Row and feature counts, the variance over all feature values, and the label mean and variance."""

    rows: int
    inputs: int
    input_variance: float
    label_mean: float
    label_variance: float


@dataclass(frozen=True)
class TrainingBlocks:
    """Cached training data, serialized as one binary row per Arrow batch."""

    packed: DataFrame
    partitions: int

    def total(
        self, summarize: Callable[[int, Iterator[Block]], np.ndarray]
    ) -> np.ndarray:
        """Call `summarize(partition_id, blocks)` on every partition and sum the resulting vectors.

        Vectors are summed in partition order, so the result does not depend on task completion order.
        """

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            yield from _partial_sum(
                partition_id, summarize(partition_id, _unpack_blocks(batches))
            ).to_batches()

        partials = self.packed.mapInArrow(summarize_partition, _PARTIAL_SUMS_SCHEMA)
        num_partials = self.partitions
        while num_partials > FAN_IN:
            num_partials = -(-num_partials // FAN_IN)
            grouped = partials.withColumn(
                "group", F.expr(f"part div {FAN_IN}")
            ).repartition(num_partials, "group")
            partials = grouped.groupBy("group").applyInArrow(
                _sum_group, _PARTIAL_SUMS_SCHEMA
            )
        return _sum_in_order(partials.collect())

    def overview(self) -> TrainingStats:
        """Compute summary statistics in one pass. Raise `ValueError` if there are no rows."""
        num_rows, num_values, value_sum, value_sum_sq, label_sum, label_sum_sq = (
            self.total(_moments)
        )
        if not num_rows:
            raise ValueError("There are no rows to train on.")
        return TrainingStats(
            rows=int(num_rows),
            inputs=int(num_values / num_rows),
            input_variance=max(
                value_sum_sq / num_values - (value_sum / num_values) ** 2, 0.0
            ),
            label_mean=label_sum / num_rows,
            label_variance=max(
                label_sum_sq / num_rows - (label_sum / num_rows) ** 2, 0.0
            ),
        )


@contextmanager
def training_blocks(
    rows: DataFrame, features: str, label: str
) -> Iterator[TrainingBlocks]:
    """Pack the feature array and label columns into blocks, cached until the context exits."""
    selected = rows.select(
        F.col(features).cast("array<double>"), F.col(label).cast("double")
    )
    with cached(
        selected.mapInArrow(_pack_blocks, "inputs binary, labels binary")
    ) as packed:
        yield TrainingBlocks(packed, packed.rdd.getNumPartitions())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            inputs = as_matrix(batch.column(0))
            labels = batch.column(1).to_numpy()
            yield pa.record_batch(
                {"inputs": [inputs.tobytes()], "labels": [labels.tobytes()]}
            )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for packed_inputs, packed_labels in zip(*batch.columns):
            labels = np.frombuffer(packed_labels.as_buffer())
            yield np.frombuffer(packed_inputs.as_buffer()).reshape(
                len(labels), -1
            ), labels


def _moments(_: int, partition: Iterator[Block]) -> np.ndarray:
    sums = np.zeros(6)
    for inputs, labels in partition:
        sums += [
            len(labels),
            inputs.size,
            inputs.sum(),
            np.square(inputs).sum(),
            labels.sum(),
            labels @ labels,
        ]
    return sums


def _partial_sum(partition_id: int, vector: np.ndarray) -> pa.Table:
    return pa.table(
        {"part": [partition_id], "vector": [np.asarray(vector, np.float64).tobytes()]}
    )


def _sum_in_order(partials: Iterable[tuple[int, bytes]]) -> np.ndarray:
    return sum(np.frombuffer(vector) for _, vector in sorted(partials))


def _sum_group(group: pa.Table) -> pa.Table:
    total = _sum_in_order(zip(group["part"].to_pylist(), group["vector"].to_pylist()))
    return _partial_sum(group["group"][0].as_py(), total)
