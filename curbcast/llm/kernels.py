"""Vectorized NumPy kernels for the Arrow text batches that Spark sends to Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.expressions import ASCII_WHITESPACE
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Target size of the text chunk a task processes at a time. Longer texts are not split across chunks.
CHUNK_BYTES = 1 << 20

# Maximum Arrow batch size sent to Python. The JVM and the Python worker both hold off-heap buffers of this size.
BATCH_BYTES = 1 << 23

# Odd 64-bit multiplier for order-dependent hash combining.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table for `hash_words` that lowercases A-Z and maps separators to spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(ASCII_WHITESPACE.encode())


@dataclass(frozen=True)
class HashedWords:
    """Flattened word hashes and byte offsets for a batch of texts. Text i spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of roughly `max_bytes` without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(run_starts(end_offsets // max_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def map_chunks(
    func: Callable[..., pa.Array], return_type: str, texts: Column, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF, one chunk at a time. `texts` must not contain nulls."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                yield func(*batch[chunk].flatten())

    _limit_arrow_batch_size(SparkSession.active())
    inputs = (
        column.alias(f"input_{index}")
        for index, column in enumerate((texts, *extra_cols))
    )
    return F.arrow_udf(process_batches, return_type)(F.struct(*inputs))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run of the given lengths. Return the distinct values and their run ids."""
    sorted_values = values.copy()
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        sorted_values[start:stop].sort()
    is_first = run_starts(sorted_values, run_ids)
    return sorted_values[is_first], run_ids[is_first]


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_starts(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def hash_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> HashedWords:
    """Split texts into words and hash each to 64 bits. Byte offsets are relative to the start of the first text."""
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != 32, prepend=False)
    )
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    lengths = ends - starts
    uint64_windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def read_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).view(np.uint64)

    hashes = (
        mix64(read_blocks(starts, lengths)) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(lengths > 8)
    run_ids, positions = expand_run_lengths((lengths[long_words] - 1) // 8)
    word_indices = long_words[run_ids]
    block_offsets = 8 * (positions + 1)
    block_hashes = mix64(
        read_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        )
    )
    np.add.at(hashes, word_indices, mix64(block_hashes + block_offsets.view(np.uint64)))
    return HashedWords(hashes, np.searchsorted(starts, text_offsets), starts, ends)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size.

    The setting is not restored because Spark reads it at execution time, possibly long after the operator returns.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
