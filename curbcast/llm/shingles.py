"""Build the word shingle sets of a corpus, keeping only what a similarity join needs.

Each set is identified by a 64-bit fingerprint, so duplicate texts map to the same set. A shingle unique to one set
counts toward its size but never toward an overlap, so only shared shingles are kept, as tokens that sort by ascending
frequency. Shingles are packed into arrays and shuffled once, to shards of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import text_or_empty
from curbcast.llm.frames import (
    BROADCAST_VALUES,
    document_key,
    releasing_shuffles,
    stored,
)
from curbcast.llm.kernels import (
    GOLDEN_GAMMA,
    to_list_array,
    distinct_per_run,
    hash_words,
    map_batches,
    mix64,
    iter_chunk_slices,
    run_starts,
    count_unique,
    expand_run_lengths,
)
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# A token's low bits hold the shingle hash. The high bits hold log2 of the number of sets containing the shingle.
HASH_BITS = 58

# Maximum number of hot shingles to broadcast.
MAX_HOT_SHINGLES = 1 << 22

_CHUNK_BYTES = 1 << 21
_PROFILE_SCHEMA = "doc_id long, document long, set_id long, n_shingles long, repeated array<long>, holders array<long>"
_PACKED_POSTINGS_SCHEMA = (
    "shard long, tokens array<long>, set_ids array<long>, sizes array<int>"
)


@dataclass(frozen=True)
class ShingleSettings:
    """Shingling settings. `words` is the shingle width; the other two tune performance and do not affect results.

    A task counts about `shard_shingles` shingles at a time. To limit skew, a shingle found in `hot_sets` sets is spread
    across all tasks, and a set shared by that many rows is emitted from only one of those rows.
    """

    words: int = 5
    shard_shingles: int = 1 << 21
    hot_sets: int = 1_000


@dataclass(frozen=True)
class _ShingleSets:
    """Each text's set size and fingerprint, plus the shingles of the distinct sets and their source text indices."""

    sizes: np.ndarray
    set_ids: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray


def build_shingle_sets(
    docs: DataFrame, settings: ShingleSettings, min_shared: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the members and the sets.

    The members are (doc_id, document, set_id, n_shingles), one per row of `docs`; set_id is null if there are no words.
    The sets are (set_id, size, tokens), limited to those sharing at least `min_shared` of their shingles with others.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("document"),
        text_or_empty().alias("text"),
    )
    profile = stored(
        map_batches(
            texts,
            lambda batches: _profile_shingle_sets(batches, settings.words),
            _PROFILE_SCHEMA,
        ),
        "set-members",
    )
    num_rows, total_shingles = profile.agg(
        F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))
    ).first()
    hot_threshold = max(settings.hot_sets, total_shingles / MAX_HOT_SHINGLES)
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(profile, hot_threshold)
    )
    num_shards = max(1, math.ceil(total_shingles / settings.shard_shingles))
    frequent_sets = find_frequent_sets(
        profile, max(settings.hot_sets, num_rows / BROADCAST_VALUES)
    )

    def rank_shingles(postings: pa.Table) -> pa.Table:
        tokens, set_ids, sizes = _shared_tokens(postings, *hot_broadcast.value)
        return _pack_postings(set_ids % num_shards, tokens, set_ids, sizes)

    def assemble_sets(postings: pa.Table) -> pa.Table:
        return _group_tokens_by_set(
            *(
                _flatten_list_column(postings, name)
                for name in ("tokens", "set_ids", "sizes")
            ),
            min_shared,
        )

    ranked = (
        shard_postings(texts, frequent_sets, settings.words, num_shards, hot_broadcast)
        .groupBy("shard")
        .applyInArrow(rank_shingles, _PACKED_POSTINGS_SCHEMA)
    )
    sets = ranked.groupBy("shard").applyInArrow(
        assemble_sets, "set_id long, size long, tokens array<long>"
    )
    return profile.drop("repeated", "holders"), stored(sets, "shingle-sets")


def find_frequent_sets(members: DataFrame, min_rows: float) -> pa.Table:
    """Return (set_id, document) for each set with at least `min_rows` members, using one representative document."""
    grouped = members.where(F.col("set_id").isNotNull()).groupBy("set_id")
    member_counts = grouped.agg(
        F.count("*").alias("rows"), F.min("document").alias("document")
    )
    with releasing_shuffles(members.sparkSession):
        return member_counts.where(F.col("rows") >= min_rows).drop("rows").toArrow()


def shard_postings(
    texts: DataFrame,
    frequent_sets: pa.Table,
    width: int,
    num_shards: int,
    hot_broadcast: Broadcast,
) -> DataFrame:
    """Assign the shingles of `texts` (document, text) to shards: hot shingles by set ID, the rest by shingle hash.

    Tasks only deduplicate within a chunk, so a set that appears in every chunk would skew its shards. The
    `frequent_sets` are therefore skipped in the main pass, and each is emitted from its representative document.
    """
    spark = texts.sparkSession
    frequent_set_ids = spark.sparkContext.broadcast(frequent_sets["set_id"].to_numpy())

    def build_postings(df: DataFrame, for_frequent_sets: bool) -> DataFrame:
        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hot_shingle_index = pd.Index(hot_broadcast.value[0])
            frequent_set_index = pd.Index(frequent_set_ids.value)
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                    sets = _shingle(batch["text"][chunk], width)
                    keep_mask = (
                        (frequent_set_index.get_indexer(sets.set_ids) >= 0)
                        == for_frequent_sets
                    )[sets.owners]
                    shingles = sets.shingles[keep_mask]
                    text_indices = sets.owners[keep_mask]
                    set_ids = sets.set_ids[text_indices]
                    sizes = sets.sizes.astype(np.int32)[text_indices]
                    shard_keys = np.where(
                        hot_shingle_index.get_indexer(shingles) >= 0, set_ids, shingles
                    )
                    yield from _pack_postings(
                        shard_keys % num_shards, shingles, set_ids, sizes
                    ).to_batches()

        return map_batches(df.select("text"), emit_postings, _PACKED_POSTINGS_SCHEMA)

    regular_postings = build_postings(texts, for_frequent_sets=False)
    if not len(frequent_sets):
        return regular_postings
    representatives = texts.join(
        F.broadcast(spark.createDataFrame(frequent_sets.select(["document"]))),
        "document",
        "left_semi",
    )
    return regular_postings.union(
        build_postings(
            representatives.select("text").distinct(), for_frequent_sets=True
        )
    )


def _shingle(texts: pa.Array, width: int) -> _ShingleSets:
    """Compute each text's shingle set. Texts are zero-padded, so one with fewer than `width` words has one shingle."""
    words = hash_words(texts)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        windows = windows * GOLDEN_GAMMA + padded[offset : offset + len(windows)]
    text_indices, positions = expand_run_lengths(counts)
    hashes = mix64(
        windows[words.bounds[text_indices] + width * text_indices + positions]
    ) >> (64 - HASH_BITS)
    shingles, text_indices = distinct_per_run(hashes, counts)

    set_ids = np.zeros(len(texts), np.uint64)
    np.add.at(set_ids, text_indices, mix64(shingles))
    is_first_occurrence = ~pd.Index(set_ids).duplicated()[text_indices]
    sizes = np.bincount(text_indices, minlength=len(texts))
    return _ShingleSets(
        sizes,
        set_ids.view(np.int64),
        shingles[is_first_occurrence].view(np.int64),
        text_indices[is_first_occurrence],
    )


def _profile_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set ID and size. A chunk's first row also lists the shingles shared by sets in it."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            sets = _shingle(batch["text"][chunk], width)
            shingles, set_counts = count_unique(sets.shingles)
            list_lengths = np.zeros(len(sets.sizes), np.int64)
            list_lengths[0] = np.count_nonzero(set_counts > 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "document": batch["document"][chunk],
                    "set_id": pa.array(sets.set_ids, mask=sets.sizes == 0),
                    "n_shingles": sets.sizes,
                    "repeated": to_list_array(shingles[set_counts > 1], list_lengths),
                    "holders": to_list_array(set_counts[set_counts > 1], list_lengths),
                }
            )


def _find_hot_shingles(
    profile: DataFrame, min_sets: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles observed in at least `min_sets` sets, and their set counts."""
    partial_counts = profile.select(F.inline(F.arrays_zip("repeated", "holders")))
    totals = partial_counts.groupBy("repeated").agg(F.sum("holders").alias("holders"))
    with releasing_shuffles(profile.sparkSession):
        hot_shingles = totals.where(F.col("holders") >= min_sets).toArrow()
    return hot_shingles["repeated"].to_numpy(), hot_shingles["holders"].to_numpy()


def _pack_postings(
    shard_ids: np.ndarray, tokens: np.ndarray, set_ids: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Pack postings into one row per shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    unique_shards, counts = count_unique(shard_ids)
    columns = {"tokens": tokens, "set_ids": set_ids, "sizes": sizes}
    return pa.table(
        {"shard": unique_shards}
        | {
            name: to_list_array(values[order], counts)
            for name, values in columns.items()
        }
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate(
        [chunk.to_numpy() for chunk in pc.list_flatten(table[name]).chunks]
    )


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return count_unique(sorted_values[~run_starts(sorted_values)])[0]


def _shared_tokens(
    postings: pa.Table, hot_shingles: np.ndarray, hot_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the sets containing each shingle in a shard, and convert the postings of shared shingles to tokens.

    Most shingles occur once. They are filtered out first, one column at a time, to avoid copying the whole shard.
    """
    shingles = _flatten_list_column(postings, "tokens")
    row_indices = np.flatnonzero(
        pd.Index(shingles).isin(
            np.concatenate((_find_duplicate_values(shingles), hot_shingles))
        )
    )
    shingles = shingles[row_indices]
    set_ids, sizes = (
        _flatten_list_column(postings, name)[row_indices]
        for name in ("set_ids", "sizes")
    )
    row_indices = np.lexsort((set_ids, shingles))
    row_indices = row_indices[run_starts(shingles[row_indices], set_ids[row_indices])]
    shingles = shingles[row_indices]
    set_ids = set_ids[row_indices]
    sizes = sizes[row_indices]

    unique_shingles, local_counts = count_unique(shingles)
    hot_indices = pd.Index(hot_shingles).get_indexer(unique_shingles)
    # Each shard sees only some of a hot shingle's sets, so use the broadcast count to rank it consistently.
    set_counts = np.repeat(
        np.where(hot_indices >= 0, np.append(hot_counts, 0)[hot_indices], local_counts),
        local_counts,
    )
    is_shared = set_counts > 1
    ranks = np.minimum(
        np.log2(set_counts[is_shared]), 2 ** (63 - HASH_BITS) - 1
    ).astype(np.int64)
    return (
        ranks << HASH_BITS | shingles[is_shared],
        set_ids[is_shared],
        sizes[is_shared],
    )


def _group_tokens_by_set(
    tokens: np.ndarray, set_ids: np.ndarray, sizes: np.ndarray, min_shared: Fraction
) -> pa.Table:
    order = np.argsort(set_ids, kind="stable")
    starts = np.flatnonzero(run_starts(set_ids[order]))
    shared_counts = np.diff(starts, append=len(order))
    set_sizes = sizes[order[starts]].astype(np.int64)
    keep_mask = (
        shared_counts * min_shared.denominator >= set_sizes * min_shared.numerator
    )
    sorted_tokens, _ = distinct_per_run(
        tokens[order[np.repeat(keep_mask, shared_counts)]], shared_counts[keep_mask]
    )
    selected_set_ids = set_ids[order[starts[keep_mask]]]
    return pa.table(
        {
            "set_id": selected_set_ids,
            "size": set_sizes[keep_mask],
            "tokens": to_list_array(sorted_tokens, shared_counts[keep_mask]),
        }
    )
