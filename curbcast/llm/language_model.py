"""Train a hashed maximum-entropy language model on a full corpus and score documents with it.

The most frequent words get dedicated outcomes. All other words are hashed into the remaining outcomes and split each
outcome's probability by their add-one smoothed counts, with one count reserved for unseen words. Word counts are exact
and stay in a distributed table. Only a bounded number of frequent words is broadcast; rare words are looked up with a
join, which therefore has no skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import text_or_empty
from curbcast.llm.frames import quoted, releasing_shuffles, stored
from curbcast.llm.kernels import (
    to_list_array,
    lengths_to_offsets,
    map_batches,
    map_chunks,
    iter_chunk_slices,
    count_unique,
)
from curbcast.llm.maxent import (
    MaxentShape,
    add_feature_counts,
    context_rows,
    log10_probabilities,
    tokenize,
    unigram_weights,
)
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Number of values per gradient slice, and the maximum fan-in of the tree aggregation.
_SLICE, _FAN_IN = 1 << 17, 32

_SLICE_SCHEMA = "part long, start long, numbers binary"
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_frequent long, log_counts double, log_outcomes double, rare array<long>"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Documents are hashed into `updates` mini-batches with one gradient step each, so an epoch uses every token once.
    `penalty` is the strength of L2 regularization towards the unigram model. A word is frequent if its relative
    frequency is at least 1 / `max_frequent_words`; this affects where counts are looked up, but not the results.
    """

    shape: MaxentShape = MaxentShape()
    updates: int = 4
    epochs: int = 1
    penalty: float = 4.0
    max_frequent_words: int = 1 << 21


class _Lexicon:
    """Executor-side lookup of outcomes and counts, backed by the broadcast frequent words in descending count order."""

    def __init__(self, words: Broadcast, num_dedicated: int, num_outcomes: int):
        self.words = words
        self.own_outcomes = num_dedicated
        self.shared_outcomes = num_outcomes - num_dedicated
        self._ranks = None

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's outcome and count. The count is 0 for tokens that are not frequent."""
        hashes, counts = self.words.value
        if self._ranks is None:
            self._ranks = pd.Index(hashes)
        signed_tokens = tokens.view(np.int64)
        ranks = self._ranks.get_indexer(signed_tokens)
        is_dedicated = (ranks >= 0) & (ranks < self.own_outcomes)
        return (
            np.where(
                is_dedicated,
                ranks,
                self.own_outcomes + signed_tokens % self.shared_outcomes,
            ),
            counts[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds (token, n), and `masses` the total add-one smoothed count per outcome."""

    shape: MaxentShape
    weights: np.ndarray
    masses: np.ndarray
    lexicon: _Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on every token in `docs`: words split on ASCII whitespace with A-Z lowercased, plus an end token per text.

    Null texts contribute only the end token, and duplicate rows count each time. Empty input gives a uniform model.
    """
    shape = settings.shape
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "token long, n long")
    vocabulary = stored(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "vocabulary"
    )
    total_tokens, distinct_tokens = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    lexicon, masses = _assign_outcomes(vocabulary, total_tokens, settings)

    initial_weights = unigram_weights(shape, masses)
    weights = initial_weights.copy()
    # Each task reads about as many tokens as there are weights, so its gradient is no larger than its input.
    num_partitions = max(1, math.ceil(total_tokens / settings.updates / weights.size))
    batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(settings.updates))
    for step in range(settings.epochs * settings.updates):
        batch = docs.where(batch_id == step % settings.updates).select(
            text_or_empty().alias("text")
        )
        observed, expected = _aggregate_feature_counts(
            batch, num_partitions, shape, weights, lexicon
        )
        gradient = observed - expected - settings.penalty * (weights - initial_weights)
        weights += gradient / (
            shape.features * (observed + expected) / 2 + settings.penalty
        )
    return LanguageModel(
        shape, weights, masses, lexicon, vocabulary, total_tokens, distinct_tokens
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per input row, with the columns in `keep` and the following document-level scores.

    - `n_tokens`, `n_known`: the token count (1 for a null or empty text) and the number of tokens seen in training.
    - `base_score`: log10 probability under the add-one smoothed unigram model.
    - `score`: log10 probability under the model.
    - `perplexity`: per-token perplexity under the model.
    """
    shape = model.shape
    lexicon = model.lexicon
    log_masses = np.log10(model.masses)
    exp_weights = docs.sparkSession.sparkContext.broadcast(np.exp(model.weights))

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        tokens, lengths = tokenize(texts)
        outcomes, counts = lexicon.look_up(tokens)
        log_probs = log10_probabilities(
            exp_weights.value, context_rows(shape, tokens, lengths), outcomes
        )
        terms = (
            (counts > 0).astype(np.int64),
            np.log10(counts + 1),
            log_probs - log_masses[outcomes],
        )
        num_frequent, *log_sums = (
            np.add.reduceat(term, lengths_to_offsets(lengths)[:-1]) for term in terms
        )
        rare_tokens = to_list_array(
            tokens[counts == 0].view(np.int64), lengths - num_frequent
        )
        field_names = ["n_tokens", "n_frequent", "log_counts", "log_outcomes", "rare"]
        return pa.StructArray.from_arrays(
            [lengths, num_frequent, *log_sums, rare_tokens], field_names
        )

    partial_sums = map_chunks(
        compute_partial_scores, _PARTIAL_SCORES_SCHEMA, text_or_empty()
    )
    scored = docs.select(
        F.struct(*map(quoted, keep)).alias("kept"), partial_sums.alias("sums")
    )
    partial_scores = stored(
        scored.select(F.monotonically_increasing_id().alias("row"), "kept", "sums.*"),
        "partial-scores",
    )
    rare_counts = partial_scores.select("row", F.explode("rare").alias("token")).join(
        model.vocabulary, "token"
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )

    num_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    score = log_counts + F.col("log_outcomes")
    score_cols = {
        "n_tokens": num_tokens,
        "n_known": F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)),
        "base_score": log_counts
        - num_tokens * math.log10(model.train_tokens + model.distinct_tokens + 1),
        "score": score,
        "perplexity": F.pow(10, -score / num_tokens),
    }
    passthrough_cols = (
        F.col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in score_cols
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        *passthrough_cols, *(value.alias(name) for name, value in score_cols.items())
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        for chunk in iter_chunk_slices(texts, 1 << 22):
            tokens, counts = count_unique(tokenize(texts[chunk])[0])
            yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _assign_outcomes(
    vocabulary: DataFrame, total_tokens: int, settings: TrainingSettings
) -> tuple[_Lexicon, np.ndarray]:
    """Dedicate up to half of the outcomes to the most frequent words and compute each outcome's add-one mass."""
    num_outcomes = settings.shape.outcomes
    top_words = vocabulary.orderBy(F.desc("n"), "token").limit(num_outcomes // 2)
    frequent_words = (
        vocabulary.where(F.col("n") >= total_tokens / settings.max_frequent_words)
        .union(top_words)
        .distinct()
    )
    sorted_words = frequent_words.toArrow().sort_by(
        [("n", "descending"), ("token", "ascending")]
    )
    hashes = sorted_words["token"].to_numpy()
    counts = sorted_words["n"].to_numpy()
    num_dedicated = min(len(hashes), num_outcomes // 2)

    shared_masses = np.ones(num_outcomes - num_dedicated)
    for outcome, mass in (
        vocabulary.groupBy(F.pmod("token", F.lit(len(shared_masses))))
        .agg(F.sum(F.col("n") + 1))
        .collect()
    ):
        shared_masses[outcome] += mass
    np.subtract.at(
        shared_masses,
        hashes[:num_dedicated] % len(shared_masses),
        counts[:num_dedicated] + 1,
    )
    # Append a sentinel so that rank -1 (a word that is not frequent) maps to a count of 0.
    words = vocabulary.sparkSession.sparkContext.broadcast(
        (hashes, np.append(counts, 0))
    )
    return _Lexicon(words, num_dedicated, num_outcomes), np.concatenate(
        (counts[:num_dedicated] + 1, shared_masses)
    )


def _aggregate_feature_counts(
    texts: DataFrame,
    num_partitions: int,
    shape: MaxentShape,
    weights: np.ndarray,
    lexicon: _Lexicon,
) -> np.ndarray:
    """Compute the observed and expected feature counts for each weight, using tree aggregation across partitions."""
    spark = texts.sparkSession
    exp_weights = spark.sparkContext.broadcast(np.exp(weights))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, *exp_weights.value.shape), np.float32)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens, lengths = tokenize(batch["text"][chunk])
                outcomes, _ = lexicon.look_up(tokens)
                add_feature_counts(
                    counts,
                    exp_weights.value,
                    context_rows(shape, tokens, lengths),
                    outcomes,
                )
        for start in range(0, counts.size, _SLICE):
            if (values := counts.reshape(-1)[start : start + _SLICE]).any():
                yield from _slice_row(
                    TaskContext.get().partitionId(), start, values
                ).to_batches()

    slices = map_batches(texts.coalesce(num_partitions), count_partition, _SLICE_SCHEMA)
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _FAN_IN)
        grouped_slices = slices.withColumn(
            "part", F.expr(f"part div {_FAN_IN}")
        ).groupBy("part", "start")
        slices = grouped_slices.applyInArrow(_sum_slices, _SLICE_SCHEMA)
    total_counts = np.zeros(2 * weights.size, np.float32)
    with releasing_shuffles(spark):
        for _, start, values in slices.collect():
            total_counts[start : start + _SLICE] = np.frombuffer(values, np.float32)
    exp_weights.destroy()
    return total_counts.reshape(2, *weights.shape)


def _slice_row(partition_id: int, start: int, values: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "part": [partition_id],
            "start": [start],
            "numbers": [values.astype(np.float32).tobytes()],
        }
    )


def _sum_slices(group: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
        for values in group["numbers"]
    )
    return _slice_row(group["part"][0].as_py(), group["start"][0].as_py(), total)
