"""A byte-level convolutional network for binary document quality classification.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce one logit per chunk.
The mean logit over all chunks determines the document's probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import bind, text_or_empty
from curbcast.llm.kernels import map_chunks, get_bytes_and_offsets, expand_run_lengths
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Minimum probability for a document to be classified as high quality.
DEFAULT_QUALITY_THRESHOLD = 0.3

# Used to right-pad texts shorter than one chunk.
_PAD_SYMBOL = 256

_MAX_REPEAT_PERIOD = 16

# Small enough for a batch's filter activations to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 8


@dataclass(frozen=True)
class ClassifierSettings:
    """Network architecture and training hyperparameters.

    Training uses at most `sample_documents` labelled documents, half per class, with `sample_chunks` evenly spaced
    chunks each. This caps the sample size (8 MB by default) regardless of corpus size or text length.

    Each batch is augmented with `looped_documents` synthetic negatives that repeat a few bytes of a sampled text. With
    only a few labelled examples, the filters would overfit to the repeated words instead of detecting repetition.
    """

    chunk_bytes: int = 256
    overlap_bytes: int = 16
    filters: int = 32
    filter_bytes: int = 5
    hidden_units: int = 32
    sample_documents: int = 8_000
    sample_chunks: int = 4
    steps: int = 600
    batch_documents: int = 32
    looped_documents: int = 6
    learning_rate: float = 0.02
    seed: int = 42


class Weights(NamedTuple):
    """Network parameters. `filters[k, symbol]` holds each filter's weight for that symbol at kernel offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network. Training uses class-balanced sampling, so the prior log-odds are added to its output."""

    settings: ClassifierSettings
    weights: Weights
    prior_log_odds: float

    def probability(self) -> Column:
        """Return the probability that the full `text` is high quality. Null or empty text is one chunk of padding."""
        return map_chunks(self.score_texts, "double", text_or_empty())

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability for each text in a batch."""
        chunks, text_indices = split_into_chunks(texts, self.settings)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [_convolve(self.weights, batch).max(axis=0) for batch in batches]
        )
        _, _, logits = _dense_layers(self.weights, pooled, chunks)
        return pa.array(
            _sigmoid(
                np.bincount(text_indices, logits) / np.bincount(text_indices)
                + self.prior_log_odds
            )
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Train on the documents that `labels` (doc_id, quality) marks as high (1) or low (0) quality.

    Other labels and null ids are ignored, and label rows are deduplicated. Unless documents of both classes are found,
    the model predicts the smoothed fraction of positive labels for every text, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    distinct_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int")
    ).distinct()
    class_counts = dict(distinct_labels.groupBy("quality").count().collect())
    chunks, targets = _training_sample(docs, distinct_labels, settings)
    rng = np.random.default_rng(settings.seed)
    weights = initial_weights(settings, rng)
    if 0 < targets.sum() < len(targets):
        _train(weights, chunks, targets, settings, rng)
    return QualityClassifier(
        settings,
        weights,
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
    )


def filter_quality_documents(
    docs: DataFrame,
    model: QualityClassifier,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at or above `threshold`, unchanged."""
    return docs.filter(model.probability() >= threshold)


def split_into_chunks(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and each chunk's text index. A text's last chunk is aligned to its end."""
    data, offsets = get_bytes_and_offsets(texts)
    size = settings.chunk_bytes
    stride = settings.chunk_bytes - settings.overlap_bytes
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - size, 0)
    text_indices, chunk_indices = expand_run_lengths(1 + -(-last_starts // stride))
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, size)), size)
    chunks = windows[
        offsets[text_indices]
        + np.minimum(chunk_indices * stride, last_starts[text_indices])
    ].astype(np.int16)
    chunks[np.arange(size) >= lengths[text_indices, None]] = _PAD_SYMBOL
    return chunks, text_indices


def initial_weights(settings: ClassifierSettings, rng: np.random.Generator) -> Weights:
    """Initialise the filter and hidden weights randomly, and the output weights and all biases to zero."""
    return Weights(
        filters=rng.normal(
            0, 0.1, (settings.filter_bytes, _PAD_SYMBOL + 1, settings.filters)
        ).astype(np.float32),
        hidden=rng.normal(0, 0.2, (settings.filters + 1, settings.hidden_units)),
        hidden_bias=np.zeros(settings.hidden_units),
        output=np.zeros(settings.hidden_units),
        output_bias=np.zeros(1),
    )


def loss_and_gradient(
    weights: Weights, documents: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean log loss and its gradient for `documents` of shape (document, chunk, byte)."""
    chunks = documents.reshape(-1, documents.shape[2])
    activations = _convolve(weights, chunks)
    max_indices = activations.argmax(axis=0)
    inputs, hidden, chunk_logits = _dense_layers(
        weights, np.take_along_axis(activations, max_indices[None], 0)[0], chunks
    )
    logits = chunk_logits.reshape(len(documents), -1).mean(axis=1)

    grad_logits = np.repeat(_sigmoid(logits) - targets, documents.shape[1]) / len(
        chunks
    )
    grad_hidden = np.outer(grad_logits, weights.output) * (hidden > 0)
    grad_pooled = grad_hidden @ weights.hidden[:-1].T
    grad_filters = np.zeros(weights.filters.shape)
    for offset, table in enumerate(grad_filters):
        np.add.at(
            table,
            (
                np.take_along_axis(chunks, max_indices + offset, 1),
                np.arange(table.shape[1]),
            ),
            grad_pooled,
        )
    gradient = Weights(
        grad_filters,
        inputs.T @ grad_hidden,
        grad_hidden.sum(0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    )
    return float(np.mean(np.logaddexp(0, logits) - targets * logits)), gradient


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the filter activations as an array of shape (position, chunk, filter)."""
    symbols = np.ascontiguousarray(chunks.T, dtype=np.intp)
    n_positions = len(symbols) - len(weights.filters) + 1
    activations = weights.filters[0].take(symbols[:n_positions], axis=0)
    for offset in range(1, len(weights.filters)):
        activations += weights.filters[offset].take(
            symbols[offset : offset + n_positions], axis=0
        )
    return activations


def _dense_layers(
    weights: Weights, pooled: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each chunk's inputs, hidden activations and logit.

    The non-padding fraction is an extra input feature that distinguishes short texts from repetitive ones.
    """
    inputs = np.column_stack((pooled, (chunks != _PAD_SYMBOL).mean(axis=1)))
    hidden = np.maximum(inputs @ weights.hidden + weights.hidden_bias, 0)
    return inputs, hidden, hidden @ weights.output + weights.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _training_sample(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled documents as an array of shape (document, chunk, byte), along with their labels."""
    size = settings.chunk_bytes
    n_chunks = settings.sample_chunks

    def sample_class(label: int) -> DataFrame:
        sort_key = F.xxhash64("doc_id", F.lit(settings.seed))
        return (
            labels.filter(F.col("quality") == label)
            .orderBy(sort_key, "doc_id")
            .limit(settings.sample_documents // 2)
        )

    def extract_chunks(data: Column) -> Column:
        stride = F.greatest(F.length(data) - size, F.lit(0)) / max(n_chunks - 1, 1)
        return F.array(
            *(
                F.substring(data, (stride * i).cast("int") + 1, size)
                for i in range(n_chunks)
            )
        )

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    chunked_docs = sampled_docs.select(
        "doc_id",
        "quality",
        bind(text_or_empty().cast("binary"), extract_chunks).alias("chunks"),
    )
    sample = (
        chunked_docs.groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    chunks, _ = split_into_chunks(sample["chunks"].combine_chunks().flatten(), settings)
    return chunks.reshape(-1, n_chunks, size), sample["quality"].to_numpy()


def _make_repetitive_examples(
    documents: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Build synthetic negatives by tiling each chunk with its first few bytes, preserving padding."""
    periods = rng.integers(
        2, _MAX_REPEAT_PERIOD, (*documents.shape[:2], 1), endpoint=True
    )
    tiled = np.take_along_axis(documents, np.arange(documents.shape[2]) % periods, 2)
    return np.where(documents == _PAD_SYMBOL, documents, tiled)


def _train(
    weights: Weights,
    chunks: np.ndarray,
    targets: np.ndarray,
    settings: ClassifierSettings,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place with Adam, using class-balanced sampling and two chunks per document."""
    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_documents // 2)
                for indices in class_indices
            ]
        )
        synthetic = _make_repetitive_examples(
            rng.choice(chunks, settings.looped_documents), rng
        )
        examples = np.concatenate((chunks[batch], synthetic))
        labels = np.pad(targets[batch], (0, len(synthetic)))
        _, gradient = loss_and_gradient(
            weights, rng.permutation(examples, axis=1)[:, :2], labels
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for param, grad, m, v in zip(weights, gradient, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
