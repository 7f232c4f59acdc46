"""Numerical routines for a hashed maximum-entropy language model, applied to one batch of tokens at a time.

The model uses a two-level hierarchical softmax: it predicts an outcome's class, then its index within that class.
Each feature hashes the tokens at fixed distances before the target token to one row of a weight table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbcast.llm.kernels import GOLDEN_GAMMA, lengths_to_offsets, hash_words, mix64
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# The end-of-sequence token, and the beginning-of-sequence token that pads the context before a text's first word.
END, _BEFORE = np.uint64(0), np.uint64(1)

_TOKEN_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MaxentShape:
    """The feature templates and dimensions of a model.

    Each entry in `contexts` lists distances back from the target token. The defaults are the bigram, the trigram and
    the 1-skip bigram. A bias feature with no context is always added. Each feature has `rows` hash buckets per softmax
    level. There are `width` classes with `width` outcomes each.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    rows: int = 1 << 13
    width: int = 32

    @property
    def outcomes(self) -> int:
        return self.width * self.width

    @property
    def features(self) -> int:
        return 1 + len(self.contexts)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes with END appended to each text, and the token count per text."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.bounds[1:], END), words.counts + 1


def unigram_weights(shape: MaxentShape, masses: np.ndarray) -> np.ndarray:
    """Return weights indexed by (level, feature, row, label) that predict in proportion to `masses` in any context."""
    weights = np.zeros((2, shape.features, shape.rows, shape.width), np.float32)
    masses_by_class = masses.reshape(shape.width, shape.width)
    weights[0, 0, 0] = np.log(masses_by_class.sum(axis=1) / masses.sum())
    weights[1, 0, : shape.width] = np.log(
        masses_by_class / masses_by_class.sum(axis=1, keepdims=True)
    )
    return weights


def context_rows(
    shape: MaxentShape, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each token's context to a weight table row index for each feature."""
    lagged_tokens = [tokens]
    text_starts = lengths_to_offsets(lengths)[:-1]
    for _ in range(max(map(max, shape.contexts), default=0)):
        lagged_tokens.append(np.roll(lagged_tokens[-1], 1))
        lagged_tokens[-1][text_starts] = _BEFORE
    rows = np.zeros((shape.features, len(tokens)), np.intp)
    for feature, distances in enumerate(shape.contexts, 1):
        context_hash = np.zeros_like(tokens)
        for distance in distances:
            context_hash = context_hash * GOLDEN_GAMMA + lagged_tokens[distance]
        rows[feature] = ((mix64(context_hash) >> 32) * np.uint64(shape.rows)) >> 32
    return rows


def log10_probabilities(
    exp_weights: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Compute the log10 probability of each outcome given its context, from the exponentiated weights."""
    log_probs = np.zeros(len(outcomes))
    for batch_slice, _, _, labels, scores in _iter_predictions(
        exp_weights, rows, outcomes
    ):
        log_probs[batch_slice] += np.log10(
            scores[np.arange(len(scores)), labels] / np.einsum("ij->i", scores)
        )
    return log_probs


def add_feature_counts(
    counts: np.ndarray, exp_weights: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
) -> None:
    """Accumulate observed feature counts into `counts[0]` and expected feature counts into `counts[1]`, in place.

    Their difference is the gradient of the log-likelihood.
    """
    observed, expected = counts
    for _, level, active_rows, labels, scores in _iter_predictions(
        exp_weights, rows, outcomes
    ):
        scores /= np.einsum("ij->i", scores)[:, None]
        padded_probs = np.concatenate((scores, np.zeros_like(scores[:1])))
        for feature, feature_rows in enumerate(active_rows):
            np.add.at(
                observed[level, feature].reshape(-1),
                feature_rows * scores.shape[1] + labels,
                np.float32(1),
            )
            scatter_add_rows(expected[level, feature], feature_rows, padded_probs)


def scatter_add_rows(table: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add each vector to its row of `table` in place. `vectors` must end with an extra zero vector for padding.

    Rows are bucketed by the number of vectors they receive, and each bucket is padded to equal length and summed.
    This adds whole vectors at a time, whereas NumPy's built-in scatter and segment sums run element by element.
    """
    sort_order = np.append(
        np.argsort(rows.astype(np.min_scalar_type(len(table))), kind="stable"),
        len(rows),
    )
    lengths = np.bincount(rows)
    starts = lengths_to_offsets(lengths)
    exponents = np.frexp(lengths)[1]
    for exponent in np.flatnonzero(np.bincount(exponents)[1:]) + 1:
        bucket_rows = np.flatnonzero(exponents == exponent)
        positions = np.arange(lengths[bucket_rows].max())[:, None]
        padded_indices = sort_order[
            np.where(
                positions < lengths[bucket_rows],
                starts[bucket_rows] + positions,
                len(rows),
            )
        ]
        table[bucket_rows] += vectors.take(padded_indices, axis=0).sum(axis=0)


def _iter_predictions(
    exp_weights: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
) -> Iterator[tuple]:
    """Yield (batch slice, level, active rows, true labels, unnormalized probabilities) per batch and softmax level."""
    _, _, num_rows, width = exp_weights.shape
    for start in range(0, len(outcomes), _TOKEN_BATCH_SIZE):
        batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
        classes, indices_in_class = np.divmod(outcomes[batch_slice], width)
        levels = (
            (rows[:, batch_slice], classes),
            ((rows[:, batch_slice] + classes) % num_rows, indices_in_class),
        )
        for level, (active_rows, labels) in enumerate(levels):
            scores = exp_weights[level, 0].take(active_rows[0], axis=0)
            for table, feature_rows in zip(exp_weights[level, 1:], active_rows[1:]):
                scores *= table.take(feature_rows, axis=0)
            yield batch_slice, level, active_rows, labels, scores
