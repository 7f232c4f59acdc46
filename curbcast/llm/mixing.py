"""Mixing a corpus to target weights per domain, where a document may belong to several domains in part.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains. Projected
gradient descent then finds a sampling rate per document, such that the expected tokens of every domain come as close
to its target as they can, in the sense of least squares. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import (
    FIXED_POINT_SCALE,
    bind,
    hash_to_bucket,
    build_lookup_arrays,
    split_words,
    sum_over,
    text_or_empty,
)
from curbcast.llm.frames import unique_column_name, stored, with_struct_fields

# After so many steps the rates are stored, so that no pass has to replay more.
_STEPS_PER_TABLE = 10


@dataclass(frozen=True)
class DomainClassifier:
    """For each domain, its log prior and a constant array of its words' log shares by bucket, in millionths."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    buckets: int
    tables: tuple[Column, ...]


@dataclass(frozen=True)
class MixSettings:
    """The size of the mix as a multiple of the corpus's tokens, the highest rate, and when to stop fitting.

    Fitting stops when a step moves no domain's total by more than `tolerance` of the mix.
    """

    size_factor: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 100


@dataclass(frozen=True)
class Mixture:
    """Documents with their fitted `rate`, and for each domain the tokens that were asked for and are expected."""

    rows: DataFrame
    wanted_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int


def fit_domain_classifier(
    docs: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    sample_documents: int = 20_000,
    buckets: int = 1 << 15,
) -> DomainClassifier:
    """Fit on the texts of at most `sample_documents` rows of `labelled` (doc_id, domain), drawn by a hash of the id.

    Rows without an id or outside `domains` are ignored. A domain without any labelled word gets no documents, unless
    that holds for all, in which case every document belongs to all alike.
    """
    known = labelled.filter(
        F.col("doc_id").isNotNull() & F.col("domain").isin(*domains)
    ).select("doc_id", "domain")
    sample = stored(
        known.distinct()
        .orderBy(F.xxhash64("doc_id"), "domain")
        .limit(sample_documents),
        "domain-sample",
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    words = texts.select("domain", F.explode(_word_buckets(buckets)).alias("bucket"))
    names = [f"domain_{place}" for place in range(len(domains))]
    counts = words.groupBy("bucket").agg(
        *(F.count_if(F.col("domain") == d).alias(n) for d, n in zip(domains, names))
    )
    every_bucket = docs.sparkSession.range(buckets).toDF("bucket")
    counts = stored(
        every_bucket.join(counts, "bucket", "left").fillna(0), "domain-words"
    )
    totals = counts.agg(*map(F.sum, names)).first()

    tables = build_lookup_arrays(
        counts,
        *(F.log((F.col(n) + 1) / (total + buckets)) for n, total in zip(names, totals)),
    )
    shares = [total / sum(totals) if any(totals) else 1.0 for total in totals]
    log_priors = tuple(math.log(share) if share else -math.inf for share in shares)
    return DomainClassifier(tuple(domains), log_priors, buckets, tuple(tables))


def with_posteriors(
    docs: DataFrame, model: DomainClassifier, evidence_words: int = 32
) -> DataFrame:
    """Add `n_tokens`, the words of the whole text, and `posteriors`, in the order of the model's domains.

    All words are weighed, but together they count as `evidence_words` at most. Naive Bayes would otherwise give a
    long text that mixes two domains wholly to one. A null or empty text has no tokens and gets the priors.
    """

    def softmax(logits: Column) -> Column:
        odds = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
        return bind(
            odds,
            lambda terms: F.transform(terms, lambda term: term / _array_sum(terms)),
        )

    def classify(words: Column) -> Column:
        weight = (
            evidence_words
            / FIXED_POINT_SCALE
            / F.greatest(F.size(words), F.lit(evidence_words))
        )
        evidence = [sum_over(words, table.__getitem__) for table in model.tables]
        logits = F.array(
            *(
                weight * total + prior
                for total, prior in zip(evidence, model.log_priors)
            )
        )
        return F.struct(
            F.size(words).cast("long").alias("n_tokens"),
            bind(logits, softmax).alias("posteriors"),
        )

    return with_struct_fields(docs, bind(_word_buckets(model.buckets), classify))


def fit_rates(
    members: DataFrame,
    weights: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Give each row of `with_posteriors` a `rate` from 0 to the highest; `weights` follows the posteriors' order.

    The sum of squared misses is minimised, each divided by the tokens that the domain has to offer. With that scale,
    and with a document's move weighed by its tokens, a full gradient step never overshoots. Each step is one
    aggregate over two narrow columns. A target that is out of reach is approached as far as the highest rate allows,
    and documents with equal posteriors get equal rates.
    """
    if min(weights.values()) < 0 or not sum(weights.values()) > 0:
        raise ValueError("Target weights must not be negative, and not all zero.")
    members = stored(members, "memberships")
    first_rate = F.lit(float(min(settings.size_factor, settings.max_rate)))
    state = members.select("n_tokens", "posteriors", first_rate.alias("rate"))
    supply = _domain_totals(state, F.lit(1.0), len(weights))
    size = settings.size_factor * sum(supply)
    wanted = [size * weight / sum(weights.values()) for weight in weights.values()]
    expected = [
        min(settings.size_factor, settings.max_rate) * tokens for tokens in supply
    ]

    moves, recent = [], []
    while len(moves) < settings.max_steps:
        if len(recent) == _STEPS_PER_TABLE:
            state = stored(
                state.withColumn(
                    "rate", _apply_gradient_steps(F.col("rate"), recent, settings)
                ),
                "rates",
            )
            recent = []
        move = [
            round((goal - now) / offer, 9) if offer else 0.0
            for goal, now, offer in zip(wanted, expected, supply)
        ]
        moves.append(move)
        recent.append(move)
        before, expected = expected, _domain_totals(
            state, _apply_gradient_steps(F.col("rate"), recent, settings), len(weights)
        )
        if (
            max(abs(new - old) for new, old in zip(expected, before))
            <= settings.tolerance * size
        ):
            break
    rows = members.withColumn(
        "rate", _apply_gradient_steps(first_rate, moves, settings)
    )
    return Mixture(
        rows, dict(zip(weights, wanted)), dict(zip(weights, expected)), len(moves)
    )


def with_copy_counts(rated: DataFrame, seed: int = 42) -> DataFrame:
    """Add `copies`: the `rate`, rounded up or down by a hash of the id so that its expected value stays the same."""
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit("copies"), F.lit(seed), "doc_id"), 11
    ) / float(1 << 53)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw))


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Each row as often as its `copies` says."""
    name = unique_column_name(rows, "copy")
    return rows.withColumn(
        name, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(name)


def _word_buckets(buckets: int) -> Column:
    return F.transform(
        split_words(text_or_empty()),
        lambda word: hash_to_bucket(F.xxhash64(word), buckets),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _apply_gradient_steps(
    rate: Column, moves: list[list[float]], settings: MixSettings
) -> Column:
    """A row's rate after gradient steps, each given by its move per domain and followed by the projection."""

    def step(current: Column, move: Column) -> Column:
        change = _array_sum(
            F.zip_with("posteriors", move, lambda share, amount: share * amount)
        )
        return F.least(
            F.greatest(current + change, F.lit(0.0)), F.lit(float(settings.max_rate))
        )

    return F.aggregate(F.lit(moves).cast("array<array<double>>"), rate, step)


def _domain_totals(rows: DataFrame, rate: Column, domains: int) -> list[float]:
    drawn = rows.select(
        (rate * F.col("n_tokens")).alias("tokens"),
        F.posexplode("posteriors").alias("domain", "share"),
    )
    totals = dict(
        drawn.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("share"))).collect()
    )
    return [totals.get(domain, 0.0) for domain in range(domains)]
