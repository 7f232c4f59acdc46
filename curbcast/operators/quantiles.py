"""Exact and approximate quantiles in bounded memory. Nulls and NaNs are ignored; duplicates are counted."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.numeric import nan_as_null
from curbcast.workspace import cached

MAX_COLLECTED_VALUES = 50_000
_BUCKETS_PER_ITERATION = 64


@dataclass(frozen=True)
class QuantileResult:
    """One quantile per requested probability (None if there are no values), the row count and any conditional counts."""

    values: tuple
    row_count: int
    tallies: dict[str, int]


def quantile_rank(probability: float, total: int) -> int:
    """Return `ceil(probability * total)`, avoiding floating-point rounding error in `probability`."""
    return math.ceil(Fraction(str(probability)) * total)


def compute_exact_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    max_collected: int = MAX_COLLECTED_VALUES,
    tallies: Mapping[str, Column] | None = None,
) -> QuantileResult:
    """For each probability, find the smallest value with at least that fraction of all values at or below it.

    Spark's exact percentile gathers all distinct values in one task. This instead aggregates to a count per value,
    and collects the counts to the driver only if there are at most `max_collected`. Otherwise they stay distributed
    and are narrowed down to the range containing the quantile. Either way the input is scanned once, and the same
    pass counts the rows matching each condition in `tallies`.
    """
    tallies = tallies or {}
    aggregates = (
        F.count("*").alias("weight"),
        *(F.count_if(condition).alias(name) for name, condition in tallies.items()),
    )
    with cached(
        df.groupBy(nan_as_null(value).alias("value")).agg(*aggregates)
    ) as value_counts:
        if len(head := value_counts.take(max_collected + 1)) <= max_collected:
            non_null_counts = [row[:2] for row in head if row.value is not None]
            ranks = _ranks(probabilities, sum(weight for _, weight in non_null_counts))
            quantiles = [
                _get_value_at_rank(non_null_counts, rank) if non_null_counts else None
                for rank in ranks
            ]
            totals = [sum(row[name] for row in head) for name in ("weight", *tallies)]
        else:
            is_not_null = F.col("value").isNotNull()
            sum_cols = (F.when(is_not_null, F.col("weight")), "weight", *tallies)
            num_values, *totals = value_counts.agg(*map(F.sum, sum_cols)).first()
            non_null_df = value_counts.filter(is_not_null).select("value", "weight")
            quantiles = [
                _find_value_by_bucketing(non_null_df, rank, max_collected)
                for rank in _ranks(probabilities, num_values)
            ]
    return QuantileResult(tuple(quantiles), totals[0], dict(zip(tallies, totals[1:])))


def approximate_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate yielding an array of input values whose ranks are within `rank_error` of the probabilities.

    Rows are aggregated map-side, so a group of any size shuffles only one small sketch per task.
    The sketch targets half the error, which leaves room for rounding when many sketches are merged.
    """
    return F.percentile_approx(value, list(probabilities), math.ceil(2 / rank_error))


def _ranks(probabilities: Sequence[float], num_values: int) -> list[int]:
    return [
        max(1, quantile_rank(probability, num_values)) for probability in probabilities
    ]


def _get_value_at_rank(value_counts: Sequence[tuple], rank: int) -> float:
    values, weights = zip(*sorted(value_counts))
    return values[bisect_left(list(accumulate(weights)), rank)]


def _find_value_by_bucketing(
    value_counts: DataFrame, rank: int, max_collected: int
) -> float:
    """Split the distinct values into roughly equal buckets and keep the one with `rank`, until it can be collected."""
    value = F.col("value")
    probabilities = [
        i / _BUCKETS_PER_ITERATION for i in range(1, _BUCKETS_PER_ITERATION)
    ]
    while len(head := value_counts.take(max_collected + 1)) > max_collected:
        boundaries = sorted(
            set(
                value_counts.agg(
                    F.percentile_approx(value, probabilities, 1000)
                ).first()[0]
            )
        )
        cumulative_counts = value_counts.agg(
            *(
                F.sum(F.when(value <= boundary, F.col("weight")))
                for boundary in boundaries
            )
        ).first()
        bucket_index = bisect_left(cumulative_counts, rank)
        if bucket_index < len(boundaries):
            value_counts = value_counts.filter(value <= boundaries[bucket_index])
        if bucket_index > 0:
            value_counts = value_counts.filter(value > boundaries[bucket_index - 1])
            rank -= cumulative_counts[bucket_index - 1]
    return _get_value_at_rank(head, rank)
