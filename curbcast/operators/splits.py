"""Chronological train, validation and test splits. A random split would leak future data into training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import instant
from curbcast.operators.quantiles import (
    approximate_quantiles,
    compute_exact_quantiles,
    quantile_rank,
)
from curbcast.operators.reshape import ReportRow, aggregate_into_rows
from curbcast.schema import HOUR_COL, SPLIT_COL

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Where the train and validation splits end, as fractions of the row count or of the time span.
DEFAULT_CUTOFF_FRACTIONS = (0.70, 0.85)


@dataclass(frozen=True)
class SplitCutoffs:
    """A table's time range and its two split cutoffs, in epoch microseconds; all None for an empty table.

    A row exactly on a cutoff belongs to the later split, so an hour never spans two splits.
    """

    first_hour: int | None
    train_end: int | None
    val_end: int | None
    last_hour: int | None

    def split_of(self, time_col: str = HOUR_COL) -> Column:
        """Return an expression for each row's split name."""
        return (
            F.when(F.col(time_col) < instant(self.train_end), TRAIN)
            .when(F.col(time_col) < instant(self.val_end), VALIDATION)
            .otherwise(TEST)
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `split` column."""
        return rows.withColumn(SPLIT_COL, self.split_of())


def quantile_cuts(
    rows: DataFrame,
    shares: tuple[float, float] = DEFAULT_CUTOFF_FRACTIONS,
    allow_empty: bool = False,
) -> SplitCutoffs:
    """Compute cutoffs as the earliest hours that have the given fractions of all rows at or before them.

    An empty validation or test split raises ValueError unless `allow_empty` is set. Both cutoffs are hours present
    in the data, so that happens exactly when the cutoffs are equal or there are no rows.
    """
    cutoffs = SplitCutoffs(
        *compute_exact_quantiles(rows, F.unix_micros(HOUR_COL), [0, *shares, 1]).values
    )
    if cutoffs.train_end == cutoffs.val_end and not allow_empty:
        raise ValueError(
            "The validation or test split is empty: the feature rows cover too few hours."
        )
    return cutoffs


def span_cuts(
    rows: DataFrame, shares: tuple[float, float] = DEFAULT_CUTOFF_FRACTIONS
) -> SplitCutoffs:
    """Compute cutoffs at the given fractions of the time span. A gap in the data may leave a split empty."""
    first_hour, last_hour = rows.agg(
        F.unix_micros(F.min(HOUR_COL)), F.unix_micros(F.max(HOUR_COL))
    ).first()
    if first_hour is None:
        return SplitCutoffs(None, None, None, None)
    train_end, val_end = (
        first_hour + quantile_rank(fraction, last_hour - first_hour)
        for fraction in shares
    )
    return SplitCutoffs(first_hour, train_end, val_end, last_hour)


def split_by_quantile(
    rows: DataFrame, shares: tuple[float, float] = DEFAULT_CUTOFF_FRACTIONS
) -> DataFrame:
    """Add the `split` column using `quantile_cuts`. The input is scanned twice, so materialize it first."""
    return quantile_cuts(rows, shares).label(rows)


def split_by_span(
    rows: DataFrame, shares: tuple[float, float] = DEFAULT_CUTOFF_FRACTIONS
) -> DataFrame:
    """Add the `split` column using `span_cuts`. The input is scanned twice, so materialize it first."""
    return span_cuts(rows, shares).label(rows)


def filter_splits(rows: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return rows.filter(F.col(SPLIT_COL).isin(*split_names))


def estimate_cutoffs(
    rows: DataFrame,
    shares: tuple[float, float] = DEFAULT_CUTOFF_FRACTIONS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row with the row count, exact time range and approximate quantile cutoffs, in a single pass."""
    approx_cutoffs = approximate_quantiles(F.col(HOUR_COL), shares, rank_error)
    return rows.agg(
        F.count("*").alias("feature_rows"),
        F.min(HOUR_COL).alias("first_hour"),
        approx_cutoffs[0].alias("train_end"),
        approx_cutoffs[1].alias("val_end"),
        F.max(HOUR_COL).alias("last_hour"),
    )


def summarize_splits(
    rows: DataFrame, cutoffs_by_method: dict[str, SplitCutoffs]
) -> DataFrame:
    """Compute the row count and time range per method and split in a single pass, including empty splits."""

    def build_summary_row(method: str, split: str) -> ReportRow:
        hour = F.when(cutoffs_by_method[method].split_of() == split, F.col(HOUR_COL))
        stats = {
            "row_count": F.count(hour),
            "first_hour": F.min(hour),
            "last_hour": F.max(hour),
        }
        return {"method": method, SPLIT_COL: split, **stats}

    return aggregate_into_rows(
        rows,
        [
            build_summary_row(method, split)
            for method in cutoffs_by_method
            for split in SPLITS
        ],
    )
