"""Reproducible samples of trips, training rows and test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.catalog import KERNEL_SVR, NEURAL_NETWORK
from curbcast.operators.sampling import (
    FILE_POSITION,
    sample_with_caps,
    sample_exact,
    sample_fraction,
)
from curbcast.operators.splits import TEST, TRAIN, filter_splits
from curbcast.queries.features import split_by_row_quantile
from curbcast.schema import COUNT_COL, SPLIT_COL, ZONE_HOUR_KEY
from curbcast.sources.tables import read_table

# Sample sizes at which single-node tools can also fit these model families. The library itself trains on all rows.
TRAINING_CAPS = {KERNEL_SVR.name: 30_000, NEURAL_NETWORK.name: 200_000}


def sample_trips_fraction(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample a fraction of the raw trips without a shuffle. Duplicate rows are sampled independently."""
    return sample_fraction(read_table(spark, sf_dir, "trips"), fraction, FILE_POSITION)


def sample_train_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample the training set to an expected size for each of the two expensive model families."""
    train_df = filter_splits(split_by_row_quantile(spark, sf_dir), TRAIN)
    return sample_with_caps(train_df, TRAINING_CAPS).select(
        "model", *ZONE_HOUR_KEY, COUNT_COL, "fraction"
    )


def sample_holdout_exact(
    spark: SparkSession, sf_dir: str, size: int = 5_000
) -> DataFrame:
    """Sample an exact number of test rows for diagnostics."""
    return sample_exact(
        filter_splits(split_by_row_quantile(spark, sf_dir), TEST).drop(SPLIT_COL), size
    )
