"""Deterministic sampling. Selection depends only on a row's keys and the seed, not on partitioning or retries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import SEED, deterministic_uniform
from curbcast.schema import ZONE_HOUR_KEY

Keys = Sequence[Column | str]

# Unique key for rows read directly from Parquet files; it distinguishes even exact duplicates.
FILE_POSITION = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def sample_fraction(
    df: DataFrame, fraction: float, keys: Keys = ZONE_HOUR_KEY, seed: int = SEED
) -> DataFrame:
    """Sample each row independently with probability `fraction`. `keys` must uniquely identify a row."""
    return df.filter(deterministic_uniform(keys, seed) < fraction)


def sample_with_caps(
    df: DataFrame, caps: Mapping[str, int], keys: Keys = ZONE_HOUR_KEY, seed: int = SEED
) -> DataFrame:
    """For each `model` in `caps`, return a sample whose expected size is its cap, or all rows if there are fewer.

    `fraction` is the row's sampling probability. All samples come from one scan, after one count.
    """
    total = max(1, df.count())
    model_fractions = [
        F.struct(
            F.lit(name).alias("model"), F.lit(min(1.0, cap / total)).alias("fraction")
        )
        for name, cap in caps.items()
    ]
    return df.select("*", F.inline(F.array(*model_fractions))).filter(
        deterministic_uniform(keys, seed) < F.col("fraction")
    )


def sample_exact(
    df: DataFrame, size: int, keys: Keys = ZONE_HOUR_KEY, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all if there are fewer. Each task emits at most `size` rows."""
    return df.orderBy(deterministic_uniform(keys, seed), *keys).limit(size)


def take_ordered(df: DataFrame, keys: Keys, size: int) -> DataFrame:
    """Return the first `size` rows ordered by `keys`, nulls first, with their 1-based rank in `place`.

    Each task emits at most `size` rows.
    """
    return (
        df.orderBy(*keys)
        .limit(size)
        .select(F.row_number().over(Window.orderBy(*keys)).alias("place"), "*")
    )
