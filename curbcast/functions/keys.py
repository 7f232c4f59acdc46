"""Join conditions and hash expressions over key columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return reduce(
        operator.and_,
        (
            F.expr(f"{left_alias}.`{key}` <=> {right_alias}.`{key}`")
            for key in join_keys
        ),
    )


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def deterministic_uniform(keys: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the keys and the seed.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
