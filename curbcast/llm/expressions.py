"""Row-wise column expressions for text processing that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.session import register_module_by_value

register_module_by_value(__name__)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Logarithms are stored as fixed-point integers (millionths) so that their sums do not depend on summation order.
FIXED_POINT_SCALE = 1_000_000


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hash_each(items: Column) -> Column:
    """Return the 64-bit hash of each array element."""
    return F.transform(items, lambda x: F.xxhash64(x))


def double_ngram_width(ngram_hashes: Column, width: int) -> Column:
    """Combine the hashes of `width`-word n-grams into hashes of n-grams twice as wide."""

    def hash_pairs(hashes: Column) -> Column:
        prefixes = F.slice(hashes, 1, F.greatest(F.size(hashes) - width, F.lit(0)))
        return F.transform(
            prefixes, lambda prefix, i: F.xxhash64(prefix, hashes[i + width])
        )

    return bind(ngram_hashes, hash_pairs)


def hash_to_bucket(hash_value: Column, n_buckets: int) -> Column:
    """Map a hash to a bucket index in [0, `n_buckets`)."""
    return F.pmod(hash_value, F.lit(n_buckets)).cast("int")


def sum_over(items: Column, term_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued `term_fn` over the elements of an array."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + term_fn(x))


def sorted_contains(sorted_array: Column, target: Column) -> Column:
    """Check whether a non-empty sorted array contains `target`, using binary search. The array must have no nulls."""

    def binary_search(value: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, next_index) <= value, next_index
            ).otherwise(index)

        exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
        return F.get(
            sorted_array, F.aggregate(exponents, F.lit(0), advance)
        ).eqNullSafe(value)

    return bind(target, binary_search)


def build_lookup_arrays(per_bucket: DataFrame, *log_exprs: Column) -> list[Column]:
    """Build a constant fixed-point lookup array for each expression over a DataFrame with one row per `bucket`."""

    def collect_as_csv(value: Column) -> Column:
        entry = F.struct(
            "bucket", F.round(value * FIXED_POINT_SCALE).cast("long").alias("value")
        )
        return F.array_join(
            F.sort_array(F.collect_list(entry))["value"].cast("array<string>"), ","
        )

    return [
        F.split(F.lit(text), ",").cast("array<long>")
        for text in per_bucket.agg(*map(collect_as_csv, log_exprs)).first()
    ]
