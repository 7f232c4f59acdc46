"""Trip cleaning: validation rules, deduplication and rejection reasons."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour, instant, minutes_between
from curbcast.functions.keys import SEED, hash_columns
from curbcast.operators.quantiles import (
    QuantileResult,
    approximate_quantiles,
    compute_exact_quantiles,
)
from curbcast.schema import (
    DISTANCE_COL,
    DROPOFF_TIME_COL,
    DURATION_COL,
    FARE_COL,
    HOUR_COL,
    PASSENGERS_COL,
    PICKUP_TIME_COL,
    RIDE_SCHEMA,
    ZONE_COL,
)
from curbcast.workspace import cached

PASSENGERS_FILLED = "passenger_count_filled"

# Target rows per deduplication task, and how many of those are sampled to detect hot keys that would fill a task.
_ROWS_PER_TASK, _PROBES_PER_TASK = 500_000, 100


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for a valid trip. All bounds are inclusive.

    `distance_cap` is in miles. If None, it is computed as the `cap_quantile` quantile of the raw trip distances.
    """

    distance_cap: float | None = None
    cap_quantile: float = 0.995
    first_year: int = 2009
    last_year: int = 2030
    min_minutes: float = 1.0
    max_minutes: float = 180.0
    default_passengers: float = 1.0


DEFAULT_RULES = CleaningRules()


def compute_distance_cap(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    tallies: Mapping[str, Column] | None = None,
) -> tuple[CleaningRules, QuantileResult]:
    """Return the rules with any missing cap computed from `raw`, plus the row and `tallies` counts, in one pass.

    If there are no distances, the cap is 0, which rejects every trip.
    """
    result = compute_exact_quantiles(
        raw, F.col(DISTANCE_COL), [rules.cap_quantile], tallies=tallies
    )
    return (
        replace(rules, distance_cap=result.values[0] or 0.0)
        if rules.distance_cap is None
        else rules
    ), result


def resolve_distance_cap(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> CleaningRules:
    """Return the rules with the distance cap computed from `raw`, unless it is already set."""
    return compute_distance_cap(raw, rules)[0] if rules.distance_cap is None else rules


def trip_checks(rules: CleaningRules) -> dict[str, Column]:
    """Return the named conditions that a trip must meet, in order of precedence as rejection reasons.

    A null operand fails a condition. A NaN fare passes; a NaN distance counts as above the cap.
    """
    fare = F.col(FARE_COL)
    distance = F.col(DISTANCE_COL)
    pickup = F.col(PICKUP_TIME_COL)
    return {
        # Check for NaN explicitly: Parquet statistics omit it, so predicate pushdown could otherwise skip those rows.
        "fare": (fare > 0) | F.isnan(fare),
        "distance": distance > 0,
        "distance_cap": distance <= F.lit(rules.distance_cap),
        "time_order": F.col(DROPOFF_TIME_COL) > pickup,
        "year": (pickup >= _year_start_timestamp(rules.first_year))
        & (pickup < _year_start_timestamp(rules.last_year + 1)),
        "duration": minutes_between(PICKUP_TIME_COL, DROPOFF_TIME_COL).between(
            rules.min_minutes, rules.max_minutes
        ),
    }


def filter_valid_trips(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the trips that pass every check, including duplicates. `rules.distance_cap` must be set."""
    return raw.filter(reduce(operator.and_, trip_checks(rules).values()))


def clean_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, raw_rows: int | None = None
) -> DataFrame:
    """Drop invalid trips, outliers and exact duplicates, then add the duration and impute missing passenger counts.

    `passenger_count_filled` distinguishes imputed rows from trips that reported the same number, so that a later
    batch can be compared with the original values of stored trips.

    If `raw_rows` is given or computed along with the cap, deduplication uses partitions of a fixed target size.
    When the cap is already set, no extra scan is run to count the rows.
    """
    if rules.distance_cap is None:
        rules, stats = compute_distance_cap(raw, rules)
        raw_rows = stats.row_count
    valid_df = filter_valid_trips(raw, rules)
    return _impute_and_add_duration(
        (
            count_row_occurrences(valid_df, raw_rows).drop("copies")
            if raw_rows
            else valid_df.distinct()
        ),
        rules,
    )


def needs_partitioned_dedup(row_count: int) -> bool:
    """Return whether there are too many rows for one deduplication task. Smaller inputs are not worth sampling."""
    return row_count > _ROWS_PER_TASK


def clean_trips_by_time(
    raw: DataFrame, rules: CleaningRules, raw_rows: int
) -> DataFrame:
    """Return the output of `clean_trips`, range-partitioned by pickup time. `rules.distance_cap` must be set.

    Duplicates share a pickup time, so the deduplication shuffle also prepares the data for a date-partitioned write.
    Range boundaries are estimated from a sample to balance the partitions. Trips with a hot timestamp, one that
    would fill a partition alone, are deduplicated map-side and hash-partitioned on all columns.
    """
    valid_df = filter_valid_trips(raw, rules)
    pickup_micros = F.unix_micros(PICKUP_TIME_COL)
    num_partitions = max(
        math.ceil(raw_rows / _ROWS_PER_TASK),
        raw.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    with cached(
        valid_df.sample(_PROBES_PER_TASK / _ROWS_PER_TASK, SEED).select(PICKUP_TIME_COL)
    ) as sample_df:
        sample_counts = sample_df.groupBy(pickup_micros).count()
        hot_keys = [
            hot_key
            for hot_key, _ in sample_counts.filter(
                F.col("count") >= _PROBES_PER_TASK
            ).collect()
        ]
        quantiles = approximate_quantiles(
            pickup_micros.cast("double"),
            [i / num_partitions for i in range(1, num_partitions)],
            0.1 / num_partitions,
        )
        (boundaries,) = (
            sample_df.filter(~pickup_micros.isin(hot_keys)).agg(quantiles).first()
        )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries or [0])), math.inf],
        inputCol="at",
        outputCol="share",
    )
    bucketed_df = bucketizer.transform(
        valid_df.filter(~pickup_micros.isin(hot_keys)).withColumn(
            "at", pickup_micros.cast("double")
        )
    )
    partitioned_df = bucketed_df.select(
        *valid_df.columns, F.col("share").cast("int")
    ).repartitionById(num_partitions, "share")
    non_skewed_df = partitioned_df.distinct().drop("share")
    skewed_df = (
        valid_df.filter(pickup_micros.isin(hot_keys))
        .distinct()
        .repartition(num_partitions, *valid_df.columns)
    )
    return _impute_and_add_duration(
        non_skewed_df.unionByName(skewed_df) if hot_keys else non_skewed_df, rules
    )


def clean_measures(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the output of `clean_trips` with only the panel's inputs: times, zone, fare, distance and duration.

    Deduplication is the largest shuffle, so the other columns are replaced by one hash, which more than halves the
    row width. Two different trips can only collide if their times, zone, fare and distance match exactly, and then
    with a probability of 1 in 2**64.

    Trips are partitioned by zone and hour, so the panel can aggregate them without another shuffle.
    """
    measure_cols = [PICKUP_TIME_COL, DROPOFF_TIME_COL, ZONE_COL, FARE_COL, DISTANCE_COL]
    other_cols_hash = hash_columns(
        [name for name in raw.columns if name not in measure_cols]
    )
    raw_rows = None
    if rules.distance_cap is None:
        rules, stats = compute_distance_cap(raw, rules)
        raw_rows = stats.row_count
    elif not raw.isStreaming:
        raw_rows = raw.count()
    valid_df = filter_valid_trips(raw, rules).select(
        *measure_cols,
        floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL),
        other_cols_hash.alias("others"),
    )
    deduplicated_df = count_row_occurrences(
        valid_df, raw_rows, together=[ZONE_COL, HOUR_COL]
    )
    return deduplicated_df.select(
        *measure_cols,
        minutes_between(PICKUP_TIME_COL, DROPOFF_TIME_COL).alias(DURATION_COL),
    )


def rejection_reason(rules: CleaningRules) -> Column:
    """Return the name of the first check that a trip fails, or null for a valid trip."""
    return F.coalesce(
        *(
            F.when(passed, None).otherwise(name)
            for name, passed in trip_checks(rules).items()
        )
    )


def count_row_occurrences(
    rows: DataFrame, max_rows: int | None = None, together: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows with their number of `copies`. Pass an upper bound as `max_rows` to skip a count.

    Nearly all rows are unique, so map-side aggregation would hold a whole file in memory for no benefit. A large
    table is first repartitioned to a fixed target size. Only hot keys that would fill a partition are aggregated
    map-side. They are detected by sampling, which affects how a row is processed but never the result.

    `together` lists the partition key columns (all columns by default). Hot keys are detected on the same columns.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    num_partitions = (
        1
        if rows.isStreaming
        else math.ceil((max_rows or rows.count()) / _ROWS_PER_TASK)
    )
    if num_partitions <= 1:
        return count_copies(rows)
    together = together or rows.columns
    key_hash = hash_columns(together)
    sample_counts = (
        rows.sample(_PROBES_PER_TASK / _ROWS_PER_TASK, SEED).groupBy(key_hash).count()
    )
    hot_keys = [
        hot_key
        for hot_key, _ in sample_counts.filter(
            F.col("count") >= _PROBES_PER_TASK
        ).collect()
    ]
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    non_skewed_df = count_copies(
        rows.filter(~key_hash.isin(hot_keys)).repartition(num_partitions, *together)
    )
    return (
        non_skewed_df.unionByName(count_copies(rows.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else non_skewed_df
    )


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their number of `copies`."""
    return count_row_occurrences(rows).filter(F.col("copies") > 1)


def get_rejected_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct rejected trips, unchanged, with the `reason` and their number of `copies`."""
    with_reason_df = raw.withColumn(
        "reason", rejection_reason(resolve_distance_cap(raw, rules))
    )
    return count_row_occurrences(with_reason_df.filter(F.col("reason").isNotNull()))


def get_earliest_trips(
    raw: DataFrame, count: int = 30_000, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `count` earliest clean trips in the feed's four columns, breaking ties on the other three.

    Trips in different seconds cannot be duplicates, so the first `count` distinct pickup seconds cover the result.
    Finding them shuffles one narrow column, and only their trips are read in full for deduplication.
    """
    valid_df = filter_valid_trips(raw, resolve_distance_cap(raw, rules))
    pickup_seconds = valid_df.select(
        F.unix_seconds(PICKUP_TIME_COL).alias("second")
    ).distinct()
    (cutoff_micros,) = (
        pickup_seconds.orderBy("second")
        .limit(count)
        .agg((F.max("second") + 1) * 1_000_000)
        .first()
    )
    rides = (
        valid_df.filter(F.col(PICKUP_TIME_COL) < instant(cutoff_micros))
        .distinct()
        .select(*RIDE_SCHEMA.names)
    )
    return rides.orderBy(*map(F.asc_nulls_last, rides.columns)).limit(count)


def _impute_and_add_duration(
    deduplicated_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    return deduplicated_df.withColumns(
        {
            PASSENGERS_COL: F.coalesce(PASSENGERS_COL, F.lit(rules.default_passengers)),
            DURATION_COL: minutes_between(PICKUP_TIME_COL, DROPOFF_TIME_COL),
            PASSENGERS_FILLED: F.col(PASSENGERS_COL).isNull(),
        }
    )


def _year_start_timestamp(year: int) -> Column:
    return F.lit(f"{year:04d}-01-01 00:00:00Z").cast("timestamp")
