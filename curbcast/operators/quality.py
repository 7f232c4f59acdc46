"""Data quality reports on raw data, before cleaning. Each report is a single aggregation over its input."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from curbcast.functions.casts import parse_cell
from curbcast.functions.numeric import nan_as_null, percent, rounded_percent
from curbcast.operators.quantiles import approximate_quantiles
from curbcast.operators.reshape import ReportRow, aggregate_into_rows
from curbcast.schema import (
    DATE_COL,
    DISTANCE_COL,
    DROPOFF_TIME_COL,
    FARE_COL,
    PASSENGERS_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    VENDOR_COL,
    ZONE_COL,
)
from curbcast.session import create_local_dataframe
from curbcast.sources.csv import count_cells, header_matches_schema, split_cells


def build_audit_rules() -> dict[str, Column]:
    """Return the six violation conditions. A row may match several; a null operand never matches a comparison."""
    return {
        "null_passenger": F.col(PASSENGERS_COL).isNull(),
        "null_distance": F.col(DISTANCE_COL).isNull(),
        "null_fare": F.col(FARE_COL).isNull(),
        "nonpositive_fare": F.col(FARE_COL) <= 0,
        "nonpositive_distance": F.col(DISTANCE_COL) <= 0,
        "bad_timestamps": F.col(DROPOFF_TIME_COL) <= F.col(PICKUP_TIME_COL),
    }


def run_quality_audit(
    raw: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per rule with the `count` of violating rows and their `pct` of all rows, to 3 decimals."""
    report_rows = (
        {
            "rule": name,
            "count": F.count_if(is_violation),
            "pct": rounded_percent(F.count_if(is_violation), F.count("*"), 3),
        }
        for name, is_violation in (rules or build_audit_rules()).items()
    )
    return aggregate_into_rows(raw, report_rows)


def build_audit_report(
    spark: SparkSession, violation_counts: Mapping[str, int], row_count: int
) -> DataFrame:
    """Build the same report as `run_quality_audit` from counts computed in an earlier pass over the raw trips."""
    counts = create_local_dataframe(
        spark, violation_counts.items(), "rule string, count long"
    )
    return counts.withColumn(
        "pct", rounded_percent(F.col("count"), F.lit(row_count), 3)
    )


def count_daily_violations(
    raw: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count violations per pickup date and vendor, with one column per rule."""
    violation_counts = (
        F.count_if(is_violation).alias(name)
        for name, is_violation in (rules or build_audit_rules()).items()
    )
    return raw.groupBy(F.to_date(PICKUP_TIME_COL).alias(DATE_COL), VENDOR_COL).agg(
        F.count("*").alias("row_count"), *violation_counts
    )


def profile_nulls(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and NaNs per named batch and column. Empty strings do not count as null."""
    row_count = F.count("*")

    def build_report_row(field: StructField) -> ReportRow:
        nan_count = (
            F.count_if(F.isnan(field.name)) if field.dataType == DoubleType() else 0
        )
        return {
            "column_name": field.name,
            "row_count": row_count,
            "filled": F.count(field.name),
            "nans": nan_count,
        }

    def profile_batch(batch_name: str, df: DataFrame) -> DataFrame:
        null_count = F.col("row_count") - F.col("filled")
        return aggregate_into_rows(df, map(build_report_row, df.schema)).select(
            F.lit(batch_name).alias("delivery"),
            "column_name",
            "row_count",
            null_count.alias("null_count"),
            F.col("nans").cast("long").alias("nan_count"),
            percent(null_count, F.col("row_count")).alias("null_pct"),
        )

    return reduce(
        DataFrame.unionByName, (profile_batch(name, df) for name, df in batches.items())
    )


def estimate_distance_cap(
    raw: DataFrame, quantile: float = 0.995, rank_error: float = 0.0001
) -> DataFrame:
    """Return one row with the number of distances and an approximate-quantile estimate of the outlier cap."""
    distance = nan_as_null(F.col(DISTANCE_COL))
    estimate = approximate_quantiles(distance, [quantile], rank_error)[0]
    return raw.agg(
        F.count(distance).alias("value_count"), estimate.alias("distance_cap")
    )


def estimate_zone_distance_quantiles(
    raw: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and 99.5th percentile distance for each zone."""
    estimates = approximate_quantiles(F.col(DISTANCE_COL), [0.5, 0.995], rank_error)
    with_distance_df = raw.dropna(subset=[DISTANCE_COL])
    return with_distance_df.groupBy(ZONE_COL).agg(
        F.count("*").alias("value_count"),
        estimates[0].alias("median_distance"),
        estimates[1].alias("p995_distance"),
    )


def validate_csv_lines(lines: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Check each file's header against the schema, and count its blank, short, long and unparseable lines.

    `lines` has the columns `file_name`, `is_header` and `line`. Loading by position would hide all these errors.
    """
    line = F.col("line")
    is_header = F.col("is_header")
    cells = F.col("cells")
    cell_count = F.col("cell_count")
    parse_failures = [
        cells[field.name].isNotNull()
        & parse_cell(cells[field.name], field.dataType).isNull()
        for field in schema
    ]
    parsed_df = lines.withColumns(
        {"cells": split_cells(line, schema), "cell_count": count_cells(line)}
    )
    is_blank = F.trim(line) == ""
    is_data = ~is_header & ~is_blank
    return parsed_df.groupBy("file_name").agg(
        (F.count_if(F.when(is_header, header_matches_schema(line, schema))) > 0).alias(
            "header_ok"
        ),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(~is_header & is_blank).alias("blank_lines"),
        F.count_if(is_data & (cell_count < len(schema))).alias("short_lines"),
        F.count_if(is_data & (cell_count > len(schema))).alias("long_lines"),
        F.count_if(is_data & reduce(operator.or_, parse_failures)).alias(
            "bad_cell_lines"
        ),
    )
