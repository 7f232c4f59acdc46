"""Queries that detect data quality issues in the raw data and trace them to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.operators import cleaning, quality, stages
from curbcast.sources.exports import write_table
from curbcast.sources.tables import read_table
from curbcast.workspace import new_output_path


def trip_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw trips that violate each of the six audit rules, before any cleaning."""
    return quality.run_quality_audit(read_table(spark, sf_dir, "trips"))


def daily_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of the six audit rules by pickup date and vendor, to trace bad data to its source."""
    return quality.count_daily_violations(read_table(spark, sf_dir, "trips"))


def delivery_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare nulls per column between the initial load and the late delivery."""
    return quality.profile_nulls(
        {name: read_table(spark, sf_dir, name) for name in ("trips", "trips_late")}
    )


def csv_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each landed CSV file's header, and count its blank, short, long and unparseable lines."""
    lines_df = read_table(spark, sf_dir, "trip_csv_lines")
    return quality.validate_csv_lines(
        lines_df.withColumn("is_header", F.col("line_no") == 1)
    )


def repeated_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate raw trips with their occurrence counts."""
    return cleaning.find_duplicate_rows(read_table(spark, sf_dir, "trips"))


def quarantine_rejected_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rejected trips to a quarantine directory, each tagged with the first cleaning rule it violates."""
    return write_table(
        cleaning.get_rejected_trips(read_table(spark, sf_dir, "trips")),
        new_output_path(spark, "quarantine"),
    )


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw trips that each cleaning rule drops, and how many relaxing only that rule would recover."""
    return stages.count_rows_by_rule(read_table(spark, sf_dir, "trips"))


def distance_cap_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the outlier cap (the 99.5th percentile of trip distance) with a relative rank error of 0.0001."""
    return quality.estimate_distance_cap(read_table(spark, sf_dir, "trips"))


def zone_distance_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each zone's median and 99.5th percentile distance, to find zones that a global cap over-filters."""
    return quality.estimate_zone_distance_quantiles(read_table(spark, sf_dir, "trips"))
