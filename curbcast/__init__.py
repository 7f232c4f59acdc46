"""Hourly pickup demand per taxi zone on Apache Spark: ingestion, features, models and live counts."""

__version__ = "0.1.0"
