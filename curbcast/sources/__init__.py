"""Readers and writers for landing directories, CSV and Parquet files, date-partitioned tables and reports."""
