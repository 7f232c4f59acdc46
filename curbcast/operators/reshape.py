"""Reshape aggregates into report rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ReportRow = Mapping[str, Column | str | int | None]


def aggregate_into_rows(df: DataFrame, report_rows: Iterable[ReportRow]) -> DataFrame:
    """Compute a fixed set of report rows in one pass. Each row maps column names to aggregates or literals.

    Unlike with `groupBy`, an input row can contribute to several report rows, and rows with no matching input are kept.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in report_rows
    ]
    return df.agg(F.array(*structs).alias("report")).select(F.inline("report"))
