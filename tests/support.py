"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbcast.models import catalog
from curbcast.schema import PANEL_SCHEMA, TRIP_SCHEMA
from curbcast.session import create_local_dataframe
from curbcast.sources.tables import TABLE_SCHEMAS, table_path

MONDAY = dt.datetime(2024, 1, 1)
NAN = math.nan

SMALL_MODELS = {
    spec.name: spec
    for spec in (
        catalog.RIDGE,
        catalog.DECISION_TREE.with_settings(maxDepth=5),
        catalog.FOREST.with_settings(numTrees=5, maxDepth=5),
        catalog.BOOSTED_TREES.with_settings(maxIter=3, maxDepth=4),
        catalog.KERNEL_SVR.with_settings(numLandmarks=150),
        catalog.NEURAL_NETWORK.with_settings(maxIter=10),
    )
}


def utc_timestamp(hours: float = 0, seconds: float = 0) -> dt.datetime:
    """Return a naive UTC timestamp at the given offset from Monday 2024-01-01 00:00."""
    return MONDAY + dt.timedelta(hours=hours, seconds=seconds)


def make_trip(
    pickup: dt.datetime | None = utc_timestamp(10),
    seconds: float | None = 600,
    **overrides: object,
) -> dict:
    """Build a valid synthetic trip record and apply the given field overrides."""
    dropoff = (
        None if None in (pickup, seconds) else pickup + dt.timedelta(seconds=seconds)
    )
    values = (
        1,
        pickup,
        dropoff,
        1.0,
        2.0,
        1.0,
        "N",
        1,
        2,
        1,
        10.0,
        0.0,
        0.5,
        1.0,
        0.0,
        0.75,
        12.25,
        0.0,
    )
    return dict(zip(TRIP_SCHEMA.names, values)) | overrides


def make_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, (row.values() for row in trips), TRIP_SCHEMA)


def make_panel_df(
    spark: SparkSession, counts: Iterable[tuple[int | None, int, int]]
) -> DataFrame:
    """Build a panel from (zone, hour offset, count) tuples. The three mean columns vary by hour."""
    rows = (
        (
            zone,
            utc_timestamp(hour),
            count,
            2.0 + hour % 3,
            10.0 + hour % 5,
            8.0 + hour % 7,
        )
        for zone, hour, count in counts
    )
    return create_local_dataframe(spark, rows, PANEL_SCHEMA)


def make_seasonal_panel(spark: SparkSession, weeks: int = 4) -> DataFrame:
    """Build a synthetic demand panel with daily seasonality, zone and weekend effects, and slight noise."""
    zones = (*range(1, 8), None)
    rng = random.Random(1)

    def simulate_demand(zone: int | None, hour: int) -> int:
        daily = 20 * math.sin(2 * math.pi * hour / 24)
        weekend = 10 * (hour // 24 % 7 >= 5)
        return round(30 + 5 * (zone or 0) + daily + weekend + rng.uniform(-2, 2))

    return make_panel_df(
        spark,
        [
            (zone, hour, simulate_demand(zone, hour))
            for zone in zones
            for hour in range(168 * weeks)
        ],
    )


def to_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame into an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return to_arrow(df).to_pandas()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else to_arrow(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Null differs from NaN, and floats are compared with a tolerance."""
    left, right = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for found, wanted in zip(left, right):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        ), (found, wanted)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    found = to_arrow(actual)
    wanted = run_sql(data_dir, sql)
    assert list(zip(found.column_names, found.schema.types)) == list(
        zip(wanted.column_names, wanted.schema.types)
    )
    assert_same_rows(collect_rows(found), wanted)


@contextlib.contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return its file scan's row count after data skipping. The plan must have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of Parquet files in a table's date partitions. Each write uses new file names."""
    return {
        str(path.relative_to(table_dir))
        for path in table_dir.glob("pickup_date=*/*.parquet")
    }


def _row_sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return [value_sort_key(value) for value in row]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
