"""Column names and the declared schemas of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VENDOR_COL = "vendorid"
PICKUP_TIME_COL = "tpep_pickup_datetime"
DROPOFF_TIME_COL = "tpep_dropoff_datetime"
PASSENGERS_COL = "passenger_count"
DISTANCE_COL = "trip_distance"
ZONE_COL = "pulocationid"
DROPOFF_ZONE_COL = "dolocationid"
FARE_COL = "fare_amount"
DURATION_COL = "trip_duration_min"
DATE_COL = "pickup_date"
HOUR_COL = "pickup_hour"
COUNT_COL = "pickup_count"
SPLIT_COL = "split"
PREDICTION_COL = "prediction"
PREDICTED_PICKUPS_COL = "predicted_pickups"

ZONE_HOUR_KEY = (ZONE_COL, HOUR_COL)
CALENDAR_COLUMNS = ("hour", "dow", "is_weekend", "month", "day")
MEAN_COLUMNS = ("avg_distance", "avg_fare", "avg_duration")

# Lookback of each lag feature, in rows or clock hours.
LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168}
ROLLING_MEAN_COL = "roll_mean_24h"
ROLLING_WINDOW_SIZE = 24
MAX_LOOKBACK = max(ROLLING_WINDOW_SIZE, *LAGS.values())
LAG_FEATURE_COLUMNS = (*LAGS, ROLLING_MEAN_COL)


def build_schema(
    columns: dict[str, DataType], after: StructType | None = None
) -> StructType:
    """Build a schema of nullable `columns`, appended to the fields of `after` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(after or ()), *new_fields])


# Raw trip columns, in CSV column order.
TRIP_SCHEMA = build_schema(
    {
        "vendorid": LongType(),
        "tpep_pickup_datetime": TimestampType(),
        "tpep_dropoff_datetime": TimestampType(),
        "passenger_count": DoubleType(),
        "trip_distance": DoubleType(),
        "ratecodeid": DoubleType(),
        "store_and_fwd_flag": StringType(),
        "pulocationid": LongType(),
        "dolocationid": LongType(),
        "payment_type": IntegerType(),
        "fare_amount": DoubleType(),
        "extra": DoubleType(),
        "mta_tax": DoubleType(),
        "tip_amount": DoubleType(),
        "tolls_amount": DoubleType(),
        "improvement_surcharge": DoubleType(),
        "total_amount": DoubleType(),
        "congestion_surcharge": DoubleType(),
    }
)

# Schema of a ride event in the live dispatch feed.
RIDE_SCHEMA = StructType(
    [TRIP_SCHEMA[name] for name in (PICKUP_TIME_COL, ZONE_COL, FARE_COL, DISTANCE_COL)]
)

DISPATCH_LOG_SCHEMA = StructType(
    [
        *build_schema({"chunk_id": LongType(), "arrived_at": TimestampType()}),
        *RIDE_SCHEMA,
    ]
)

FORECAST_LOG_SCHEMA = build_schema(
    {
        "model": StringType(),
        ZONE_COL: LongType(),
        HOUR_COL: TimestampType(),
        "forecast_id": LongType(),
        "issued_at": TimestampType(),
        PREDICTED_PICKUPS_COL: DoubleType(),
    }
)

CSV_LINES_SCHEMA = build_schema(
    {"file_name": StringType(), "line_no": LongType(), "line": StringType()}
)

HOURLY_COUNT_SCHEMA = build_schema(
    {ZONE_COL: LongType(), HOUR_COL: TimestampType(), COUNT_COL: LongType()}
)

PANEL_SCHEMA = build_schema(
    dict.fromkeys(MEAN_COLUMNS, DoubleType()), after=HOURLY_COUNT_SCHEMA
)

LAG_FEATURE_TYPES = {**dict.fromkeys(LAGS, LongType()), ROLLING_MEAN_COL: DoubleType()}

FEATURE_SCHEMA = build_schema(
    {**dict.fromkeys(CALENDAR_COLUMNS, IntegerType()), **LAG_FEATURE_TYPES},
    after=PANEL_SCHEMA,
)

WINDOW_COUNT_SCHEMA = build_schema(
    {
        "window_start": TimestampType(),
        "window_end": TimestampType(),
        ZONE_COL: LongType(),
        COUNT_COL: LongType(),
        "avg_fare": DoubleType(),
    }
)
