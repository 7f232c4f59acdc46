"""Reference SQL for the cleaning rules, hourly panel, feature table and trip store queries."""

from __future__ import annotations

TRIP_COLUMNS = """
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
"""

DURATION_MINUTES = (
    "(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60"
)

MEAN_AGGREGATES = "avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration"

CALENDAR_EXPRESSIONS = """
    hour(pickup_hour)::INT AS hour, (dayofweek(pickup_hour) + 1)::INT AS dow,
    (dayofweek(pickup_hour) IN (0, 6))::INT AS is_weekend,
    month(pickup_hour)::INT AS month, day(pickup_hour)::INT AS day
"""

RAW_TRIPS = "SELECT * FROM trips"


def distance_cap_sql(raw_query: str) -> str:
    """Build SQL for the distance cap, the 99.5th percentile of trip distance in `raw_query`."""
    return f"""
        SELECT min(trip_distance) FROM (
            SELECT trip_distance FROM ({raw_query}) WHERE NOT isnan(trip_distance)
            QUALIFY 1000 * count(*) OVER (ORDER BY trip_distance) >= 995 * count(*) OVER ())
    """


def clean_trips_sql(raw_query: str, cap_from: str | None = None) -> str:
    """Build SQL that cleans `raw_query`, using the distance cap of the `cap_from` query (default: `raw_query`)."""
    return f"""
        SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count),
               {DURATION_MINUTES} AS trip_duration_min, tpep_pickup_datetime::DATE AS pickup_date
        FROM (SELECT DISTINCT {TRIP_COLUMNS} FROM ({raw_query}))
        WHERE (fare_amount > 0 OR isnan(fare_amount))
          AND trip_distance > 0 AND trip_distance <= ({distance_cap_sql(cap_from or raw_query)})
          AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND year(tpep_pickup_datetime) BETWEEN 2009 AND 2030
          AND {DURATION_MINUTES} BETWEEN 1 AND 180
    """


def hourly_panel_sql(clean_query: str) -> str:
    """Build SQL that aggregates clean trips by pickup zone and hour."""
    return f"""
        SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS pickup_count, {MEAN_AGGREGATES}
        FROM ({clean_query}) GROUP BY 1, 2
    """


def row_based_lags_sql(panel_query: str) -> str:
    """Build SQL that adds row-based lag and rolling mean features and drops each zone's warm-up rows."""
    return f"""
        SELECT *, lag(pickup_count, 1) OVER series AS lag_1h, lag(pickup_count, 24) OVER series AS lag_24h,
               lag(pickup_count, 168) OVER series AS lag_168h,
               avg(pickup_count) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24h
        FROM ({panel_query}) WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
        QUALIFY row_number() OVER series > 168
    """


def feature_table_sql(panel_query: str) -> str:
    """Build SQL that derives the feature table from an hourly panel."""
    return row_based_lags_sql(f"SELECT *, {CALENDAR_EXPRESSIONS} FROM ({panel_query})")


CLEAN_TRIPS = clean_trips_sql(RAW_TRIPS)

EARLIEST_CLEAN_TRIPS = f"""
    SELECT tpep_pickup_datetime, pulocationid, fare_amount, trip_distance FROM ({CLEAN_TRIPS})
    ORDER BY 1, 2 NULLS LAST, 3, 4 LIMIT 30000
"""

TRIPS_WITH_ARCHIVE = rf"""
    SELECT * FROM trips
    UNION ALL
    SELECT {TRIP_COLUMNS} FROM (
        SELECT * REPLACE (
            passenger_count::DOUBLE AS passenger_count, TRY_CAST(payment_type AS INT) AS payment_type,
            extra::DOUBLE AS extra, mta_tax::DOUBLE AS mta_tax,
            CASE WHEN regexp_full_match(ratecodeid, ' *[-+.eE\d]+ *') THEN TRY_CAST(trim(ratecodeid) AS DOUBLE) END
                AS ratecodeid)
        FROM trips_archive)
"""

PANEL_WITH_ARCHIVE = hourly_panel_sql(clean_trips_sql(TRIPS_WITH_ARCHIVE))

REPORT_WEEK_DAILY_DEMAND = f"""
    SELECT pickup_date, pulocationid, count(*) AS trip_count, {MEAN_AGGREGATES} FROM ({CLEAN_TRIPS})
    WHERE pickup_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03' GROUP BY 1, 2
"""

MERGED_TRIPS = clean_trips_sql(
    "SELECT * FROM trips UNION ALL SELECT * FROM trips_late", cap_from=RAW_TRIPS
)

UPSERTED_PANEL = f"""
    SELECT after.*, CASE WHEN before.pickup_count IS NULL THEN 'inserted'
                         WHEN after.pickup_count > before.pickup_count THEN 'updated' ELSE 'unchanged' END AS status
    FROM ({hourly_panel_sql(MERGED_TRIPS)}) AS after LEFT JOIN ({hourly_panel_sql(CLEAN_TRIPS)}) AS before
      ON after.pulocationid IS NOT DISTINCT FROM before.pulocationid AND after.pickup_hour = before.pickup_hour
"""

REFRESHED_FEATURES = feature_table_sql(hourly_panel_sql(MERGED_TRIPS))

LATEST_REFRESHED_LAG_FEATURES = f"""
    SELECT pulocationid, pickup_hour, pickup_count, lag_1h, lag_24h, lag_168h, roll_mean_24h FROM ({REFRESHED_FEATURES})
    QUALIFY pickup_hour >= max(pickup_hour) OVER () - INTERVAL 24 HOURS
        AND isfinite(avg_distance + avg_fare + avg_duration)
"""
