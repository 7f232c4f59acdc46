"""Reference SQL for the streaming jobs' output once all available data has been processed."""

from __future__ import annotations

from curbcast.queries.features_sql import HOURLY_PANEL, time_based_lags_sql
from curbcast.queries.store_sql import row_based_lags_sql


def hourly_counts_sql(rides_sql: str) -> str:
    """Return SQL for the pickup count and mean fare per zone and hourly window in `rides_sql`."""
    return f"""
        SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
               pulocationid, count(*) AS pickup_count, avg(fare_amount) AS avg_fare
        FROM (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS window_start FROM ({rides_sql}))
        WHERE window_start IS NOT NULL GROUP BY 1, 2, 3
    """


def watermark_sql(rides_sql: str) -> str:
    """Return a scalar subquery for the event-time watermark after processing the rides in `rides_sql`."""
    return f"(SELECT max(tpep_pickup_datetime) - INTERVAL 2 HOURS FROM ({rides_sql}))"


FINAL_WATERMARK = watermark_sql("FROM dispatch_log")

ALL_WINDOWS = hourly_counts_sql("FROM dispatch_log")

FINALIZED_WINDOWS = (
    f"SELECT * FROM ({ALL_WINDOWS}) WHERE window_end <= {FINAL_WATERMARK}"
)

_FINALIZED_COUNTS = f"SELECT pulocationid, window_start AS pickup_hour, pickup_count FROM ({FINALIZED_WINDOWS})"

LIVE_FEATURES = row_based_lags_sql(_FINALIZED_COUNTS)

LIVE_FORECAST_INPUTS = time_based_lags_sql(
    f"SELECT pulocationid, window_end AS pickup_hour FROM ({FINALIZED_WINDOWS})",
    _FINALIZED_COUNTS,
)

COUNT_DIFFERENCES = f"""
    SELECT *, stream_count - batch_count AS difference,
           CASE WHEN batch_count = 0 THEN 'stream_only' WHEN stream_count = 0 THEN 'batch_only'
                ELSE 'differs' END AS status
    FROM (
        SELECT coalesce(live.pulocationid, panel.pulocationid) AS pulocationid,
               coalesce(live.pickup_hour, panel.pickup_hour) AS pickup_hour,
               coalesce(live.pickup_count, 0) AS stream_count, coalesce(panel.pickup_count, 0) AS batch_count
        FROM ({_FINALIZED_COUNTS}) AS live FULL JOIN ({HOURLY_PANEL}) AS panel
          ON live.pulocationid IS NOT DISTINCT FROM panel.pulocationid AND live.pickup_hour = panel.pickup_hour)
    WHERE stream_count <> batch_count AND pickup_hour + INTERVAL 1 HOUR <= {FINAL_WATERMARK}
"""
