"""Reference SQL for the panel, feature and split queries."""

from __future__ import annotations

from curbcast.queries.store_sql import (
    CALENDAR_EXPRESSIONS,
    CLEAN_TRIPS,
    feature_table_sql,
    hourly_panel_sql,
)

HOURLY_PANEL = hourly_panel_sql(CLEAN_TRIPS)

FEATURE_TABLE = feature_table_sql(HOURLY_PANEL)

GAP_FILLED_PANEL = f"""
    WITH panel AS ({HOURLY_PANEL}), grid AS (
        SELECT pulocationid, unnest((SELECT list(DISTINCT pickup_hour) FROM panel)) AS pickup_hour
        FROM (SELECT DISTINCT pulocationid FROM panel)
    )
    SELECT grid.*, coalesce(pickup_count, 0) AS pickup_count, avg_distance, avg_fare, avg_duration
    FROM grid LEFT JOIN panel
      ON grid.pulocationid IS NOT DISTINCT FROM panel.pulocationid AND grid.pickup_hour = panel.pickup_hour
"""

ZONE_COVERAGE = f"""
    SELECT pulocationid, count(*) AS panel_rows, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
           date_diff('hour', first_hour, last_hour) + 1 - panel_rows AS missing_hours,
           coalesce(max(date_diff('hour', previous, pickup_hour)) - 1, 0) AS longest_gap_hours,
           greatest(panel_rows - 168, 0) AS feature_rows,
           count(*) FILTER (week_back + INTERVAL 168 HOURS <> pickup_hour) AS shifted_rows
    FROM (
        SELECT *, lag(pickup_hour) OVER series AS previous, lag(pickup_hour, 168) OVER series AS week_back
        FROM ({HOURLY_PANEL}) WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour))
    GROUP BY 1
"""


def time_based_lags_sql(target_sql: str, counts_sql: str) -> str:
    """Return SQL that adds time-based lag features from `counts_sql` to each zone-hour in `target_sql`."""
    return f"""
        SELECT target.*,
               coalesce(sum(past.pickup_count) FILTER (age = 1), 0)::BIGINT AS lag_1h,
               coalesce(sum(past.pickup_count) FILTER (age = 24), 0)::BIGINT AS lag_24h,
               coalesce(sum(past.pickup_count) FILTER (age = 168), 0)::BIGINT AS lag_168h,
               coalesce(sum(past.pickup_count) FILTER (age <= 24), 0) / 24 AS roll_mean_24h
        FROM ({target_sql}) AS target
        LEFT JOIN (SELECT *, unnest(list_append(range(1, 25), 168)) AS age FROM ({counts_sql})) AS past
          ON past.pulocationid IS NOT DISTINCT FROM target.pulocationid
         AND past.pickup_hour + to_hours(age) = target.pickup_hour
        GROUP BY ALL
    """


TIME_BASED_FEATURE_TABLE = f"WITH panel AS ({HOURLY_PANEL})" + time_based_lags_sql(
    f"""
    SELECT *, {CALENDAR_EXPRESSIONS} FROM panel
    QUALIFY pickup_hour >= min(pickup_hour) OVER (PARTITION BY pulocationid) + INTERVAL 168 HOURS
    """,
    "FROM panel",
)

NEXT_HOUR_LAG_FEATURES = f"WITH panel AS ({HOURLY_PANEL})" + time_based_lags_sql(
    f"""
    SELECT DISTINCT pulocationid, max(pickup_hour) OVER () + INTERVAL 1 HOUR AS pickup_hour
    FROM ({feature_table_sql("FROM panel")})
    """,
    "FROM panel",
)

LEAK_FREE_FEATURE_TABLE = feature_table_sql(f"""
    SELECT pulocationid, pickup_hour, pickup_count, lag(avg_distance) OVER series AS avg_distance,
           lag(avg_fare) OVER series AS avg_fare, lag(avg_duration) OVER series AS avg_duration
    FROM ({HOURLY_PANEL}) WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
    """)

ROW_QUANTILE_SPLITS = f"""
    SELECT *, CASE WHEN 100 * count(*) OVER (ORDER BY pickup_hour) < 70 * count(*) OVER () THEN 'train'
                   WHEN 100 * count(*) OVER (ORDER BY pickup_hour) < 85 * count(*) OVER () THEN 'validation'
                   ELSE 'test' END AS split
    FROM ({FEATURE_TABLE})
"""

PARTIAL_LAG_FEATURES = f"""
    SELECT pulocationid, pickup_hour, pickup_count, row_number() OVER series - 1 AS history_rows,
           lag(pickup_count, 1) OVER series AS lag_1h, lag(pickup_count, 24) OVER series AS lag_24h,
           lag(pickup_count, 168) OVER series AS lag_168h,
           avg(pickup_count) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24h,
           lag_168h IS NULL AS warm_up
    FROM ({HOURLY_PANEL}) WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
"""

NEIGHBOUR_FEATURES = f"""
    WITH clean AS ({CLEAN_TRIPS}), labelled AS ({ROW_QUANTILE_SPLITS}), neighbours AS (
        SELECT own, other, count(*) AS link, row_number() OVER (PARTITION BY own ORDER BY link DESC, other) AS place
        FROM (
            SELECT unnest([pulocationid, dolocationid]) AS own, unnest([dolocationid, pulocationid]) AS other FROM clean
            WHERE tpep_pickup_datetime < (SELECT min(pickup_hour) FROM labelled WHERE split <> 'train'))
        WHERE own <> other GROUP BY own, other QUALIFY place <= 5
    ), arrivals AS (
        SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime) AS arrived, count(*) AS rides
        FROM clean GROUP BY ALL
    )
    SELECT target.pulocationid, target.pickup_hour, target.pickup_count, count(other)::INT AS neighbour_count,
           arg_min(other, place) AS top_neighbour,
           sum(link * coalesce(past.pickup_count, 0)) / sum(link) AS neighbour_lag_1h,
           coalesce(max(rides), 0) AS dropoffs_lag_1h
    FROM labelled AS target
    LEFT JOIN neighbours ON own = target.pulocationid
    LEFT JOIN ({HOURLY_PANEL}) AS past
      ON past.pulocationid = other AND past.pickup_hour + INTERVAL 1 HOUR = target.pickup_hour
    LEFT JOIN arrivals
      ON dolocationid IS NOT DISTINCT FROM target.pulocationid AND arrived + INTERVAL 1 HOUR = target.pickup_hour
    GROUP BY 1, 2, 3
"""

TIME_SPAN_SPLITS = f"""
    SELECT * EXCLUDE (elapsed, span),
           CASE WHEN 100 * elapsed < 70 * span THEN 'train'
                WHEN 100 * elapsed < 85 * span THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, date_diff('hour', min(pickup_hour) OVER (), pickup_hour) AS elapsed,
               date_diff('hour', min(pickup_hour) OVER (), max(pickup_hour) OVER ()) AS span
        FROM ({FEATURE_TABLE}))
"""

_SPLIT_NAMES = "(SELECT unnest(['train', 'validation', 'test']) AS split)"

SPLIT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, split, count(pickup_hour) AS row_count,
           min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour
    FROM {_SPLIT_NAMES} LEFT JOIN ({splits_sql}) USING (split) GROUP BY split
    """
    for method, splits_sql in (
        ("row_quantile", ROW_QUANTILE_SPLITS),
        ("time_span", TIME_SPAN_SPLITS),
    )
)

STAGE_COUNTS = f"""
    WITH stages AS (
        SELECT 'raw' AS stage, count(*) AS row_count FROM trips
        UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_TRIPS})
        UNION ALL SELECT 'panel', count(*) FROM ({HOURLY_PANEL})
        UNION ALL SELECT 'features', count(*) FROM ({FEATURE_TABLE})
        UNION ALL SELECT split, count(pickup_hour)
                  FROM {_SPLIT_NAMES} LEFT JOIN ({ROW_QUANTILE_SPLITS}) USING (split) GROUP BY split
    )
    SELECT *, CASE WHEN stage = 'clean' THEN 100 * row_count / (SELECT nullif(count(*), 0) FROM trips) END AS kept_pct
    FROM stages
"""
