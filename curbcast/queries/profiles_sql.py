"""Reference SQL for the demand profile queries."""

from curbcast.queries.features_sql import FEATURE_TABLE, HOURLY_PANEL

HOUR_PROFILE = f"SELECT hour, avg(pickup_count) AS avg_pickups FROM ({FEATURE_TABLE}) GROUP BY 1 ORDER BY 1"

WEEKDAY_PROFILE = f"""
    SELECT dow, strftime(pickup_hour, '%a') AS weekday, avg(pickup_count) AS avg_pickups
    FROM ({FEATURE_TABLE}) GROUP BY 1, 2 ORDER BY 1
"""

TOP_ZONES = f"""
    SELECT (row_number() OVER (ORDER BY total_pickups DESC, pulocationid NULLS LAST))::INT AS place, *
    FROM (SELECT pulocationid, sum(pickup_count)::BIGINT AS total_pickups FROM ({FEATURE_TABLE}) GROUP BY 1)
    QUALIFY place <= 15
"""

WEEK_PROFILE = f"""
    SELECT pulocationid, dow, hour, count(*) AS hours_seen, sum(pickup_count)::BIGINT AS total_pickups,
           total_pickups / hours_seen AS avg_pickups
    FROM ({FEATURE_TABLE}) GROUP BY 1, 2, 3
"""

HOURLY_TOP_ZONES = f"""
    SELECT pickup_hour,
           (row_number() OVER (same_hour ORDER BY pickup_count DESC, pulocationid NULLS LAST))::INT AS place,
           pulocationid, pickup_count, pickup_count / sum(pickup_count) OVER same_hour AS demand_share
    FROM ({HOURLY_PANEL}) WINDOW same_hour AS (PARTITION BY pickup_hour)
    QUALIFY place <= 15
"""
