"""Reference SQL for the monitoring queries."""

from curbcast.queries.inputs_sql import error_metrics_sql

_IS_LATEST = """
    row_number() OVER (PARTITION BY model, pulocationid, pickup_hour ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

LATEST_FORECASTS = f"""
    SELECT model, pulocationid, pickup_hour, forecast_id, issued_at, predicted_pickups
    FROM forecast_log QUALIFY {_IS_LATEST}
"""

_FORECASTS_WITH_ACTUALS = f"""
    WITH counts AS (
        SELECT pulocationid AS zone, date_trunc('hour', tpep_pickup_datetime) AS start, count(*) AS rides
        FROM dispatch_log GROUP BY 1, 2
    )
    SELECT counted.*, coalesce(own.rides, 0) AS pickup_count, coalesce(previous.rides, 0) AS baseline
    FROM (
        SELECT * FROM forecast_log
        WHERE pulocationid IS NOT NULL AND isfinite(predicted_pickups) AND issued_at <= pickup_hour
        QUALIFY {_IS_LATEST}) AS counted
    LEFT JOIN counts AS own ON own.zone = pulocationid AND own.start = date_trunc('hour', pickup_hour)
    LEFT JOIN counts AS previous
      ON previous.zone = pulocationid AND previous.start = date_trunc('hour', pickup_hour) - INTERVAL 1 HOUR
"""

FORECAST_SCORES = f"""
    SELECT model, {error_metrics_sql("predicted_pickups")}, sqrt(avg((baseline - pickup_count) ** 2)) AS baseline_rmse,
           rmse < baseline_rmse AS beats_baseline, 100 * (baseline_rmse - rmse) / nullif(baseline_rmse, 0) AS gain_pct
    FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY 1
"""

WEEKLY_DRIFT = f"""
    WITH errors AS (
        SELECT model, date_trunc('week', pickup_hour)::DATE AS week_start, abs(predicted_pickups - pickup_count) AS miss
        FROM ({_FORECASTS_WITH_ACTUALS})
    )
    SELECT *, coalesce(mae > 1.25 * past_mae, false) AS drifted
    FROM (
        SELECT *, (SELECT avg(miss) FROM errors WHERE model = weeks.model AND week_start < weeks.week_start) AS past_mae
        FROM (SELECT model, week_start, count(*) AS row_count, avg(miss) AS mae FROM errors GROUP BY 1, 2) AS weeks)
"""

_LATE_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT {delay_hours} AS allowance_hours, count(*) AS row_count,
           count(*) FILTER (window_end <= mark - INTERVAL {delay_hours} HOURS) AS late_rows,
           100 * late_rows / nullif(row_count, 0) AS late_pct
    FROM marked
    """ for delay_hours in (0, 1, 2, 6, 24))

RIDES_WITH_MAX_EVENT_TIME = """
    SELECT *, date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
           max(tpep_pickup_datetime) OVER (
               ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
    FROM dispatch_log WHERE tpep_pickup_datetime IS NOT NULL
"""

LATENESS_PROFILE = f"WITH marked AS ({RIDES_WITH_MAX_EVENT_TIME}) {_LATE_ROW_COUNTS}"
