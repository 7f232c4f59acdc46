"""Reference SQL for the model inputs and baseline metrics."""

from __future__ import annotations

from curbcast.models.encoding import NUMERIC_INPUTS
from curbcast.queries.features_sql import ROW_QUANTILE_SPLITS

_LABELLED_ROW_COLUMNS = "pulocationid, pickup_hour, split, pickup_count"


def error_metrics_sql(prediction: str) -> str:
    """Return SQL aggregates for the row count, RMSE, MAE and R2 of a prediction expression against `pickup_count`."""
    return f"""
        count(*) AS row_count, sqrt(avg(({prediction} - pickup_count) ** 2)) AS rmse,
        avg(abs({prediction} - pickup_count)) AS mae,
        1 - avg(({prediction} - pickup_count) ** 2) / nullif(var_pop(pickup_count), 0) AS r2
    """


def _train_aggregate_sql(aggregate: str, column: str) -> str:
    return f"(SELECT {aggregate}({column}) FROM inputs WHERE split = 'train')"


BASELINE_SCORES = f"""
    SELECT split, model, (row_number() OVER (PARTITION BY split ORDER BY rmse, model))::INT AS place,
           row_count, rmse, mae, r2
    FROM (
        SELECT split, model, {error_metrics_sql("forecast")}
        FROM (
            SELECT split, pickup_count,
                   unnest(['persistence_lag1h', 'daily_lag24h', 'weekly_lag168h', 'rolling_mean24h']) AS model,
                   unnest([lag_1h, lag_24h, lag_168h, roll_mean_24h]) AS forecast
            FROM ({ROW_QUANTILE_SPLITS}) WHERE split <> 'train')
        GROUP BY 1, 2)
"""

ZONE_INDICES = f"""
    SELECT pulocationid, train_rows,
           CASE WHEN known THEN row_number() OVER (ORDER BY known DESC, train_rows DESC, pulocationid::VARCHAR) - 1
                ELSE count(*) FILTER (known) OVER () END::INT AS zone_index,
           known
    FROM (
        SELECT pulocationid, count(*) FILTER (split = 'train') AS train_rows,
               pulocationid IS NOT NULL AND train_rows > 0 AS known
        FROM ({ROW_QUANTILE_SPLITS}) GROUP BY 1)
"""

TREE_INPUTS = f"""
    SELECT features.{_LABELLED_ROW_COLUMNS}, zone_index, {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_INPUTS)}
    FROM ({ROW_QUANTILE_SPLITS}) AS features
    JOIN ({ZONE_INDICES}) AS zones ON features.pulocationid IS NOT DISTINCT FROM zones.pulocationid
    WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in NUMERIC_INPUTS)}
"""

_SCALED_COLUMNS = ", ".join(
    f"coalesce({name} / nullif({_train_aggregate_sql('stddev_samp', name)}, 0), 0) AS {name}"
    for name in NUMERIC_INPUTS
)

LINEAR_INPUTS = f"""
    WITH inputs AS (
        SELECT *, count(*) FILTER (split = 'train') OVER (PARTITION BY zone_index) AS ones,
               count(*) FILTER (split = 'train') OVER () AS total
        FROM ({TREE_INPUTS})
    )
    SELECT {_LABELLED_ROW_COLUMNS}, (SELECT count(*) + 13 FROM ({ZONE_INDICES}) WHERE known)::INT AS width,
           zone_index AS zone_slot,
           coalesce(sqrt(total * (total - 1) / nullif(ones * (total - ones), 0)), 0) AS zone_value, {_SCALED_COLUMNS}
    FROM inputs
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"({column} - {_train_aggregate_sql('avg', column)}) / coalesce(nullif({_train_aggregate_sql('stddev_pop', column)}, 0), 1) AS {alias}"
    for column, alias in zip(
        ("pulocationid", *NUMERIC_INPUTS), ("zone_value", *NUMERIC_INPUTS)
    )
)

STANDARDIZED_INPUTS = f"""
    WITH inputs AS (SELECT * FROM ({TREE_INPUTS}) WHERE pulocationid IS NOT NULL)
    SELECT {_LABELLED_ROW_COLUMNS}, {_STANDARDIZED_COLUMNS} FROM inputs
"""
