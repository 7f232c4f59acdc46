"""Reference SQL for the expected results of the data quality queries."""

from __future__ import annotations

from curbcast.queries.store_sql import (
    DURATION_MINUTES,
    TRIP_COLUMNS,
    RAW_TRIPS,
    distance_cap_sql,
)
from curbcast.schema import TRIP_SCHEMA

_VIOLATION_COUNTS = """
    count(*) FILTER (passenger_count IS NULL) AS null_passenger,
    count(*) FILTER (trip_distance IS NULL) AS null_distance,
    count(*) FILTER (fare_amount IS NULL) AS null_fare,
    count(*) FILTER (fare_amount <= 0) AS nonpositive_fare,
    count(*) FILTER (trip_distance <= 0) AS nonpositive_distance,
    count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS bad_timestamps
"""

QUALITY_AUDIT = f"""
    WITH faults AS (
        UNPIVOT (SELECT count(*) AS total, {_VIOLATION_COUNTS} FROM trips)
        ON COLUMNS(* EXCLUDE total) INTO NAME rule VALUE count
    ), divided AS (
        SELECT *, 100000 * count // nullif(total, 0) AS whole, 100000 * count % nullif(total, 0) AS rest FROM faults
    )
    SELECT rule, count, (whole + (2 * rest + whole % 2 > total)::INT) / 1000 AS pct FROM divided
"""

DAILY_VIOLATIONS = f"""
    SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS row_count, {_VIOLATION_COUNTS}
    FROM trips GROUP BY 1, 2
"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS delivery, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan') AS nan_count,
           100 * null_count / nullif(row_count, 0) AS null_pct
    FROM {table}
    """ for table in ("trips", "trips_late") for name in TRIP_SCHEMA.names)

DUPLICATE_TRIPS = f"SELECT {TRIP_COLUMNS}, count(*) AS copies FROM trips GROUP BY ALL HAVING copies > 1"

_FAILURE_CONDITIONS = {
    "fare": "fare_amount IS NULL OR fare_amount <= 0",
    "distance": "trip_distance IS NULL OR trip_distance <= 0",
    "distance_cap": f"trip_distance IS NULL OR isnan(trip_distance) OR trip_distance > ({distance_cap_sql(RAW_TRIPS)})",
    "time_order": "(tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE",
    "year": "(year(tpep_pickup_datetime) BETWEEN 2009 AND 2030) IS NOT TRUE",
    "duration": f"({DURATION_MINUTES} BETWEEN 1 AND 180) IS NOT TRUE",
}

_FAILED_CHECKS = f"""
    SELECT *, list_position(failed, true) AS first_failed
    FROM (SELECT *, [{", ".join(_FAILURE_CONDITIONS.values())}] AS failed
          FROM (SELECT {TRIP_COLUMNS}, count(*) AS copies FROM trips GROUP BY ALL))
"""

REJECTED_TRIPS = f"""
    SELECT {TRIP_COLUMNS}, {list(_FAILURE_CONDITIONS)}[first_failed] AS reason, copies
    FROM ({_FAILED_CHECKS}) WHERE first_failed IS NOT NULL
"""

RULE_COUNTS = f"""
    SELECT step::INT AS step, {list(_FAILURE_CONDITIONS)}[step] AS rule,
           sum(if(failed[step], copies, 0))::BIGINT AS failing_rows,
           sum(if(first_failed = step, copies, 0))::BIGINT AS removed_rows,
           sum(if(failed[step] AND list_sum(failed::INT[]) = 1, copies, 0))::BIGINT AS only_fault_rows,
           sum(if(first_failed <= step, 0, copies))::BIGINT AS rows_left
    FROM (SELECT *, generate_subscripts(failed, 1) AS step FROM ({_FAILED_CHECKS})) GROUP BY 1, 2
"""

# The pattern a cell must match for each data type. The cast performs the remaining validation.
_CELL_PATTERNS = {
    "bigint": r"[-+]?\d+",
    "int": r"[-+]?\d+",
    "double": r" *([-+.eE\d]+|NaN) *",
    "timestamp": r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
    "string": r".+",
}

CELL_VALUES = {
    field.name: f"""
        CASE WHEN regexp_full_match(cells[{position}], '{_CELL_PATTERNS[field.dataType.simpleString()]}')
             THEN TRY_CAST(cells[{position}] AS {field.dataType.simpleString()}) END"""
    for position, field in enumerate(TRIP_SCHEMA, start=1)
}

CSV_CELLS = """
    SELECT file_name, line_no, line_no <> 1 AND trim(line, ' ') <> '' AS is_data,
           [CASE WHEN cell LIKE '"%",' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END
            FOR cell IN regexp_extract_all(line || ',', '(("[^"]*")+|[^,]*),')] AS cells
    FROM trip_csv_lines
"""

_HAS_INVALID_CELL = " OR ".join(
    f"(cells[{position}] <> '' AND ({value}) IS NULL)"
    for position, value in enumerate(CELL_VALUES.values(), start=1)
)

CSV_VALIDATION_REPORT = f"""
    SELECT file_name,
           bool_or(line_no = 1 AND [lower(trim(cell, ' ')) FOR cell IN cells] = {TRIP_SCHEMA.names}) AS header_ok,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
           count(*) FILTER (is_data AND len(cells) < 18) AS short_lines,
           count(*) FILTER (is_data AND len(cells) > 18) AS long_lines,
           count(*) FILTER (is_data AND ({_HAS_INVALID_CELL})) AS bad_cell_lines
    FROM ({CSV_CELLS}) GROUP BY 1
"""
