"""Small synthetic versions of all six input tables, with deliberate data quality issues.

A third of the trips are duplicates of one row. The data includes nulls in every column, NaN and infinite amounts, very
large and negative zone IDs, a zone unseen in training, boundary timestamps, and subtly malformed CSV cells.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.schema import RIDE_SCHEMA, TRIP_SCHEMA
from curbcast.sources.tables import TABLE_SCHEMAS
from tests.support import NAN, make_trip

START_TIME = dt.datetime(2024, 2, 12)
NUM_HOURS = 24 * 24
ZONES = (9, 10, 117, -4, 2**60 + 1, 2**60 + 2, None)
LATE_STARTING_ZONE = 55

EDGE_CASE_VALUES = {
    "fare_amount": (0.0, -5.0, NAN, math.inf),
    "trip_distance": (0.0, -1.0, NAN, 900.0),
    "passenger_count": (0.0, NAN),
    "store_and_fwd_flag": ("", " N", "n", "não", 'say "N", twice'),
    "tpep_pickup_datetime": (
        dt.datetime(2008, 12, 31, 23, 59, 59),
        dt.datetime(2031, 1, 1),
    ),
}

EDGE_CASE_CELLS = (
    *(
        "",
        " ",
        '""',
        "1d",
        "0x10",
        "1_0",
        "+7",
        " 7",
        "7.",
        ".5",
        "1e2",
        "NaN",
        "nan",
        "Infinity",
        "1,5",
        '"1,5"',
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "٣",
        "NULL",
        "\\N",
        "a\\",
        "#1",
        "2024",
        "2024-02-13",
    ),
    *(
        "2024-02-30 10:00:00",
        "2024-02-13 24:00:00",
        "2024-02-13 10:00:00Z",
        "2024-02-13T10:00:00.1234567",
    ),
)


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    trips = _generate_trips(rng, range(NUM_HOURS))
    trips += [trips[0]] * (len(trips) // 2)
    late_trips = _generate_trips(
        rng, [*range(NUM_HOURS, NUM_HOURS + 12), 30, 31, 300]
    ) + rng.sample(trips, 150)
    late_trips += [row | {"passenger_count": None} for row in rng.sample(trips, 60)]
    tables = {
        "trips": trips,
        "trips_late": late_trips,
        "trip_csv_lines": _generate_csv_lines(
            rng, _generate_trips(rng, range(0, NUM_HOURS, 9))
        ),
        "dispatch_log": _generate_dispatch_log(rng, trips),
        "forecast_log": _generate_forecast_log(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name], timestamp_utc=False)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=2_000,
        )
    pq.write_table(_generate_archive(rng, trips), output_dir / "trips_archive.parquet")


def _generate_trips(rng: random.Random, hours: range | list[int]) -> list[dict]:
    rows = []
    for hour in (hour for hour in hours if hour % 97 != 50):
        for zone in (*ZONES, *([LATE_STARTING_ZONE] if hour > NUM_HOURS - 250 else [])):
            for _ in range(rng.choice((0, 1, 1, 2, 3)) + (hour % 24 > 12)):
                pickup_time = START_TIME + dt.timedelta(
                    hours=hour, microseconds=rng.choice((0, 1_500_000, 3_599_999_999))
                )
                duration_seconds = rng.choice(
                    (600, 900, 1234.5) * 12
                    + (0, -60, 59, 59.5, 60, 10_800, 10_800.5, 10_801)
                )
                distance = rng.randint(1, 900) / 100
                fare = rng.randint(30, 400) / 10
                row = make_trip(
                    pickup_time,
                    duration_seconds,
                    pulocationid=zone,
                    trip_distance=distance,
                    fare_amount=fare,
                )
                rows += [_corrupt_row(rng, row)] * rng.choice((1,) * 30 + (2, 3))
    return [
        make_trip(START_TIME),
        make_trip(dt.datetime(2009, 1, 1), pulocationid=9),
        dict.fromkeys(TRIP_SCHEMA.names),
        *rows,
    ]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    random_value = rng.random()
    if random_value < 0.08:
        return row | {rng.choice(TRIP_SCHEMA.names): None}
    if random_value < 0.12:
        column = rng.choice(list(EDGE_CASE_VALUES))
        return row | {column: rng.choice(EDGE_CASE_VALUES[column])}
    return row


def _generate_archive(rng: random.Random, trips: list[dict]) -> pa.Table:
    rows = [
        row
        | {
            "passenger_count": rng.choice((1, 1, 1, None)),
            "ratecodeid": rng.choice(
                ("1", "1.0", " 1 ", "1e0", "", "n/a", "NaN", "1f", None)
            ),
            "payment_type": rng.choice((1, 1, 1, 2**31, None)),
            "airport_fee": 1.25,
        }
        for row in _generate_trips(rng, range(-20, 0)) + trips[:200]
    ]
    table = pa.Table.from_pylist(rows)
    table = table.set_column(
        table.column_names.index("extra"), "extra", table["extra"].cast(pa.float32())
    )
    return table.select(sorted(table.column_names))


def _generate_csv_lines(rng: random.Random, trips: list[dict]) -> list[dict]:
    def format_cell(value: object) -> str:
        if rng.random() < 0.03:
            return rng.choice(EDGE_CASE_CELLS)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.05
            else text
        )

    header = ",".join(TRIP_SCHEMA.names)
    lines = [",".join(map(format_cell, row.values())) for row in trips + trips[:100]]
    lines += [
        "",
        "   ",
        ",",
        header,
        "-- resumed --",
        "# note",
        "1,2",
        lines[0] + ",",
        lines[1] + ',"a,b",c',
    ] * 2
    rng.shuffle(lines)
    files = {
        "a.csv": [header, *lines[:300]],
        "A.csv": [f' {header.upper().replace(",", " , ")}', *lines[300:500]],
        "with space=%.csv": [header + ",", *lines[500:600]],
        "blank header.csv": ["", *lines[600:700]],
        "no first line.csv": [None, *lines[700:]],
        "only header.csv": [header],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
        if line is not None
    ]


def _generate_dispatch_log(rng: random.Random, trips: list[dict]) -> list[dict]:
    rows = []
    for row in trips:
        pickup_time = row["tpep_pickup_datetime"]
        if pickup_time is None or pickup_time.year < 2030:
            delay = dt.timedelta(
                minutes=rng.choice((20,) * 20 + (-15, 130, 200, 900, 20_000))
            )
            chunk_id = (
                max(pickup_time or START_TIME, START_TIME) + delay - START_TIME
            ) // dt.timedelta(seconds=620)
            arrived_at = START_TIME + dt.timedelta(
                seconds=620 * chunk_id + rng.randint(0, 1)
            )
            rows.append(
                {"chunk_id": chunk_id, "arrived_at": arrived_at}
                | {name: row[name] for name in RIDE_SCHEMA.names}
            )
    return rows


def _generate_forecast_log(rng: random.Random) -> list[dict]:
    rows = []
    for forecast_id in rng.sample(range(-1_000, 10**6), 4_000):
        hour = START_TIME + dt.timedelta(
            hours=rng.randrange(0, NUM_HOURS + 30, 5),
            minutes=rng.choice((0,) * 9 + (30,)),
        )
        model = rng.choice(("oak", "Oak", "oak ", "elm"))
        bias = (
            4.0
            if model == "elm" and hour >= START_TIME + dt.timedelta(days=14)
            else 0.0
        )
        rows.append(
            {
                "forecast_id": forecast_id,
                "model": model,
                "issued_at": hour + dt.timedelta(hours=rng.choice((-2, -1, -1, 0, 1))),
                "pulocationid": rng.choice((*ZONES, 404)),
                "pickup_hour": hour,
                "predicted_pickups": rng.choice(
                    (rng.uniform(-1, 4) + bias,) * 12 + (None, NAN, math.inf)
                ),
            }
        )
    return rows
