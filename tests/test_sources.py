"""Tests for landing folders, CSV parsing, Parquet schema drift and report exports. All file contents are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from curbcast.functions.casts import cast_lossless, parse_cell
from curbcast.operators.quality import validate_csv_lines
from curbcast.schema import TRIP_SCHEMA
from curbcast.session import create_local_dataframe
from curbcast.sources.csv import scan_csv, scan_csv_lines
from curbcast.sources.exports import (
    write_metrics_csv,
    write_predictions,
    write_summary_json,
)
from curbcast.sources.files import to_arrow_uris, find_files
from curbcast.sources.landing import load_trips
from curbcast.sources.parquet import FILE_COUNT_THRESHOLD
from tests.support import (
    NAN,
    assert_same_rows,
    utc_timestamp,
    get_query_plan,
    collect_rows,
    spark_settings,
    make_trip,
)

HEADER = ",".join(TRIP_SCHEMA.names)


def make_csv_line(**overrides):
    return ",".join(str(value) for value in make_trip(**overrides).values())


def make_trip_row(**overrides):
    return tuple(make_trip(**overrides).values())


def write_trips_parquet(path, *trips):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(trips)), path)


@pytest.mark.parametrize(
    "target, readings",
    [
        (
            IntegerType(),
            {
                "+7": 7,
                "-07": -7,
                " 7": None,
                "7.0": None,
                "2147483648": None,
                "٣": None,
                "7\n": None,
            },
        ),
        (LongType(), {"2147483648": 2**31, "9223372036854775808": None}),
        (
            DoubleType(),
            {
                " 1.5 ": 1.5,
                "1.46e1": 14.6,
                ".5": 0.5,
                "NaN": NAN,
                "nan": None,
                "1d": None,
                "Inf": None,
            },
        ),
        (
            TimestampType(),
            {
                "2024-01-01 10:00:00": utc_timestamp(10),
                "2024-01-01T10:00:00.25": utc_timestamp(10, 0.25),
                "2024-02-30 10:00:00": None,
                "2024-01-01": None,
                "2024-01-01 10:00:00+02:00": None,
            },
        ),
        (StringType(), {" ñ ": " ñ "}),
    ],
    ids=str,
)
def test_parse_cell_accepts_only_supported_formats(spark, target, readings):
    df = create_local_dataframe(spark, ((text,) for text in readings), "text string")
    assert_same_rows(
        df.select("text", parse_cell(F.col("text"), target)), list(readings.items())
    )


@pytest.mark.parametrize(
    "source, target, conversions",
    [
        (
            StringType(),
            IntegerType(),
            {" 1 ": 1, "1.0": 1, "1e2": 100, "1.5": None, "n/a": None, "1e30": None},
        ),
        (StringType(), LongType(), {"9007199254740993": 2**53 + 1}),
        (
            StringType(),
            DoubleType(),
            {" 1 ": 1.0, "": None, "NaN": None, "1e999": None},
        ),
        (DoubleType(), IntegerType(), {2.0: 2, 2.5: None, 1e12: None, NAN: None}),
        (LongType(), IntegerType(), {5: 5, 2**31: None}),
    ],
    ids=str,
)
def test_cast_lossless_preserves_value_or_returns_null(
    spark, source, target, conversions
):
    df = create_local_dataframe(
        spark, ((value,) for value in conversions), f"value {source.simpleString()}"
    )
    assert_same_rows(
        df.select("value", cast_lossless(F.col("value"), source, target)),
        list(conversions.items()),
    )


def test_scan_csv_maps_columns_by_position_and_keeps_all_data_lines(spark, tmp_path):
    lines = [
        "any,names,at,all",
        make_csv_line(),
        "",
        "   ",
        make_csv_line(fare_amount='"12,80"', store_and_fwd_flag='"N, ""again"""'),
        make_csv_line() + ",surplus",
        "7",
        HEADER,
    ]
    (tmp_path / "drop.csv").write_text("\r\n".join(lines))
    null_fields = dict.fromkeys(TRIP_SCHEMA.names)
    expected = [
        make_trip_row(),
        make_trip_row(fare_amount=None, store_and_fwd_flag='N, "again"'),
        make_trip_row(),
        make_trip_row(**null_fields | {"vendorid": 7}),
        make_trip_row(**null_fields | {"store_and_fwd_flag": "store_and_fwd_flag"}),
    ]
    assert_same_rows(scan_csv(spark, str(tmp_path)), expected)


def test_scan_csv_skips_only_first_line_and_space_only_lines_across_file_splits(
    spark, tmp_path
):
    for name, first_line in {"empty": "", "spaces": "  ", "named": HEADER}.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([first_line, *[make_csv_line(), "\t", " \t ", "  "] * 30])
        )
    null_row = make_trip_row(**dict.fromkeys(TRIP_SCHEMA.names))
    for max_partition_bytes in ("1000", "1g"):
        split_conf = {"maxPartitionBytes": max_partition_bytes, "minPartitionNum": "1"}
        with spark_settings(
            spark,
            {f"spark.sql.files.{key}": value for key, value in split_conf.items()},
        ):
            assert_same_rows(
                scan_csv(spark, str(tmp_path)),
                [make_trip_row(), null_row, null_row] * 90,
            )
            report_df = validate_csv_lines(
                scan_csv_lines(spark, find_files(spark, str(tmp_path), "csv"))
            )
            assert sum(row.data_lines for row in report_df.collect()) == 270


def test_header_check_raises_on_swapped_columns(spark, tmp_path):
    (tmp_path / "drop.csv").write_text(
        HEADER.replace("extra,mta_tax", "mta_tax,extra") + "\n" + make_csv_line()
    )
    with pytest.raises(SparkRuntimeException, match="CSV header does not conform"):
        scan_csv(spark, str(tmp_path), check_headers=True).collect()


def test_csv_validation_uses_one_header_per_file_across_splits(spark, tmp_path):
    edge_case_lines = [
        "",
        "1,2",
        make_csv_line() + ",x",
        make_csv_line(passenger_count="two"),
        make_csv_line(store_and_fwd_flag='"a,b"'),
    ]
    (tmp_path / "good.csv").write_text(
        "\n".join([HEADER.upper(), *edge_case_lines * 40])
    )
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("extra,mta_tax", "mta_tax,extra") + "\n" + HEADER
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        report = collect_rows(
            validate_csv_lines(
                scan_csv_lines(spark, find_files(spark, str(tmp_path), "csv"))
            )
        )
    assert {row[0].rsplit("/")[-1]: row[1:] for row in report} == {
        "good.csv": (True, 160, 40, 40, 40, 80),
        "swapped.csv": (False, 1, 0, 0, 0, 1),
    }


def test_load_trips_prefers_parquet_over_csv_and_handles_schema_drift(spark, tmp_path):
    drifted_trip = make_trip(
        passenger_count=3, ratecodeid=" 2 ", payment_type=2**40, airport_fee=1.25
    )
    write_trips_parquet(tmp_path / "new [1] 100%.parquet", make_trip(), make_trip())
    write_trips_parquet(
        tmp_path / "old" / "dump.PARQUET",
        {name.upper(): drifted_trip[name] for name in reversed(drifted_trip)},
    )
    (tmp_path / "drop.csv").write_text(f"{HEADER}\n{make_csv_line(vendorid=9)}")
    trips_df = load_trips(spark, str(tmp_path))
    assert trips_df.schema == TRIP_SCHEMA
    assert_same_rows(
        trips_df,
        [
            make_trip_row(),
            make_trip_row(),
            make_trip_row(passenger_count=3.0, ratecodeid=2.0, payment_type=None),
        ],
    )


def test_loading_many_files_uses_one_schema_read_and_one_scan_per_schema(
    spark, tmp_path, monkeypatch
):
    for i in range(200):
        write_trips_parquet(
            tmp_path / f"[{i}] 1%.parquet",
            make_trip(vendorid=i, passenger_count=(1, 1.0)[i % 2]),
        )
    files_per_read = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: files_per_read.append(len(args) - 1) or read_parquet(*args),
    )
    trips_df = load_trips(spark, str(tmp_path))
    assert files_per_read == [1, 1, 100, 100]
    assert_same_rows(trips_df, [make_trip_row(vendorid=i) for i in range(200)])
    assert get_query_plan(trips_df).count("ReadSchema") == 2


def test_loading_many_files_raises_on_missing_column_or_corrupt_footer(spark, tmp_path):
    for i in range(FILE_COUNT_THRESHOLD):
        write_trips_parquet(tmp_path / f"{i}.parquet", make_trip())
    write_trips_parquet(
        tmp_path / "odd.parquet",
        {name: value for name, value in make_trip().items() if name != "extra"},
    )
    with pytest.raises(
        ValueError, match="odd.parquet lacks the declared columns: extra"
    ):
        load_trips(spark, str(tmp_path))
    (tmp_path / "odd.parquet").write_text("not Parquet")
    with pytest.raises(PythonException, match="footer of .*odd.parquet cannot be read"):
        load_trips(spark, str(tmp_path))


def test_hadoop_paths_convert_to_arrow_uris(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./landing", tmp_path.as_uri()
    )
    paths = [
        "s3a://bucket/a b/\\[1\\].parquet",
        "hdfs://node:8020/x.parquet",
        "viewfs://lake/landing/x.parquet",
    ]
    expected = [
        "s3://bucket/a%20b/%5B1%5D.parquet",
        "hdfs://node:8020/x.parquet",
        f"file:{tmp_path}/x.parquet",
    ]
    assert to_arrow_uris(spark, [*paths, f"{tmp_path}/x.parquet"]) == [
        *expected,
        expected[-1],
    ]


def test_load_trips_reads_all_csv_files_when_no_parquet_exists(spark, tmp_path):
    for vendor_id in (1, 2):
        (tmp_path / f"{vendor_id}.csv").write_text(
            f"{HEADER}\n{make_csv_line(vendorid=vendor_id)}"
        )
    (tmp_path / "notes.txt").write_text("not\ntrips")
    assert_same_rows(
        load_trips(spark, str(tmp_path)),
        [make_trip_row(vendorid=1), make_trip_row(vendorid=2)],
    )


@pytest.mark.parametrize("folder", ["", "absent"])
def test_load_trips_raises_without_input_files(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError, match="no .parquet or .csv file"):
        load_trips(spark, str(tmp_path / folder))


def test_missing_column_error_includes_file_name(spark, tmp_path):
    write_trips_parquet(tmp_path / "whole.parquet", make_trip())
    write_trips_parquet(
        tmp_path / "partial.parquet",
        {name: value for name, value in make_trip().items() if name != "extra"},
    )
    with pytest.raises(
        ValueError, match="partial.parquet lacks the declared columns: extra"
    ):
        load_trips(spark, str(tmp_path))


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(spark, tmp_path):
    write_trips_parquet(tmp_path / "dump.parquet", make_trip())
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert collect_rows(
            load_trips(spark, str(tmp_path)).select(F.hour("tpep_pickup_datetime"))
        ) == [(10,)]


def test_exports_overwrite_with_single_file_and_preserve_order(spark, tmp_path):
    for num_rows in (500, 300):
        df = spark.range(0, num_rows, 1, 4)
        published_df = write_predictions(df, str(tmp_path / "predictions"))
        write_metrics_csv(df.orderBy(F.desc("id")), str(tmp_path / "board"))
    assert published_df.count() == 300
    assert len(list((tmp_path / "predictions").glob("*.parquet"))) == 1
    (metrics_file,) = (tmp_path / "board").glob("*.csv")
    assert metrics_file.read_text().split() == ["id", *map(str, reversed(range(300)))]


def test_summary_json_preserves_nested_values_and_nulls(spark, tmp_path):
    summary_df = create_local_dataframe(
        spark,
        [([utc_timestamp(1), utc_timestamp(2)], None)],
        "range array<timestamp>, gain double",
    )
    write_summary_json(summary_df, str(tmp_path / "summary.json"))
    expected = {"range": ["2024-01-01 01:00:00", "2024-01-01 02:00:00"], "gain": None}
    assert json.loads((tmp_path / "summary.json").read_text()) == expected
