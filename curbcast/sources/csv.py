"""CSV readers that map cells to an explicit schema by position, without schema inference."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from curbcast.functions.casts import parse_cell
from curbcast.schema import TRIP_SCHEMA, build_schema
from curbcast.session import register_module_by_value, set_utc_timezone
from curbcast.sources.files import extension_filter_options

register_module_by_value(__name__)

# Quoted cells may contain commas, quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_QUOTED_CELL_PATTERN = r'(?<![^,])(?:"[^"]*+(?:"|\z))++'


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = TRIP_SCHEMA,
    check_headers: bool = False,
) -> DataFrame:
    """Read CSV files or directories. The first line of each file is its header, and is ignored by default.

    Empty and space-only lines are skipped. Every other line yields a row: missing, empty and malformed cells become
    null, and extra cells are dropped. With `check_headers`, a header that does not match the schema raises an error.
    """
    set_utc_timezone(spark)
    locations = [paths] if isinstance(paths, str) else list(paths)
    lines_df = _flag_header_lines(spark.read.text(locations, recursiveFileLookup=True))
    if check_headers:
        error_message = F.concat(
            F.lit("The CSV header does not conform to the schema in "), "file_name"
        )
        is_invalid_header = F.col("is_header") & ~header_matches_schema(
            F.col("line"), schema
        ).eqNullSafe(True)
        lines_df = lines_df.withColumn(
            "is_header",
            F.when(is_invalid_header, F.raise_error(error_message)).otherwise(
                F.col("is_header")
            ),
        )
    return _parse_lines(lines_df, schema)


def stream_csv(
    spark: SparkSession, directory: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Stream CSV files from a directory, using the same parsing rules as `scan_csv`.

    `options` are passed to Spark's file source. For example, `maxBytesPerTrigger` splits a backlog into micro-batches.
    """
    set_utc_timezone(spark)
    reader = spark.readStream.options(**extension_filter_options("csv"), **options)
    return _parse_lines(_flag_header_lines(reader.text(directory)), schema)


def scan_csv_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read files as unparsed lines: `file_name`, `is_header` and `line`. Large files remain splittable."""
    return _flag_header_lines(spark.read.text(list(files)))


def split_cells(line: Column, schema: StructType) -> Column:
    """Split a line into a struct of strings with the schema's field names. Empty and missing cells are null."""
    return F.from_csv(line, _to_string_schema(schema).simpleString(), _CSV_OPTIONS)


def count_cells(line: Column) -> Column:
    """Count the cells in a line as the number of unquoted commas plus one."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_CELL_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def header_matches_schema(line: Column, schema: StructType) -> Column:
    """Check whether a line lists exactly the schema's columns in order, ignoring case and surrounding spaces."""
    cells = split_cells(line, schema)
    normalized = (
        F.translate(F.trim(cells[name]), string.ascii_uppercase, string.ascii_lowercase)
        for name in schema.names
    )
    matches = (
        actual == expected.lower() for actual, expected in zip(normalized, schema.names)
    )
    return reduce(operator.and_, matches, count_cells(line) == len(schema))


def _flag_header_lines(text_df: DataFrame) -> DataFrame:
    """Flag each file's first line using scan order, without a shuffle. Only one integer per line is sent to Python.

    Spark's CSV source cannot be used here because it skips leading blank lines and drops tab-only lines.
    """
    file_name = F.col("_metadata.file_path")
    first_split_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64(file_name).bitwiseOR(1)
    ).otherwise(0)
    is_header = F.arrow_udf(_is_file_start, "boolean").asNondeterministic()(
        first_split_id
    )
    return text_df.select(
        file_name.alias("file_name"),
        is_header.alias("is_header"),
        F.col("value").alias("line"),
    )


def _is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_id = 0
    for batch in batches:
        split_ids = np.append(previous_id, batch.to_numpy())
        yield pa.array((split_ids[1:] != 0) & (split_ids[1:] != split_ids[:-1]))
        previous_id = split_ids[-1]


def _to_string_schema(schema: StructType) -> StructType:
    return build_schema(dict.fromkeys(schema.names, StringType()))


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    # The `inline` generator drops non-data lines and splits each data line only once, regardless of downstream filters.
    is_data = ~F.col("is_header") & (F.trim("line") != "")
    cells_df = lines_df.select(
        F.inline(F.when(is_data, F.array(split_cells(F.col("line"), schema))))
    )
    return cells_df.select(
        *(
            parse_cell(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )
