"""Read Parquet files with a declared schema, handling schema drift between files."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from curbcast.functions.casts import cast_lossless
from curbcast.schema import TRIP_SCHEMA, build_schema
from curbcast.session import (
    run_concurrently,
    register_module_by_value,
    create_local_dataframe,
    set_utc_timezone,
)
from curbcast.sources.files import to_arrow_uris

register_module_by_value(__name__)

# Infer schemas per file up to this many files. Above it, first group files by schema in one job over their footers.
FILE_COUNT_THRESHOLD = 16


def conform_schema(
    df: DataFrame, schema: StructType = TRIP_SCHEMA, origin: str = "The input"
) -> DataFrame:
    """Select and cast the columns of `schema`, matching names case-insensitively. Raise ValueError if any are missing."""
    source_fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in schema.names if name.lower() not in source_fields]
    if missing:
        raise ValueError(f"{origin} lacks the declared columns: {', '.join(missing)}")
    field_pairs = [(source_fields[target.name.lower()], target) for target in schema]
    return df.select(
        *(
            cast_lossless(F.col(source.name), source.dataType, target.dataType).alias(
                target.name
            )
            for source, target in field_pairs
        )
    )


def scan_parquet(
    spark: SparkSession, *paths: str, stored: StructType | None = None
) -> DataFrame:
    """Read files or partitioned directories that share a schema, interpreting timezone-naive timestamps as UTC.

    The timestamp type is set in the read schema rather than by a cast, which preserves predicate pushdown.
    """
    set_utc_timezone(spark)
    stored = stored or spark.read.parquet(*paths).schema
    source_types = {field.name: field.dataType for field in stored}
    read_types = {
        name: TimestampType() if isinstance(dtype, TimestampNTZType) else dtype
        for name, dtype in source_types.items()
    }
    return spark.read.schema(build_schema(read_types)).parquet(*paths)


def stream_parquet(
    spark: SparkSession, location: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Stream Parquet files from a directory or glob using `schema`. `options` are passed to the file source."""
    set_utc_timezone(spark)
    return spark.readStream.options(**options).schema(schema).parquet(location)


def scan_parquet_many(
    spark: SparkSession, files: Sequence[str], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Union files with different schemas into one DataFrame, keeping duplicate rows.

    A single scan cannot read a column stored as two different types, so each distinct schema gets its own scan.
    """
    groups = (
        [[file] for file in files]
        if len(files) <= FILE_COUNT_THRESHOLD
        else _group_files_by_schema(spark, files)
    )
    file_schemas = run_concurrently(
        spark,
        lambda group: spark.read.parquet(group[0]).schema,
        groups,
        threads=FILE_COUNT_THRESHOLD,
    )
    files_by_schema: dict[tuple, list[str]] = defaultdict(list)
    for file_schema, group in zip(file_schemas, groups):
        files_by_schema[tuple(file_schema)].extend(group)
    scans = [
        conform_schema(
            scan_parquet(spark, *paths, stored=StructType(list(fields))),
            schema,
            origin=paths[0],
        )
        for fields, paths in files_by_schema.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[list[str]]:
    """Group files by physical schema, reading their footers in a single Spark job."""
    files_df = create_local_dataframe(
        spark, enumerate(to_arrow_uris(spark, files)), "place long, uri string"
    )
    groups: dict[str, list[str]] = defaultdict(list)
    for index, fingerprint in sorted(
        files_df.mapInArrow(_read_footers, "place long, layout string").collect()
    ):
        groups[fingerprint].append(files[index])
    return list(groups.values())


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [_schema_fingerprint(uri) for uri in batch["uri"].to_pylist()], pa.string()
        )
        yield pa.record_batch({"place": batch["place"], "layout": fingerprints})


def _schema_fingerprint(uri: str) -> str:
    try:
        file_system, path = FileSystem.from_uri(uri)
        parquet_schema = pq.read_metadata(path, filesystem=file_system).schema
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"The Parquet footer of {uri} cannot be read: {error}") from error
    return hashlib.sha256(
        "".join(repr(column) for column in parquet_schema).encode()
    ).hexdigest()
