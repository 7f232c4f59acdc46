"""File listing and small text file I/O on any Hadoop file system available to the session."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A directory, file or glob pattern, or a list of them.
Location = str | list[str]

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> Iterator[str]:
    """List the entry names in `directory` non-recursively. The result is empty if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return (entry.getPath().getName() for entry in entries)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a summary or a marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by `write_text`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def extension_filter_options(extension: str) -> dict[str, str]:
    """Return reader options that recursively match files by extension, ignoring case."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}


def find_files(spark: SparkSession, location: Location, extension: str) -> list[str]:
    """Return the sorted paths of files with `extension` at `location`, skipping hidden files."""
    try:
        files_df = spark.read.load(
            location, format="binaryFile", **extension_filter_options(extension)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(_uri_to_escaped_path(uri) for uri in files_df.inputFiles())


def to_arrow_uris(spark: SparkSession, files: Iterable[str]) -> list[str]:
    """Convert listed file paths to URIs that Arrow can open. Mount points are resolved once per directory."""

    @cache
    def resolve_directory_uri(directory: str) -> str:
        if directory.startswith("viewfs:") or not re.match(r"\w+:", directory):
            file_system, hadoop_path = resolve_hadoop_path(spark, directory or ".")
            directory = file_system.resolvePath(hadoop_path).toString()
        scheme, path = directory.split(":", 1)
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path.rstrip('/'), safe='/:@')}"

    parts = (re.sub(r"\\(.)", r"\1", file).rpartition("/") for file in files)
    return [
        f"{resolve_directory_uri(directory + slash)}/{quote(name)}"
        for directory, slash, name in parts
    ]


def _uri_to_escaped_path(uri: str) -> str:
    """Convert a URI to a Spark reader path by percent-decoding it and escaping glob characters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
