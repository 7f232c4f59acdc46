"""DataFrame helpers shared by the corpus operators.

Joins on potentially skewed keys always run against a table materialized with `stored`. Both sides are then plain
shuffles, which adaptive query execution (AQE) requires in order to split a skewed partition across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.workspace import materialize

# Broadcast join threshold, as a number of 64-bit values.
BROADCAST_VALUES = 1 << 21

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a table in the shared directory and clean up the upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def broadcast_if_small(df: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Compute the size of `df` and add a broadcast hint if it is small. Larger inputs fall back to a shuffle join."""
    num_values = df.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return F.broadcast(df) if num_values <= BROADCAST_VALUES else df


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator so the optimizer cannot inline its expression into each downstream use.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *(quoted(name) for name in rows.columns if name.lower() not in field_names),
        fields,
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def document_key() -> Column:
    """Return a non-null document join key that distributes duplicate texts across partitions."""
    return F.xxhash64("doc_id", "text")


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join (`document_key`, annotation) rows to `docs`. Return the result and the annotation column name."""
    key_col = unique_column_name(docs, "note_key")
    annotation_col = unique_column_name(docs, "note")
    return (
        docs.withColumn(key_col, document_key())
        .join(annotations_df.toDF(key_col, annotation_col), key_col, "left")
        .drop(key_col),
        annotation_col,
    )
