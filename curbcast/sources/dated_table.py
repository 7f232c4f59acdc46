"""A Parquet table partitioned by pickup date, with idempotent overwrite, append and upsert operations."""

from __future__ import annotations

import datetime as dt
import math
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from curbcast.functions.clock import floor_to_hour, instant
from curbcast.functions.keys import null_safe_join_condition
from curbcast.schema import DATE_COL, build_schema
from curbcast.session import create_local_dataframe, set_utc_timezone
from curbcast.sources import files
from curbcast.workspace import cached

# Hidden paths under the table root: the last merge's staged rows, and a marker recording whether the swap finished.
_MERGE_ROWS = "_merge/rows"
_MERGE_STATE = "_merge/state"

# Maximum number of time range predicates pushed down into one scan. Above this, the closest ranges are merged.
_MAX_DATE_RANGES = 32


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with `schema` at `path`, partitioned by the date of `time_column`, which must not be null.

    Updates read and write only the affected partitions. Files are sorted by time to enable data skipping within
    a partition. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str

    def read_dated(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the given date partitions (default: all), including `pickup_date`. Other partitions are not listed.

        If a merge was interrupted, its partitions are read from the staged rows so that no data is missing.
        """
        set_utc_timezone(self.spark)
        dates = None if dates is None else sorted(dates)
        schema = build_schema({DATE_COL: DateType()}, after=self.schema)
        paths = (
            [self.path]
            if dates is None
            else [f"{self.path}/{DATE_COL}={date}" for date in dates]
        )
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            stored_df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        else:
            stored_df = create_local_dataframe(self.spark, [], schema)
        if not self._is_swapping():
            return stored_df
        staged_df = self._merged_rows().withColumn(
            DATE_COL, F.to_date(self.time_column)
        )
        combined_df = stored_df.filter(
            ~F.col(DATE_COL).isin(self.dates_of(staged_df))
        ).unionByName(staged_df)
        return (
            combined_df
            if dates is None
            else combined_df.filter(F.col(DATE_COL).isin(dates))
        )

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the given date partitions (default: all). The result is empty if the table was never written."""
        return self.read_dated(dates).drop(DATE_COL)

    def read_latest(self, hours: int) -> DataFrame:
        """Read the partitions covering the `hours` up to the latest row, discovering them from directory names."""
        partitions = (
            name.partition("=") for name in files.list_directory(self.spark, self.path)
        )
        dates = [
            dt.date.fromisoformat(value)
            for column, _, value in partitions
            if column == DATE_COL
        ]
        dates += self.dates_of(self._merged_rows()) if self._is_swapping() else []
        return self.read(
            max(dates) - dt.timedelta(offset)
            for offset in range(math.ceil(hours / 24) + 1)
            if dates
        )

    def read_around(self, df: DataFrame) -> DataFrame | None:
        """Read stored rows in the time ranges of `df`, skipping other files and pages. Return None if `df` is empty."""
        micros = F.unix_micros(self.time_column)
        by_hour = df.groupBy(
            floor_to_hour(self.time_column), F.to_date(self.time_column).alias(DATE_COL)
        )
        spans_df = by_hour.agg(
            F.min(micros).alias("first"), F.max(micros).alias("last")
        ).select("first", "last", DATE_COL)
        if not (spans := sorted(spans_df.collect())):
            return None
        gaps = sorted(
            ((prev.last, curr.first) for prev, curr in pairwise(spans)),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                spans[0].first,
                spans[-1].last,
                *(bound for gap in gaps[: _MAX_DATE_RANGES - 1] for bound in gap),
            ]
        )
        predicates = (
            F.col(self.time_column).between(*map(instant, pair))
            for pair in zip(bounds[::2], bounds[1::2])
        )
        return self.read({span[DATE_COL] for span in spans}).filter(
            reduce(operator.or_, predicates)
        )

    def dates_of(self, df: DataFrame) -> list[dt.date]:
        """Return the sorted distinct dates in `df`, collecting only one value per day to the driver."""
        return sorted(
            date
            for (date,) in df.select(F.to_date(self.time_column)).distinct().collect()
        )

    def overwrite(self, df: DataFrame, gathered: bool = False) -> int:
        """Overwrite the table and return the number of rows written. Fail if the path contains unrelated files.

        Set `gathered` to skip the rebalance when each partition of `df` already contains only a few dates.
        """
        for name in files.list_directory(self.spark, self.path):
            if not name.startswith((f"{DATE_COL}=", "_", ".")):
                raise FileExistsError(
                    f"{self.path} holds {name}, so it is not a table that may be replaced."
                )
        observation = Observation()
        writer = self._writer(df, observation, gathered)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        return observation.get["rows"]

    def append_new(self, df: DataFrame) -> None:
        """Append the rows of `df` that are not yet in the table. `df` must already be deduplicated.

        Existing files are never modified. Retrying after an interruption appends only the missing rows.
        """
        self.finish_interrupted_merge()
        with cached(df):
            if (candidates_df := self.read_around(df)) is None:
                return
            incoming_df = df.alias("offered")
            join_condition = null_safe_join_condition(
                "offered", "stored", self.schema.names
            )
            # Spark knows the cached input's size and can broadcast it if small, avoiding a shuffle of stored rows.
            existing_df = candidates_df.alias("stored").join(
                incoming_df, join_condition, "semi"
            )
            self._writer(incoming_df.join(existing_df, join_condition, "anti")).mode(
                "append"
            ).parquet(self.path)

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `changes_df`, replacing stored rows that have the same keys. Key comparison is null-safe."""

        def replace_matching_rows(
            stored_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            join_condition = null_safe_join_condition("stored", "changes", keys)
            return (
                stored_df.alias("stored")
                .join(changes_df.alias("changes"), join_condition, "anti")
                .unionByName(changes_df)
            )

        self.merge(changes_df, replace_matching_rows)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions as `combine(stored rows of those partitions, changes_df)`.

        Spark's partition overwrite is not atomic, so a crash partway through could lose a partition. The merged rows
        are therefore fully staged first, and the next merge or append starts by completing any interrupted swap.
        """
        self.finish_interrupted_merge()
        with cached(changes_df):
            dates = self.dates_of(changes_df)
            if not dates:
                return
            combine(self.read(dates), changes_df).write.mode("overwrite").parquet(
                f"{self.path}/{_MERGE_ROWS}"
            )
        files.write_text(self.spark, f"{self.path}/{_MERGE_STATE}", "swapping")
        self._swap_in_merged_rows()

    def finish_interrupted_merge(self) -> None:
        """Complete the last merge if its rows were staged but the partition swap did not finish."""
        if self._is_swapping():
            self._swap_in_merged_rows()

    def _is_swapping(self) -> bool:
        state_path = f"{self.path}/{_MERGE_STATE}"
        return (
            files.exists(self.spark, state_path)
            and files.read_text(self.spark, state_path) == "swapping"
        )

    def _merged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{_MERGE_ROWS}")

    def _swap_in_merged_rows(self) -> None:
        writer = self._writer(self._merged_rows())
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        files.write_text(self.spark, f"{self.path}/{_MERGE_STATE}", "done")

    def _writer(
        self,
        df: DataFrame,
        observation: Observation | None = None,
        gathered: bool = False,
    ) -> DataFrameWriter:
        # Spark's default INT96 timestamps have no statistics for data skipping.
        df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        output_df = df.select(
            *self.schema.names, F.to_date(self.time_column).alias(DATE_COL)
        )
        if not gathered:
            # Rebalance to write few files per date and split skewed dates across tasks.
            output_df = output_df.hint("rebalance", DATE_COL)
        if observation is not None:
            # Observe after the shuffle so that retried tasks are counted only once.
            output_df = output_df.observe(observation, F.count("*").alias("rows"))
        return output_df.sortWithinPartitions(
            DATE_COL, self.time_column
        ).write.partitionBy(DATE_COL)
