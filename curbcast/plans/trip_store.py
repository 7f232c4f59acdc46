"""Cleaned trip store: a Parquet table partitioned by pickup date, supporting full rebuilds and incremental loads."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from curbcast.operators.cleaning import (
    DEFAULT_RULES,
    PASSENGERS_FILLED,
    CleaningRules,
    clean_trips,
    clean_trips_by_time,
    compute_distance_cap,
    needs_partitioned_dedup,
)
from curbcast.operators.quality import build_audit_rules
from curbcast.schema import (
    DATE_COL,
    DURATION_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    build_schema,
)
from curbcast.sources import files
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.sources.landing import load_trips

log = logging.getLogger(__name__)

STORED_TRIP_SCHEMA = build_schema(
    {DURATION_COL: DoubleType(), PASSENGERS_FILLED: BooleanType()}, after=TRIP_SCHEMA
)


@dataclass(frozen=True)
class CleaningReport:
    """Metrics from a rebuild: the distance cap, raw and cleaned row counts, and violations per audit rule."""

    distance_cap: float
    raw_rows: int
    clean_rows: int
    faults: dict[str, int]

    @property
    def kept_pct(self) -> float | None:
        """Percentage of raw rows retained after cleaning."""
        return 100 * self.clean_rows / self.raw_rows if self.raw_rows else None


class TripStore:
    """A table of cleaned trips, stored together with the cleaning rules that produced it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._table = DatePartitionedTable(
            spark, path, STORED_TRIP_SCHEMA, PICKUP_TIME_COL
        )
        self._rules_file = f"{path}/_cleaning_rules.json"

    def rebuild(
        self, raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> CleaningReport:
        """Clean `raw_df` and overwrite the store. The returned report is also logged and saved in the store."""
        rules, raw_stats = compute_distance_cap(raw_df, rules, build_audit_rules())
        use_partitioned_dedup = needs_partitioned_dedup(raw_stats.row_count)
        clean_fn = clean_trips_by_time if use_partitioned_dedup else clean_trips
        clean_row_count = self._table.overwrite(
            clean_fn(raw_df, rules, raw_stats.row_count), gathered=use_partitioned_dedup
        )
        self.keep_rules(rules)
        report = CleaningReport(
            rules.distance_cap, raw_stats.row_count, clean_row_count, raw_stats.tallies
        )
        report_json = json.dumps(asdict(report) | {"kept_pct": report.kept_pct})
        files.write_text(self.spark, f"{self.path}/_cleaning_report.json", report_json)
        log.info("Rebuilt the trip store at %s: %s", self.path, report_json)
        return report

    def merge(self, delivery_df: DataFrame) -> None:
        """Clean a delivery with the stored rules and distance cap, and append trips not already in the store.

        Duplicates share a pickup date, so only the delivery's date partitions are scanned. No data is rewritten.
        """
        self._table.append_new(clean_trips(delivery_df, self.rules()))

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the cleaned trips for the given pickup dates, or for all dates by default."""
        return self._table.read_dated(dates).drop(PASSENGERS_FILLED)

    def read_range(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read the cleaned trips in an inclusive pickup date range. Other partitions are pruned."""
        return self.read().filter(F.col(DATE_COL).between(start_date, end_date))

    def rules(self) -> CleaningRules:
        """Load the cleaning rules for deliveries. The cap is fixed, so stored trips never need reprocessing."""
        if not files.exists(self.spark, self._rules_file):
            raise FileNotFoundError(f"There is no trip store at {self.path}")
        return CleaningRules(
            **json.loads(files.read_text(self.spark, self._rules_file))
        )

    def keep_rules(self, rules: CleaningRules) -> None:
        """Save the cleaning rules for future deliveries. On a new path, this initializes an empty store."""
        if rules.distance_cap is None:
            raise ValueError(
                "A store needs a fixed distance cap, or each delivery would be cleaned differently."
            )
        files.write_text(
            self.spark, self._rules_file, json.dumps(asdict(rules), indent=2)
        )


def build_trip_store_from_landing(
    spark: SparkSession,
    landing_dir: str,
    path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> TripStore:
    """Load all trip files in `landing_dir`, clean them as one batch and overwrite the store at `path`."""
    store = TripStore(spark, path)
    store.rebuild(load_trips(spark, landing_dir), rules)
    return store
