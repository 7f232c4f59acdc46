"""Row counts per pipeline stage, from raw trips to splits, and rejected row counts per cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.numeric import percent
from curbcast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_measures,
    compute_distance_cap,
    trip_checks,
    resolve_distance_cap,
)
from curbcast.operators.features import has_full_history
from curbcast.operators.panel import build_hourly_panel
from curbcast.operators.reshape import aggregate_into_rows
from curbcast.operators.splits import SPLITS, quantile_cuts
from curbcast.schema import COUNT_COL, HOUR_COL
from curbcast.workspace import materialize


def count_rows_by_stage(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `row_count` of each stage; `kept_pct` gives clean rows as a percentage of raw rows.

    The trips are cleaned only once, because all downstream counts can be derived from the panel.
    """
    rules, raw_stats = compute_distance_cap(raw_trips, rules)
    panel = build_hourly_panel(clean_measures(raw_trips, rules)).select(
        HOUR_COL, COUNT_COL, has_full_history().alias("has_features")
    )
    panel = materialize(panel, "panel")
    has_features = F.col("has_features")
    split = quantile_cuts(panel.filter(has_features), allow_empty=True).split_of()
    counts = {
        "raw": F.lit(raw_stats.row_count).cast("long"),
        "clean": F.coalesce(F.sum(COUNT_COL), F.lit(0)),
        "panel": F.count("*"),
        "features": F.count_if(has_features),
        **{name: F.count_if(has_features & (split == name)) for name in SPLITS},
    }
    retained_pct = {"clean": percent(counts["clean"], counts["raw"])}
    report_rows = (
        {"stage": stage, "row_count": count, "kept_pct": retained_pct.get(stage)}
        for stage, count in counts.items()
    )
    return aggregate_into_rows(panel, report_rows)


def count_rows_by_rule(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count raw rows, including duplicates, for each cleaning check in order.

    `failing_rows` fail the check, `removed_rows` fail it but pass all earlier ones, and `rows_left` pass all checks
    so far. `only_fault_rows` fail only this check, so they are the rows that relaxing it could recover.
    """
    failure_conditions = {
        name: ~passed.eqNullSafe(True)
        for name, passed in trip_checks(resolve_distance_cap(raw_trips, rules)).items()
    }
    failure_flags = raw_trips.select(
        *(condition.alias(name) for name, condition in failure_conditions.items())
    )
    failure_count = sum(F.col(name).cast("int") for name in failure_conditions)
    report_rows, passes_previous = [], F.lit(True)
    for step, name in enumerate(failure_conditions, start=1):
        fails_check = F.col(name)
        predicates = {
            "failing_rows": fails_check,
            "removed_rows": passes_previous & fails_check,
            "only_fault_rows": fails_check & (failure_count == 1),
            "rows_left": passes_previous & ~fails_check,
        }
        report_rows.append(
            {"step": step, "rule": name}
            | {
                column: F.count_if(predicate)
                for column, predicate in predicates.items()
            }
        )
        passes_previous &= ~fails_check
    return aggregate_into_rows(failure_flags, report_rows)
